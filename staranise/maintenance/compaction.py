"""Compaction of the small files that incremental loads leave in a table's partitions."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from staranise.functions.dates import year_quarter
from staranise.functions.logic import any_of
from staranise.operators.frames import union_all
from staranise.operators.partitions import limit_partitions_per_task
from staranise.operators.snapshots import BATCH
from staranise.plans.marts import SALES_PARTITION, sales_fact
from staranise.plans.model import get_model_table, open_tables
from staranise.reports.measures import revenue
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse


def file_layout(table: Table) -> DataFrame:
    """Return the ``files``, ``bytes`` and ``rows`` totals for each partition."""
    partition_by = table.info().partition_by
    data_files = (
        table.read()
        .groupBy(*partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return data_files.groupBy(*partition_by).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )


def compact(table: Table, target_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Rewrite partitions that have more files than their size requires, and return the layouts before and after.

    Each output file is written by its own task, so large partitions are rewritten in parallel. Partitions are
    swapped in only after all tasks have finished.

    Raises:
        MissingTableError: If an earlier run was killed during a partition swap. Nothing is written.
        RuntimeError: If a partition's row count changed.
    """
    table.require_all_partitions()
    partition_by = table.info().partition_by
    before = materialize(file_layout(table), "layout")
    fragmented = before.filter(
        col("files") > ceil(col("bytes") / target_bytes)
    ).collect()
    if not fragmented:
        return before, before

    predicates = [
        struct(*partition_by)
        == struct(*[lit(row[name]).alias(name) for name in partition_by])
        for row in fragmented
    ]
    file_counts = [math.ceil(row.bytes / target_bytes) for row in fragmented]
    # Salting with the input partition id distributes even identical rows and is deterministic across task retries.
    row_hash = xxhash64("*", spark_partition_id())
    task_ranges = zip(predicates, accumulate(file_counts, initial=0), file_counts)
    task_id = coalesce(
        *[
            when(predicate, offset + pmod(row_hash, count))
            for predicate, offset, count in task_ranges
        ]
    )
    df = (
        table.read().filter(any_of(predicates)).withColumn("_task", task_id.cast("int"))
    )
    table.replace_partitions(
        df.repartitionById(sum(file_counts), "_task").drop("_task"), partition_by
    )

    after = materialize(file_layout(table), "layout")
    if (
        not before.select(*partition_by, "rows")
        .subtract(after.select(*partition_by, "rows"))
        .isEmpty()
    ):
        raise RuntimeError(f"the rows of {table.name} changed while it was compacted")
    return before, after


def sales_fact_compaction(
    spark: SparkSession,
    data_dir: str,
    into: Warehouse | None = None,
    target_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact the sales fact table without changing its data, and return metrics for each quarter.

    If the table does not exist, it is first created with separate files per batch to simulate monthly loads.
    """
    fact = get_model_table(
        into or Warehouse.fresh(spark, "compaction"), "fct_sales_transactions"
    )
    staged = open_tables(spark, data_dir)("stg_sales_transactions")
    if not fact.exists():
        _write_batches_separately(fact, staged)
    before, after = compact(fact, target_bytes)

    staged_by_quarter = staged.groupBy(
        year_quarter("transaction_date").alias(SALES_PARTITION)
    )
    metrics = union_all(
        [
            staged_by_quarter.agg(count_distinct(BATCH).alias("batch_count")),
            before.selectExpr(SALES_PARTITION, "files AS files_before"),
            after.selectExpr(
                SALES_PARTITION, "files AS files_after", "rows AS row_count"
            ),
            fact.read().groupBy(SALES_PARTITION).agg(revenue()),
        ]
    )
    return metrics.groupBy(SALES_PARTITION).agg(
        *[F.max(name).alias(name) for name in metrics.columns[1:]]
    )


def _write_batches_separately(fact: Table, staged: DataFrame) -> None:
    """Write the fact table from a union of per-batch scans, so no task or output file mixes batches."""
    by_batch = materialize(
        limit_partitions_per_task(staged, BATCH), "batches", partition_by=[BATCH]
    )
    scans = [
        by_batch.filter(col(BATCH) == batch)
        for (batch,) in by_batch.select(BATCH).distinct().collect()
    ]
    fact.replace(sales_fact(union_all(scans or [by_batch])), [SALES_PARTITION])
