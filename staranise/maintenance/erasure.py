"""Erase customer data from all warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from staranise.functions.logic import all_of, any_of
from staranise.operators.frames import constant_rows, union_all
from staranise.operators.lookup import join_dimension, build_membership_dimension
from staranise.operators.snapshots import split_newest_batch
from staranise.parallel import run_concurrently
from staranise.plans.audit import count_cells, count_rows
from staranise.plans.build import build_missing_tables
from staranise.plans.model import (
    get_model_table,
    open_stored_tables,
    resolve_dependencies,
)
from staranise.plans.rules import CUSTOMER_ATTRIBUTES
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

KEY = "customer_id"

# Sales columns that can identify a customer.
IDENTIFYING_COLUMNS = (KEY, "transaction_town", "postal_code", *CUSTOMER_ATTRIBUTES)

REPORTED_TABLES = resolve_dependencies(["dim_customers", "fct_sales_transactions"])


def erase_customers(warehouse: Warehouse, ids_df: DataFrame) -> dict[str, int]:
    """Erase the given customers from every table with a ``customer_id``, including its last replaced rows.

    Sales rows, identified by a ``transaction_id`` column, are anonymized to preserve totals; only the affected
    partitions are rewritten. All other rows for these customers are deleted. Quarantined records that failed to
    parse have no ``customer_id`` column, so they are not searched and may still contain customer data.

    Returns:
        The number of deleted or anonymized rows, keyed by catalog table name.

    Raises:
        RuntimeError: If any of the ids remain after erasure, or if an interrupted write left unpublished files
            that could retain customer data. The latter is checked before any table is modified.
    """
    erased = materialize(
        build_membership_dimension(ids_df, KEY, "_erased"), "erased_ids"
    )
    tables = [
        table
        for table in warehouse.complete_tables()
        if KEY in table.info().schema.names
    ]
    for table in tables:
        if orphan_files := table.unpublished_files():
            raise RuntimeError(
                f"a write to {table.name} was interrupted; finish it or remove its files, as {orphan_files[0]}"
            )

    # Erase the raw snapshots last: the ids may be derived from them, and a retry after a partial failure needs them.
    snapshot_tables = [
        table for table in tables if table == get_model_table(warehouse, "customers")
    ]
    counts = {}
    for group in (
        [table for table in tables if table not in snapshot_tables],
        snapshot_tables,
    ):
        results = run_concurrently(
            warehouse.spark, [partial(_erase_from, table, erased) for table in group]
        )
        counts |= {table.name: count for table, count in zip(group, results)}

    if (
        tables
        and not join_dimension(
            union_all(table.read().select(KEY) for table in tables),
            erased,
            KEY,
            "left_semi",
        ).isEmpty()
    ):
        raise RuntimeError(f"{warehouse.root} still holds erased customers")
    return counts


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    into: Warehouse | None = None,
    customer_ids: str | None = None,
) -> DataFrame:
    """Erase customers from every stored layer, anonymize their sales, and audit the seven reported tables.

    ``customer_ids`` is a comma-separated list that defaults to former customers, those missing from the latest
    snapshot. Only ``into`` is modified. Missing customer and sales tables are first built from ``data_dir``.
    """
    warehouse = into or Warehouse.fresh(spark, "erasure")
    build_missing_tables(warehouse, data_dir, REPORTED_TABLES)
    tables = open_stored_tables(warehouse)
    if customer_ids is None:
        earlier_batches, latest_batch = split_newest_batch(tables("customers"))
        ids_df = (
            earlier_batches.select(KEY)
            .distinct()
            .subtract(latest_batch.select(KEY).distinct())
        )
    else:
        ids_df = constant_rows(
            spark,
            [{KEY: int(raw_id)} for raw_id in customer_ids.split(",")],
            f"{KEY} bigint",
        )

    counts_before = dict(
        count_rows({name: tables(name) for name in REPORTED_TABLES}).collect()
    )
    erased_counts = erase_customers(warehouse, ids_df)
    report_rows = [
        {
            "table_name": name,
            "rows_before": counts_before[name],
            "erased_rows": erased_counts[get_model_table(warehouse, name).name],
        }
        for name in REPORTED_TABLES
    ]
    counts_after = count_cells(
        {name: tables(name) for name in REPORTED_TABLES}
    ).withColumnRenamed("row_count", "rows_after")
    report = constant_rows(
        spark, report_rows, "table_name string, rows_before bigint, erased_rows bigint"
    )
    return report.join(counts_after, "table_name")


def _erase_from(table: Table, erased: DataFrame) -> int:
    info, df = table.info(), table.read()
    match_counts = (
        join_dimension(df, erased, KEY, "left_semi")
        .groupBy(*info.partition_by)
        .count()
        .filter("count > 0")
        .collect()
    )
    if match_counts and "transaction_id" not in df.columns:
        table.replace(
            join_dimension(df, erased, KEY, "left_anti"),
            info.partition_by,
            info.run,
            info.buckets,
        )
    elif match_counts and not info.partition_by:
        table.replace(_anonymize_sales(df, erased), run=info.run)
    elif match_counts:
        partition_filters = [
            all_of(col(name).eqNullSafe(row[name]) for name in info.partition_by)
            for row in match_counts
        ]
        table.replace_partitions(
            _anonymize_sales(df.filter(any_of(partition_filters)), erased),
            info.partition_by,
        )
    table.blank_previous_rows()
    return sum(row["count"] for row in match_counts)


def _anonymize_sales(sales: DataFrame, erased: DataFrame) -> DataFrame:
    masked_cols = {
        name: when(isnull("_erased"), col(name))
        for name in IDENTIFYING_COLUMNS
        if name in sales.columns
    }
    return join_dimension(sales, erased, KEY).withColumns(masked_cols).drop("_erased")
