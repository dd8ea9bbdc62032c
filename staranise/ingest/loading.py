"""Jobs that load a delivery and quarantine invalid records."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from staranise.functions.numbers import sum_or_zero
from staranise.ingest.deliveries import read_delivered, store_by_file
from staranise.ingest.records import (
    LINEAGE_COLUMNS,
    get_accepted_records,
    parse_records,
    get_rejected_records,
)
from staranise.operators.frames import constant_rows, union_all
from staranise.parallel import run_concurrently
from staranise.plans.audit import count_cells
from staranise.plans.build import write_tables
from staranise.plans.model import STAGING, get_model_table
from staranise.plans.staging import stage_sales
from staranise.sources.lines import read_landing_lines, source_folder
from staranise.sources.registry import SALES, SOURCES, Source
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse


def rejections_table(warehouse: Warehouse, suffix: str = "lines") -> Table:
    """Return the quarantine table that accumulates rejected records across deliveries for the sender to review."""
    return warehouse.table("quarantine", f"rejected_{suffix}")


def raw_layer_load(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Load each source's delivered files as is into its raw table and report loaded and rejected row counts.

    A source with no files is reported as ``missing`` and keeps any existing raw table. Downstream layers
    become stale, so a resumed build refreshes them.
    """
    warehouse = into or Warehouse.fresh(spark, "raw_layer")
    lines = read_landing_lines(spark, data_dir)
    parse = partial(
        materialize,
        parse_records(lines, SOURCES.values()),
        "records",
        partition_by=["source"],
    )
    parsed_df, file_counts = run_concurrently(
        spark, [parse, partial(_count_files, lines)]
    )
    raw_dfs = {
        name: get_accepted_records(parsed_df, SOURCES[name]).drop(*LINEAGE_COLUMNS)
        for name in file_counts
    }
    store_raw_layer(warehouse, raw_dfs, get_rejected_records(parsed_df), lines)
    return _build_load_report(
        spark,
        file_counts,
        {name: get_model_table(warehouse, name) for name in raw_dfs},
        get_rejected_records(parsed_df),
    )


def store_raw_layer(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    rejected_df: DataFrame,
    lines: DataFrame,
) -> None:
    """Overwrite the raw tables of delivered sources, warn about missing sources, and quarantine rejected records."""
    write_raw_tables = partial(write_tables, warehouse, SOURCES, raw_dfs.get)
    run_concurrently(
        warehouse.spark,
        [
            write_raw_tables,
            partial(store_by_file, rejections_table(warehouse), rejected_df, lines),
        ],
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Quarantine each invalid record with its file name, line number and rejection reason."""
    quarantine = rejections_table(into or Warehouse.fresh(spark, "rejected_lines"))
    lines = read_landing_lines(spark, data_dir)
    store_by_file(
        quarantine, get_rejected_records(parse_records(lines, SOURCES.values())), lines
    )
    return read_delivered(quarantine)


def landed_sales_staging(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Incrementally stage delivered sales files, keeping each row's file name and line number for lineage."""
    warehouse = into or Warehouse.fresh(spark, "landed_sales")
    staging_table = warehouse.table(STAGING, "stg_landed_sales")
    lines = read_landing_lines(spark, data_dir)
    store_by_file(
        staging_table, stage_sales(take_delivery(warehouse, lines, SALES)), lines
    )
    return read_delivered(staging_table)


def take_delivery(warehouse: Warehouse, lines: DataFrame, source: Source) -> DataFrame:
    """Quarantine a source's invalid records and return its valid records with lineage columns."""
    parsed_df = materialize(parse_records(lines, [source]), "records")
    store_by_file(
        rejections_table(warehouse, source.name), get_rejected_records(parsed_df), lines
    )
    return get_accepted_records(parsed_df, source)


def _count_files(lines: DataFrame) -> dict[str, int]:
    """Count files per source, omitting sources with no files."""
    file_sources_df = (
        lines.select("file_name").distinct().select(source_folder().alias("source"))
    )
    return dict(
        file_sources_df.filter(col("source").isin(*SOURCES))
        .groupBy("source")
        .count()
        .collect()
    )


def _build_load_report(
    spark: SparkSession,
    file_counts: Mapping[str, int],
    raw_tables: Mapping[str, Table],
    rejected_df: DataFrame,
) -> DataFrame:
    file_count_rows = [
        {"source": name, "file_count": file_counts.get(name, 0)} for name in SOURCES
    ]
    metric_dfs = [
        constant_rows(
            spark,
            file_count_rows,
            "source string, file_count bigint, row_count bigint, null_cells bigint",
        ),
        rejected_df.select("source", "reason"),
    ]
    if raw_tables:
        loaded_counts_df = count_cells(
            {name: table.read() for name, table in raw_tables.items()}
        )
        metric_dfs.append(loaded_counts_df.withColumnRenamed("table_name", "source"))
    return (
        union_all(metric_dfs)
        .groupBy("source")
        .agg(
            when(F.sum("file_count") > 0, "loaded")
            .otherwise("missing")
            .alias("status"),
            F.sum("file_count").alias("file_count"),
            sum_or_zero("row_count").alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
            sum_or_zero("null_cells").alias("null_cells"),
        )
    )
