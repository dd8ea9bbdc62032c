"""Incremental loading of delivered files through all layers of an existing warehouse."""

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, md5, struct, to_json, unhex

from staranise.functions.numbers import sum_or_zero
from staranise.incremental.progress import IncompleteSourceError
from staranise.ingest.deliveries import DELIVERY
from staranise.ingest.records import (
    LINEAGE_COLUMNS,
    get_accepted_records,
    parse_records,
    get_rejected_records,
)
from staranise.operators.frames import union_all
from staranise.operators.lookup import join_dimension
from staranise.parallel import run_concurrently
from staranise.plans.audit import count_rows
from staranise.plans.build import resume, build_missing_tables
from staranise.plans.journal import FINISHED, STARTED, Journal
from staranise.plans.model import (
    LAYER_BY_TABLE,
    LAYERS,
    STAGING,
    derive,
    open_derived_tables,
    get_model_table,
    open_stored_tables,
    list_layer_tables,
    resolve_dependencies,
)
from staranise.quality.suite import Expectations, check_warehouse
from staranise.sources.lines import read_landing_lines
from staranise.sources.registry import SOURCES
from staranise.storage import files
from staranise.storage.parquet import parquet_writer
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_records"

# Tables where a new source row can change existing rows, mapped to the key that scopes the change and its source.
# All other tables have one row per source row and are append-only.
KEYED_TABLES = {
    "int_customers": ("customer_id", "customers"),
    "dim_customers": ("customer_id", "customers"),
    "int_providers": ("provider_id", "providers"),
    "dim_providers": ("provider_id", "providers"),
    "int_flavours_scd2": ("flavour_id", "flavours"),
    "dim_flavours": ("flavour_id", "flavours"),
    "fct_provider_inventory": ("ingredient_id", "ingredients"),
}


def warehouse_delivery_update(
    spark: SparkSession,
    data_dir: str,
    into: Warehouse | None = None,
    expectations: Expectations = None,
) -> DataFrame:
    """Load delivered files through all four layers, validate the marts, and report row changes per table.

    An empty warehouse is first built from the exports in ``data_dir``.
    """
    warehouse = into or Warehouse.fresh(spark, "delivery_update")
    build_missing_tables(warehouse, data_dir, LAYER_BY_TABLE)
    return update_warehouse(
        warehouse, [read_landing_lines(spark, data_dir)], expectations
    )


def update_warehouse(
    warehouse: Warehouse,
    deliveries: Iterable[DataFrame],
    expectations: Expectations = None,
) -> DataFrame:
    """Ingest the deliveries in order, then run and record data quality checks on the resulting marts.

    Returns:
        One row per ``table_name``, including the rejected records table, with ``rows_before``, ``rows_added``,
        ``rows_removed`` and ``rows_after``. Entire rows are compared, so an update counts as both added and removed.
    """
    before_df = materialize(_snapshot_row_counts(warehouse), "contents")
    for lines in deliveries:
        ingest_delivery(warehouse, lines)
    check_warehouse(warehouse, expectations)

    after_df = _snapshot_row_counts(warehouse)
    snapshots_df = union_all(
        [
            before_df.withColumnRenamed("row_count", "old"),
            after_df.withColumnRenamed("row_count", "new"),
        ]
    )
    counts_df = snapshots_df.groupBy("table_name", "digest").agg(
        sum_or_zero("old").alias("old"), sum_or_zero("new").alias("new")
    )
    return counts_df.groupBy("table_name").agg(
        F.sum("old").alias("rows_before"),
        expr("sum(greatest(new - old, 0)) AS rows_added"),
        expr("sum(greatest(old - new, 0)) AS rows_removed"),
        F.sum("new").alias("rows_after"),
    )


def ingest_delivery(warehouse: Warehouse, lines: DataFrame) -> None:
    """Add the records of the files, known by name, that were not taken in before, and update the later layers.

    The files are listed in ``ingest.delivered_files`` before any table is touched. If a run fails, the next one
    completes the raw layer without doubling a row, and then rebuilds the layers that were left unfinished. The list
    outlasts a rebuild, whose exports are taken to include all earlier deliveries.

    Raises:
        IncompleteSourceError: If the lines lack files of a delivery that was interrupted.
    """
    manifest = warehouse.table("ingest", "delivered_files")
    incoming_files_df = materialize(
        lines.select("file_name").distinct(), "offered_files"
    )
    if not manifest.exists():
        manifest.put_partition(0, incoming_files_df.limit(0), [DELIVERY])

    marker_dir = warehouse.side_folder("deliveries")
    delivery_id = len(files.list_names(warehouse.spark, marker_dir))
    interrupted_files_df = manifest.read_partitions([delivery_id]).select("file_name")
    if not interrupted_files_df.subtract(incoming_files_df).isEmpty():
        raise IncompleteSourceError(
            f"delivery {delivery_id} of {manifest.name} was interrupted; offer its files again"
        )
    pending_ids = [] if interrupted_files_df.isEmpty() else [delivery_id]
    new_files_df = materialize(
        incoming_files_df.subtract(manifest.read().select("file_name")), "new_files"
    )
    if (
        skipped_count := incoming_files_df.count()
        - new_files_df.count()
        - interrupted_files_df.count()
    ):
        logger.warning(
            "%d of the offered files were taken in before and are skipped",
            skipped_count,
        )
    if not new_files_df.isEmpty():
        pending_ids.append(delivery_id + len(pending_ids))
        manifest.put_partition(pending_ids[-1], new_files_df, [DELIVERY])

    for delivery_id in pending_ids:
        journal = Journal(warehouse)
        was_up_to_date = not journal.unfinished_layers()
        run = journal.next_run()
        journal.record(run, STAGING, STARTED)
        delivery_lines = join_dimension(
            lines, manifest.read_partitions([delivery_id]), "file_name", "left_semi"
        )
        new_records = _append_to_raw(warehouse, delivery_lines, delivery_id)
        files.create_text_file(warehouse.spark, f"{marker_dir}/{delivery_id:08d}", "")
        if was_up_to_date:
            _update_downstream_layers(warehouse, new_records, journal, run)
    resume(warehouse)


def _append_to_raw(
    warehouse: Warehouse, lines: DataFrame, number: int
) -> dict[str, DataFrame]:
    """Write a delivery's valid and rejected records, and return the valid records for each source that has any."""
    parsed_df = materialize(
        parse_records(lines, SOURCES.values(), need_keys=True),
        "records",
        partition_by=["source"],
    )
    delivered_sources = (
        parsed_df.filter("reason IS NULL").select("source").distinct().collect()
    )
    new_records = {
        name: get_accepted_records(parsed_df, SOURCES[name]).drop(*LINEAGE_COLUMNS)
        for (name,) in delivered_sources
    }
    write_quarantine = partial(
        warehouse.table("quarantine", REJECTED_TABLE).put_partition,
        number,
        get_rejected_records(parsed_df),
        [DELIVERY],
    )
    append_tasks = [
        partial(_append_once, get_model_table(warehouse, name), rows, number)
        for name, rows in new_records.items()
    ]
    run_concurrently(warehouse.spark, [write_quarantine, *append_tasks])
    return new_records


def _append_once(table: Table, rows: DataFrame, number: int) -> None:
    """Append rows idempotently through a hidden staging directory, so a retry moves only the remaining files."""
    spark, info = table.spark, table.info()
    if widened_types := dict(
        set(rows.dtypes)
        - {(field.name, field.dataType.simpleString()) for field in info.schema}
    ):
        # A typed export has integers where delivered files may have fractional values. The column is widened once.
        table.widen(widened_types)

    table_path = table.path
    staging_dir = f"{table_path}/_delivery-{number}"
    if not files.exists(spark, f"{staging_dir}/_written"):
        parquet_writer(rows, info.partition_by).save(staging_dir, mode="overwrite")
        files.create_text_file(spark, f"{staging_dir}/_written", "")
    for source_path in files.glob_paths(
        spark, staging_dir + "/*=*" * len(info.partition_by) + "/part-*"
    ):
        target_path = table_path + source_path.removeprefix(staging_dir)
        files.make_folder(spark, target_path.rpartition("/")[0])
        files.move(spark, source_path, target_path)
    table.register()


def _update_downstream_layers(
    warehouse: Warehouse,
    new_records: Mapping[str, DataFrame],
    journal: Journal,
    run: int,
) -> None:
    spark = warehouse.spark
    read_stored = open_stored_tables(warehouse)
    read_new_rows = open_derived_tables(
        spark,
        lambda name: (
            new_records[name] if name in new_records else read_stored(name).limit(0)
        ),
    )
    affected_tables = [
        name
        for name in LAYER_BY_TABLE
        if new_records.keys() & resolve_dependencies([name])
    ]

    def find_changed_keys(key: str, source: str) -> DataFrame:
        keys_df = read_new_rows(source).select(key)
        if source == "ingredients":
            provider_ids_df = (
                read_new_rows("providers").select("provider_id").distinct()
            )
            keys_df = keys_df.union(
                join_dimension(
                    read_stored("stg_ingredients"),
                    provider_ids_df,
                    "provider_id",
                    "left_semi",
                ).select(key)
            )
        return materialize(keys_df.distinct(), "changed_keys")

    # Each key set is reused in several joins. Materializing it gives Spark its size, so a small set can be
    # broadcast to avoid shuffling the tables.
    key_specs = list(
        {KEYED_TABLES[name] for name in affected_tables if name in KEYED_TABLES}
    )
    changed_keys = dict(
        zip(
            key_specs,
            run_concurrently(
                spark, [partial(find_changed_keys, *spec) for spec in key_specs]
            ),
        )
    )

    def update_table(name: str) -> None:
        table = get_model_table(warehouse, name)
        if name not in KEYED_TABLES:
            table.append(read_new_rows(name))
            return
        key = KEYED_TABLES[name][0]
        keys_df = changed_keys[KEYED_TABLES[name]]

        def read_affected_rows(input_name: str) -> DataFrame:
            input_df = read_stored(input_name)
            return (
                join_dimension(input_df, keys_df, key, "left_semi")
                if key in input_df.columns
                else input_df
            )

        unchanged_df = join_dimension(table.read(), keys_df, key, "left_anti")
        table.replace(
            unchanged_df.unionByName(derive(spark, name, read_affected_rows)), run=run
        )

    for layer in LAYERS[1:]:
        run_concurrently(
            spark,
            [
                partial(update_table, name)
                for name in list_layer_tables(layer)
                if name in affected_tables
            ],
        )
        journal.record(run, layer, FINISHED)


def _snapshot_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return a ``row_count`` per append-only table, and per row hash (``digest``) for tables that can lose rows."""
    tables = {name: get_model_table(warehouse, name) for name in LAYER_BY_TABLE}
    tables[REJECTED_TABLE] = warehouse.table("quarantine", REJECTED_TABLE)
    stored_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    row_counts_df = count_rows(
        {
            name: stored_dfs.get(name, warehouse.spark.range(0))
            for name in tables.keys() - KEYED_TABLES
        }
    )
    row_hash = unhex(md5(to_json(struct("*")))).alias("digest")
    row_hash_dfs = [
        stored_dfs[name].select(lit(name).alias("table_name"), row_hash)
        for name in KEYED_TABLES
    ]
    return union_all(
        [row_counts_df, union_all(row_hash_dfs).withColumn("row_count", lit(1))]
    )
