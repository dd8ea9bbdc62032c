"""Jobs that build entire layers and return audit counts for the written tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from staranise.operators.frames import constant_rows, union_all
from staranise.plans.audit import count_cells, count_rows
from staranise.plans.build import build, log_flavour_changes, resume, write_tables
from staranise.plans.model import (
    DERIVATIONS,
    INTERMEDIATE,
    LAYER_BY_TABLE,
    MARTS,
    STAGING,
    derive,
    get_model_table,
    open_tables,
    open_stored_tables,
    list_layer_tables,
    resolve_dependencies,
)
from staranise.quality.suite import Expectations, check_warehouse
from staranise.sources.exports import ExportFolder
from staranise.storage.warehouse import Warehouse, is_warehouse

# The entity id and row key columns of each intermediate table.
_INTERMEDIATE_KEYS = {
    "int_customers": ("customer_id", "customer_id"),
    "int_providers": ("provider_id", "provider_id"),
    "int_flavours_scd2": ("flavour_id", "flavour_scd_key"),
    "int_recipes": ("recipe_id", "recipe_key"),
}


def staging_layer_build(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Rebuild the seven staging tables and return row and null counts for each."""
    return count_cells(
        _build_layer(into or Warehouse.fresh(spark, "staging_layer"), data_dir, STAGING)
    )


def intermediate_layer_build(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Rebuild the four intermediate tables and return row, distinct id, distinct key and null counts for each."""
    warehouse = into or Warehouse.fresh(spark, "intermediate_layer")
    tables = _build_layer(warehouse, data_dir, INTERMEDIATE)
    log_flavour_changes(warehouse)
    distinct_counts_df = union_all(
        tables[name].agg(
            lit(name).alias("table_name"),
            count_distinct(entity_id).alias("distinct_ids"),
            count_distinct(row_key).alias("distinct_keys"),
        )
        for name, (entity_id, row_key) in _INTERMEDIATE_KEYS.items()
    )
    audit_df = count_cells(tables).join(distinct_counts_df, "table_name")
    return audit_df.select(
        "table_name", "row_count", "distinct_ids", "distinct_keys", "null_cells"
    )


def marts_layer_build(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Publish the seven dimension and three fact tables, and return row and null counts for each."""
    return count_cells(
        _build_layer(into or Warehouse.fresh(spark, "marts_layer"), data_dir, MARTS)
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    into: Warehouse | None = None,
    multiline: bool = False,
    expectations: Expectations = None,
) -> DataFrame:
    """Build the warehouse from an export folder, run data quality checks, and return row counts for all 28 tables.

    Check results are written to ``quality.check_results``. The tables are retained even if checks fail.
    """
    warehouse = into or Warehouse.fresh(spark, "warehouse")
    build(warehouse, ExportFolder(spark, data_dir, multiline))
    check_warehouse(warehouse, expectations)
    return get_table_inventory(warehouse).drop("written_in_run")


def warehouse_build_restart(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Simulate recovery: stop a build in the intermediate layer, resume it, and report which run wrote each table.

    The second run relies only on state persisted by the first.
    """
    warehouse = into or Warehouse.fresh(spark, "restart")
    build(
        warehouse,
        ExportFolder(spark, data_dir),
        stop_after=list_layer_tables(INTERMEDIATE)[0],
    )
    resume(warehouse)
    return get_table_inventory(warehouse)


def get_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name``, ``row_count`` and ``written_in_run`` for each stored model table."""
    tables = {name: get_model_table(warehouse, name) for name in LAYER_BY_TABLE}
    run_by_table = {
        name: table.info().run for name, table in tables.items() if table.exists()
    }
    metadata_df = constant_rows(
        warehouse.spark,
        [
            {"layer": LAYER_BY_TABLE[name], "table_name": name, "written_in_run": run}
            for name, run in run_by_table.items()
        ],
        "layer string, table_name string, written_in_run int",
    )
    inventory_df = count_rows(_read_tables(warehouse, run_by_table)).join(
        metadata_df, "table_name"
    )
    return inventory_df.select("layer", "table_name", "row_count", "written_in_run")


def _build_layer(
    warehouse: Warehouse, data_dir: str, layer: str
) -> dict[str, DataFrame]:
    """Build a layer from stored tables. If ``data_dir`` has only exports, build its derived dependencies first."""
    spark = warehouse.spark
    names = (
        list_layer_tables(layer)
        if is_warehouse(spark, data_dir)
        else resolve_dependencies(list_layer_tables(layer))
    )
    names = [name for name in names if name in DERIVATIONS]
    read_source = open_tables(spark, data_dir)
    read_stored = open_stored_tables(warehouse)

    def read_input_table(name: str) -> DataFrame:
        return read_stored(name) if name in names else read_source(name)

    write_tables(warehouse, names, lambda name: derive(spark, name, read_input_table))
    return _read_tables(warehouse, list_layer_tables(layer))


def _read_tables(warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: get_model_table(warehouse, name).read() for name in names}
