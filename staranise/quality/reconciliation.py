"""Reconciliation and drift checks that compare layers and batches, so they need no predefined expected values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, rint, struct, when

from staranise.functions.logic import is_true
from staranise.functions.numbers import sum_or_zero
from staranise.operators.frames import union_all
from staranise.operators.snapshots import BATCH
from staranise.plans.audit import null_count_per_row
from staranise.plans.build import build_missing_tables
from staranise.plans.model import LAYER_BY_TABLE, RAW, open_tables, open_stored_tables
from staranise.sources.registry import SOURCES
from staranise.storage.warehouse import Warehouse, is_warehouse

# Tables that must preserve every source row, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    "sales_transactions": {
        "sales_transactions": "amount_dollar",
        "stg_sales_transactions": "amount_dollars",
        "fct_sales_transactions": "amount_dollars",
    },
    "ingredients": {
        "ingredients": "weight_in_grams",
        "stg_ingredients": "weight_in_grams",
        "dim_ingredients": "weight_in_grams",
        "fct_provider_inventory": "weight_in_grams",
    },
    "recipes": {
        "recipes": "yield",
        "stg_recipes": "yield_percentage",
        "int_recipes": "yield_percentage",
        "dim_recipes": "yield_percentage",
        "fct_recipe_composition": "yield_percentage",
    },
}


def layer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and control totals for sales, ingredients and recipes from the raw layer to the marts.

    A table is ``reconciled`` if both match its raw table. A mismatch means rows were dropped or duplicated, or
    the table was not rebuilt after the last load. If ``data_dir`` contains exports, the layers are persisted first.
    """
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
    else:
        warehouse = Warehouse.fresh(spark, "control_totals")
        build_missing_tables(
            warehouse,
            data_dir,
            [
                name
                for column_by_table in CONTROL_COLUMNS.values()
                for name in column_by_table
            ],
        )
    tables = open_stored_tables(warehouse)
    totals = union_all(
        tables(name).agg(
            lit(source).alias("source"),
            lit(LAYER_BY_TABLE[name]).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_zero(rint(col(control_column) * 100).cast("long")).alias(
                "hundredths"
            ),
        )
        for source, column_by_table in CONTROL_COLUMNS.items()
        for name, control_column in column_by_table.items()
    )
    metrics = struct("row_count", "hundredths")
    raw_metrics = F.max(when(col("layer") == RAW, metrics)).over(
        Window.partitionBy("source")
    )
    reconciliation = totals.withColumns(
        {"control_total": col("hundredths") / 100, "reconciled": metrics == raw_metrics}
    )
    return reconciliation.drop("hundredths")


def source_batch_drift(
    spark: SparkSession,
    data_dir: str,
    max_row_change: float = 0.5,
    max_null_change: float = 0.05,
) -> DataFrame:
    """Compare each export batch's row count and null rate with the previous batch from the same source.

    A batch is ``suspicious`` if its row count changes by more than the fraction ``max_row_change``, or its null
    rate across all cells by more than ``max_null_change``. This can indicate a truncated file or an all-null column.
    """
    tables = open_tables(spark, data_dir)

    def select_null_counts(source: str) -> DataFrame:
        df = tables(source)
        column_count = lit(len(df.columns))
        return df.select(
            lit(source).alias("source"),
            BATCH,
            null_count_per_row(df).alias("nulls"),
            column_count.alias("cells"),
        )

    batch_stats = (
        union_all(map(select_null_counts, SOURCES))
        .groupBy("source", BATCH)
        .agg(
            count("*").alias("row_count"),
            (F.sum("nulls") / F.sum("cells")).alias("null_share"),
        )
    )
    batch_window = Window.partitionBy("source").orderBy(BATCH)
    batch_drift = batch_stats.withColumns(
        {
            "row_change": col("row_count") / lag("row_count").over(batch_window) - 1,
            "null_change": col("null_share") - lag("null_share").over(batch_window),
        }
    )
    exceeds_threshold = (F.abs("row_change") > max_row_change) | (
        F.abs("null_change") > max_null_change
    )
    return batch_drift.withColumn("suspicious", is_true(exceeds_threshold))
