"""Change feeds derived from successive exports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, zeroifnull

from staranise.functions.numbers import to_cents, to_dollars
from staranise.operators.history import compare_batches
from staranise.operators.latest import find_duplicate_candidates
from staranise.operators.snapshots import BATCH, diff_snapshots, get_changed_rows
from staranise.plans.intermediate import COMPONENT_COLUMNS
from staranise.plans.model import open_tables
from staranise.plans.rules import FLAVOUR_BATCHES, FLAVOUR_HISTORY

# Columns that define a recipe. Yield is excluded because it is a result of the formulation.
FORMULATION_COLUMNS = (*COMPONENT_COLUMNS, "heat_process")

SALE_DETAIL_COLUMNS = (
    "customer_id",
    "flavour_id",
    "quantity_liters",
    "transaction_date",
    "amount_dollars",
)


def provider_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots into a change feed of added, removed and changed providers.

    A provider missing from one snapshot is reported as removed, then added. Export date changes are ignored.
    """
    attributes = ("name", "city", "country")
    snapshots = open_tables(spark, data_dir)("stg_providers")
    changes = diff_snapshots(
        snapshots, "provider_id", [f"provider_{attr}" for attr in attributes]
    )
    diff_exprs = [
        f"{side}.provider_{attr} AS {side}_{attr}"
        for attr in attributes
        for side in ("old", "new")
    ]
    return changes.selectExpr("provider_id", BATCH, "change_type", *diff_exprs)


def recipe_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report formulation changes between each recipe's successive batches, with the change in yield."""
    recipes = open_tables(spark, data_dir)("stg_recipes")
    return get_changed_rows(
        recipes, "recipe_id", FORMULATION_COLUMNS, carried=["yield_percentage"]
    ).select(
        "recipe_id",
        BATCH,
        col(f"previous.{BATCH}").alias("previous_batch"),
        "changed_columns",
        (col("yield_percentage") - col("previous.yield_percentage")).alias(
            "yield_change"
        ),
    )


def sales_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales corrected by a later batch, with the changed columns and the volume and revenue deltas.

    Rows resent without changes are ignored. Null quantities and amounts are treated as zero.
    """

    def compute_delta(measure: Callable[[str], Column], name: str) -> Column:
        return zeroifnull(measure(name)).cast("long") - zeroifnull(
            measure(f"previous.{name}")
        )

    sales = find_duplicate_candidates(
        open_tables(spark, data_dir)("stg_sales_transactions"), ["transaction_id"]
    )
    return get_changed_rows(sales, "transaction_id", SALE_DETAIL_COLUMNS).select(
        "transaction_id",
        BATCH,
        col(f"previous.{BATCH}").alias("previous_batch"),
        "changed_columns",
        compute_delta(col, "quantity_liters").alias("liters_change"),
        to_dollars(compute_delta(to_cents, "amount_dollars")).alias("revenue_change"),
    )


def flavour_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flavours that changed between the compared batches and those present in only one batch."""
    snapshots = open_tables(spark, data_dir)("stg_flavours")
    in_first = isnotnull("before")
    in_second = isnotnull("after")
    return compare_batches(snapshots, FLAVOUR_HISTORY, *FLAVOUR_BATCHES).agg(
        count_if(in_first & in_second).alias("total_flavours"),
        count_if("changed").alias("changed_flavours"),
        count_if(~in_second).alias("only_batch_1"),
        count_if(~in_first).alias("only_batch_2"),
    )
