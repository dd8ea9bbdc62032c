"""Streaming validation of recipes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from staranise.functions.logic import any_of, is_true
from staranise.operators.lookup import join_dimension, build_membership_dimension
from staranise.parallel import run_concurrently
from staranise.plans.intermediate import keyed_recipes
from staranise.plans.model import open_tables
from staranise.plans.rules import (
    RATIOS_SUM_TO_ONE,
    RATIOS_ARE_FRACTIONS,
    YIELD_IS_PERCENTAGE,
)
from staranise.plans.staging import stage_recipes
from staranise.sources.registry import RECIPES
from staranise.storage.scratch import materialize
from staranise.storage.warehouse import Warehouse
from staranise.streaming.feeds import (
    NAMESPACE,
    Inbox,
    append_once,
    for_each_micro_batch,
)
from staranise.streaming.replay import replay

ACCEPTED_TABLE = "accepted_recipes"
QUARANTINE_TABLE = "quarantined_recipes"
VIOLATIONS_TABLE = "recipe_violations"

QUARANTINE_RULES = {
    "bad_total": RATIOS_SUM_TO_ONE,
    "bad_ratio": RATIOS_ARE_FRACTIONS,
    "bad_yield": YIELD_IS_PERCENTAGE,
}
_VIOLATION_COLUMNS = (*QUARANTINE_RULES, "quarantined", "unknown_ingredient")


def recipe_feed(
    warehouse: Warehouse, inbox: Inbox, ingredients: DataFrame
) -> DataStreamWriter:
    """Append each incoming recipe row to the accepted or quarantine table, and count rule violations.

    Unknown ingredients are a known source defect, so they are counted but do not cause a row to be quarantined.
    """
    lookup_df = materialize(
        build_membership_dimension(ingredients, "ingredient_id", "known_ingredient"),
        "known_ingredients",
    )

    def write_batch(batch_df: DataFrame, micro_batch: int) -> None:
        counts_df = (
            join_dimension(batch_df, lookup_df, "ingredient_id")
            .withColumn("unknown_ingredient", isnull("known_ingredient"))
            .groupBy("batch_number")
            .agg(
                count("*").alias("row_count"),
                *[count_if(name).alias(name) for name in _VIOLATION_COLUMNS]
            )
        )
        outputs = {
            ACCEPTED_TABLE: batch_df.filter("NOT quarantined").drop(
                *_VIOLATION_COLUMNS
            ),
            QUARANTINE_TABLE: batch_df.filter("quarantined").drop("quarantined"),
            VIOLATIONS_TABLE: counts_df,
        }
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(append_once, warehouse.table(NAMESPACE, name), df, micro_batch)
                for name, df in outputs.items()
            ],
        )

    flagged_df = (
        keyed_recipes(stage_recipes(inbox.read(warehouse.spark, RECIPES)))
        .withColumns(
            {name: is_true(rule.broken()) for name, rule in QUARANTINE_RULES.items()}
        )
        .withColumn("quarantined", any_of(map(col, QUARANTINE_RULES)))
    )
    return for_each_micro_batch(warehouse, VIOLATIONS_TABLE, flagged_df, write_batch)


def get_violation_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row and violation counts accumulated so far for each export batch."""
    counts_df = warehouse.table(NAMESPACE, VIOLATIONS_TABLE).read()
    return counts_df.groupBy("batch_number").agg(
        *[F.sum(name).alias(name) for name in ("row_count", *_VIOLATION_COLUMNS)]
    )


def stream_recipe_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recipes through validation, across a restart, and count the violations per export batch."""
    warehouse = Warehouse.fresh(spark, "live_recipes")
    tables = open_tables(spark, data_dir)
    replay(
        tables(RECIPES.name),
        partial(recipe_feed, warehouse, ingredients=tables("dim_ingredients")),
    )
    return get_violation_counts(warehouse)
