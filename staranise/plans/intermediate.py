"""Intermediate layer: business rules that transform staged snapshots into entities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staranise.functions.keys import surrogate_key
from staranise.operators.history import two_batch_history
from staranise.operators.snapshots import EXPORT_ORDER, get_latest_snapshot_rows
from staranise.plans.rules import COMPONENTS, FLAVOUR_BATCHES, FLAVOUR_HISTORY

COMPONENT_COLUMNS = tuple(
    f"{component}_{suffix}" for component in COMPONENTS for suffix in ("id", "ratio")
)


def latest_customers(staged: DataFrame) -> DataFrame:
    """Return the latest exported row for each customer."""
    return get_latest_snapshot_rows(staged, "customer_id").drop(*EXPORT_ORDER)


def latest_providers(staged: DataFrame) -> DataFrame:
    """Return the latest exported row for each provider."""
    return get_latest_snapshot_rows(staged, "provider_id").drop(*EXPORT_ORDER)


def flavour_versions(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 description history for flavours present in both compared batches."""
    return two_batch_history(staged, FLAVOUR_HISTORY, *FLAVOUR_BATCHES)


def keyed_recipes(staged: DataFrame) -> DataFrame:
    """Add a surrogate key (from recipe id and batch) and the sum of the three ratios to each recipe row."""
    total_ratio = (
        col("raw_material_ratio") + col("flavour_ratio") + col("ingredient_ratio")
    )
    return staged.select(
        surrogate_key("recipe_id", "batch_number").alias("recipe_key"),
        "recipe_id",
        *COMPONENT_COLUMNS,
        total_ratio.alias("total_ratio"),
        "heat_process",
        "yield_percentage",
        "generation_date",
        "batch_number",
    )
