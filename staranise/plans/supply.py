"""Supply chain views linking flavours, recipes, ingredients and providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staranise.operators.lookup import join_dimension
from staranise.plans.model import TableReader


def deduplicate_ingredients(tables: TableReader, *columns: str) -> DataFrame:
    """Return one row per ingredient ID with the given columns. Assumes rows sharing an ID are exact duplicates."""
    return tables("dim_ingredients").select("ingredient_id", *columns).distinct()


def get_current_recipe_rows(recipes: DataFrame) -> DataFrame:
    """Return all rows from each recipe's latest batch, excluding rows with a null recipe ID."""
    latest_batches = recipes.groupBy("recipe_id").agg(
        F.max("batch_number").alias("newest_batch")
    )
    is_latest = col("batch_number") >= col("newest_batch")
    return join_dimension(
        recipes, latest_batches, "recipe_id", "left_semi", condition=is_latest
    )


def get_flavour_provider_pairs(tables: TableReader) -> DataFrame:
    """Return distinct pairs of ``flavour_id`` and known ``provider_id`` linked by a recipe in any batch."""
    providers = tables("dim_providers").select("provider_id")
    ingredient_providers = join_dimension(
        deduplicate_ingredients(tables, "provider_id"),
        providers,
        "provider_id",
        "left_semi",
    )
    flavour_ingredients = (
        tables("stg_recipes").select("flavour_id", "ingredient_id").dropna()
    )
    return (
        join_dimension(
            flavour_ingredients, ingredient_providers, "ingredient_id", "inner"
        )
        .select("flavour_id", "provider_id")
        .distinct()
    )
