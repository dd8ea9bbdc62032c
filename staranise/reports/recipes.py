"""Recipe cost, component usage and yield reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    stddev_samp,
    struct,
    when,
)

from staranise.functions.numbers import divide_if_positive
from staranise.operators.lookup import join_dimension
from staranise.operators.median import aggregate_with_median
from staranise.plans.model import open_tables
from staranise.plans.rules import (
    COMPONENTS,
    RATIOS_SUM_TO_ONE,
    RATIOS_ARE_FRACTIONS,
    YIELD_IS_PERCENTAGE,
)
from staranise.plans.supply import get_current_recipe_rows, deduplicate_ingredients

GRAMS_PER_KILOGRAM = 1000


def recipe_ingredient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipe row's ingredient cost per kilogram of mix and, adjusted for yield, of finished product."""
    tables = open_tables(spark, data_dir)
    prices = deduplicate_ingredients(tables, "provider_id", "cost_per_gram")
    ingredient_cost = (
        GRAMS_PER_KILOGRAM * col("cost_per_gram") * col("ingredient_ratio")
    )
    cost_per_kg_mix = divide_if_positive(ingredient_cost, "total_ratio")
    cost_per_kg_product = when(
        YIELD_IS_PERCENTAGE.kept(),
        divide_if_positive(cost_per_kg_mix * 100, "yield_percentage"),
    )
    salt_columns = ("recipe_id", "ingredient_ratio", "yield_percentage")
    return join_dimension(
        tables("fct_recipe_composition"),
        prices,
        "ingredient_id",
        spread_by=salt_columns,
    ).select(
        "recipe_id",
        "batch_number",
        "ingredient_id",
        "provider_id",
        "cost_per_gram",
        cost_per_kg_mix.alias("cost_per_kg_mix"),
        cost_per_kg_product.alias("cost_per_kg_product"),
    )


def recipe_component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage statistics for every raw material, flavour and ingredient referenced by a recipe.

    Out-of-range ratios and yields are excluded from the means and the maximum.
    """
    component_structs = [
        f"struct('{name}' AS component_type, {name}_id AS component_id, {name}_ratio AS ratio)"
        for name in COMPONENTS
    ]
    recipes = open_tables(spark, data_dir)("fct_recipe_composition")
    component_rows = recipes.selectExpr(
        "recipe_id",
        "yield_percentage",
        f"inline(array({', '.join(component_structs)}))",
    )
    valid_ratio = when(col("ratio").between(0, 1), col("ratio"))
    return (
        component_rows.dropna(subset=["component_id"])
        .groupBy("component_type", "component_id")
        .agg(
            count("*").alias("recipe_rows"),
            count_distinct("recipe_id").alias("distinct_recipes"),
            avg(valid_ratio).alias("mean_ratio"),
            F.max(valid_ratio).alias("max_ratio"),
            avg(when(YIELD_IS_PERCENTAGE.kept(), col("yield_percentage"))).alias(
                "mean_yield"
            ),
        )
    )


def yield_by_heat_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and standard deviation of valid yields by raw material and heat process."""
    tables = open_tables(spark, data_dir)
    yield_stats = aggregate_with_median(
        tables("fct_recipe_composition").filter(YIELD_IS_PERCENTAGE.kept()),
        ["raw_material_id", "heat_process"],
        "yield_percentage",
        count("*").alias("recipe_rows"),
        avg("yield_percentage").alias("mean_yield"),
        stddev_samp("yield_percentage").alias("stddev_yield"),
        (F.min("yield_percentage") == F.max("yield_percentage")).alias("all_equal"),
    )
    # Floating-point error from merging partial means can give identical yields a non-zero standard deviation.
    stddev_yield = when(col("all_equal") & (col("recipe_rows") > 1), 0.0).otherwise(
        col("stddev_yield")
    )
    return yield_stats.join(
        tables("dim_raw_materials"), "raw_material_id", "left"
    ).select(
        "raw_material_id",
        "raw_material_name",
        "heat_process",
        "recipe_rows",
        "mean_yield",
        col("median").alias("median_yield"),
        stddev_yield.alias("stddev_yield"),
    )


def best_recipe_per_flavour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the valid current recipe with the highest yield for each flavour, breaking ties by lowest recipe id.

    There is no fallback to an older revision when the current one fails validation.
    """
    current_recipes = get_current_recipe_rows(
        open_tables(spark, data_dir)("fct_recipe_composition")
    )
    is_valid = (
        RATIOS_ARE_FRACTIONS.kept()
        & RATIOS_SUM_TO_ONE.kept()
        & YIELD_IS_PERCENTAGE.kept()
    )
    candidates = (
        current_recipes.filter(is_valid & isnotnull("flavour_id"))
        .groupBy("flavour_id", "recipe_id", "batch_number")
        .agg(F.max("yield_percentage").alias("yield_percentage"))
    )
    sort_key = struct(
        -col("yield_percentage"), "recipe_id", "batch_number", "yield_percentage"
    )
    return (
        candidates.groupBy("flavour_id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("candidate_recipes"))
        .select(
            "flavour_id",
            "best.recipe_id",
            "best.batch_number",
            "best.yield_percentage",
            "candidate_recipes",
        )
    )
