"""Supply chain reports that link sales to the ingredients and providers they depend on."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from staranise.functions.dates import quarter_index, quarter_label
from staranise.functions.logic import is_true
from staranise.functions.numbers import sum_or_zero, to_dollars
from staranise.operators.frames import union_all
from staranise.operators.lookup import join_dimension
from staranise.plans.model import open_tables
from staranise.plans.supply import (
    get_current_recipe_rows,
    deduplicate_ingredients,
    get_flavour_provider_pairs,
)
from staranise.reports.measures import (
    get_sales_cutoff_date,
    liters,
    filter_purchases,
    revenue_cents,
    sales_rows,
)
from staranise.storage.scratch import materialize


def ingredient_demand_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarterly ingredient demand by allocating each flavour's liters sold across its current recipes."""
    tables = open_tables(spark, data_dir)
    sales = filter_purchases(tables("fct_sales_transactions"), "flavour_id")
    demand = compute_ingredient_demand(
        sales, tables("fct_recipe_composition"), quarter_index("transaction_date")
    )
    return demand.select(
        "ingredient_id",
        quarter_label("period").alias("year_quarter"),
        "demand_liters",
        "flavour_count",
    )


def ingredient_stock_cover(
    spark: SparkSession,
    data_dir: str,
    last_day: str | None = None,
    days: int = 90,
    grams_per_liter: float = 1000.0,
) -> DataFrame:
    """Estimate days of stock cover per ingredient from average demand over the ``days`` days ending on ``last_day``.

    ``last_day`` defaults to the sales cutoff date. Only ingredients with demand are returned. Stock and cover are
    null if the ingredient is not ``in_catalogue`` or its weight is null, and 0 if its weight is negative.
    """
    tables = open_tables(spark, data_dir)
    end_date = to_date(lit(last_day or get_sales_cutoff_date(tables)))
    sales = tables("fct_sales_transactions").filter("quantity_liters > 0")
    recent_sales = sales.filter(
        col("transaction_date").between(date_sub(end_date, days - 1), end_date)
    )
    demand = compute_ingredient_demand(
        recent_sales, tables("fct_recipe_composition"), end_date
    )
    stock = deduplicate_ingredients(
        tables, "provider_id", "weight_in_grams"
    ).withColumn("in_catalogue", lit(True))

    stock_grams = when(col("weight_in_grams") < 0, 0.0).otherwise(
        col("weight_in_grams")
    )
    daily_demand_grams = col("demand_liters") * grams_per_liter / days
    return demand.join(stock, "ingredient_id", "left").select(
        "ingredient_id",
        is_true("in_catalogue").alias("in_catalogue"),
        "provider_id",
        "flavour_count",
        stock_grams.alias("stock_grams"),
        daily_demand_grams.alias("daily_demand_grams"),
        try_divide(stock_grams, daily_demand_grams).alias("days_of_cover"),
    )


def compute_ingredient_demand(
    sales: DataFrame, recipes: DataFrame, period: Column
) -> DataFrame:
    """Compute ``demand_liters`` and ``flavour_count`` per ``ingredient_id`` and ``period``.

    ``period`` is a column expression evaluated on ``sales``. Each flavour's liters are split evenly across its
    current recipe rows with a valid ingredient ratio. Both sides are pre-aggregated, so each flavour-ingredient
    pair joins to one row per period.
    """
    valid_recipe_rows = (
        get_current_recipe_rows(recipes)
        .dropna(subset=["flavour_id", "ingredient_id"])
        .filter("ingredient_ratio > 0 AND ingredient_ratio <= 1")
    )
    ingredient_usage = valid_recipe_rows.groupBy("flavour_id", "ingredient_id").agg(
        count("*").alias("rows"), F.sum("ingredient_ratio").alias("ratios")
    )
    ingredient_usage = materialize(ingredient_usage, "ingredient_uses")

    liters_sold = sales.groupBy("flavour_id", period.alias("period")).agg(liters())
    recipe_row_counts = ingredient_usage.groupBy("flavour_id").agg(
        F.sum("rows").alias("recipe_rows")
    )
    allocations = liters_sold.join(recipe_row_counts, "flavour_id").selectExpr(
        "flavour_id", "period", "liters / recipe_rows AS liters_per_row"
    )
    return (
        join_dimension(
            ingredient_usage,
            materialize(allocations, "flavour_shares"),
            "flavour_id",
            "inner",
        )
        .groupBy("ingredient_id", "period")
        .agg(
            F.sum(col("liters_per_row") * col("ratios")).alias("demand_liters"),
            count("*").alias("flavour_count"),
        )
    )


def provider_revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per provider from all flavours it supplies and from those where it is the sole provider."""
    tables = open_tables(spark, data_dir)
    flavour_provider_pairs = materialize(
        get_flavour_provider_pairs(tables), "supply_links"
    )
    sales = tables("fct_sales_transactions").select("flavour_id", "amount_dollars")
    flavour_revenue = (
        union_all([flavour_provider_pairs, sales])
        .groupBy("flavour_id")
        .agg(revenue_cents(), (count("provider_id") == 1).alias("has_sole_provider"))
    )
    return (
        join_dimension(flavour_provider_pairs, flavour_revenue, "flavour_id", "inner")
        .groupBy("provider_id")
        .agg(
            count("*").alias("flavour_count"),
            to_dollars(F.sum("cents")).alias("exposed_revenue"),
            count_if("has_sole_provider").alias("sole_flavour_count"),
            to_dollars(sum_or_zero(when(col("has_sole_provider"), col("cents")))).alias(
                "sole_revenue"
            ),
        )
    )


def provider_recall_trace(
    spark: SparkSession, data_dir: str, provider_id: int = 1
) -> DataFrame:
    """Find customers who bought flavours containing a provider's recalled ingredients at the time of sale.

    A sale with a null date counts as affected if any recipe for its flavour ever contained a recalled ingredient.
    """
    tables = open_tables(spark, data_dir)
    recalled = (
        tables("stg_ingredients")
        .filter(col("provider_id") == provider_id)
        .select("ingredient_id")
        .distinct()
    )
    intervals = materialize(
        _get_usage_intervals(tables("stg_recipes"), materialize(recalled, "recalled")),
        "recall_spells",
    )

    sale_date = col("transaction_date")
    in_interval = (col("start") <= unix_date(sale_date)) & (
        unix_date(sale_date) < col("stop")
    )
    sales = tables("fct_sales_transactions").filter("quantity_liters > 0")
    return (
        join_dimension(
            sales,
            intervals,
            "flavour_id",
            "left_semi",
            sale_date.isNull() | in_interval,
        )
        .groupBy("customer_id", "flavour_id")
        .agg(
            sales_rows(),
            liters(),
            F.min(sale_date).alias("first_sale"),
            F.max(sale_date).alias("last_sale"),
        )
    )


def _get_usage_intervals(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return the ``[start, stop)`` intervals, in epoch days, when each flavour contained any of the ingredients.

    A recipe row is valid from its export date until the earliest export of a later batch of that recipe. Overlapping
    intervals are merged per flavour, so each sale is compared with only a few intervals regardless of recipe count.
    """
    export_day = unix_date("generation_date")
    max_day = lit(2**31 - 1)
    recipes_with_flavour = recipes.dropna(subset=["flavour_id"])
    usage = materialize(
        join_dimension(recipes_with_flavour, ingredients, "ingredient_id", "left_semi"),
        "uses",
    )
    recipe_history = join_dimension(
        recipes, usage.select("recipe_id").distinct(), "recipe_id", "left_semi"
    )
    batch_exports = recipe_history.groupBy("recipe_id", "batch_number").agg(
        F.min(export_day).alias("exported")
    )
    later_batches = (
        Window.partitionBy("recipe_id")
        .orderBy(desc("batch_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    revision_key = struct("recipe_id", "batch_number").alias("revision")
    end_days = batch_exports.select(
        revision_key, F.min("exported").over(later_batches).alias("stop")
    )
    intervals = (
        join_dimension(
            usage.select(
                revision_key,
                "flavour_id",
                coalesce(export_day, -max_day).alias("start"),
            ),
            end_days,
            "revision",
        )
        .groupBy("flavour_id", "start")
        .agg(F.max(coalesce("stop", max_day)).alias("stop"))
    )
    flavour_window = Window.partitionBy("flavour_id").orderBy("start")
    after_gap = col("start") > F.max("stop").over(
        flavour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = intervals.withColumn("after_gap", after_gap).withColumn(
        "spell", count_if("after_gap").over(flavour_window)
    )
    return islands.groupBy("flavour_id", "spell").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
