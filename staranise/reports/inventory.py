"""Ingredient inventory and provider reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)

from staranise.functions.numbers import divide_if_positive, to_cents, to_dollars
from staranise.operators.latest import get_top_n_rows
from staranise.operators.lookup import join_dimension
from staranise.operators.running import with_running_totals
from staranise.plans.model import open_tables
from staranise.plans.supply import deduplicate_ingredients
from staranise.storage.scratch import materialize


def inventory_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provider countries by total stock value, highest first; unknown providers have a null country."""
    tables = open_tables(spark, data_dir)
    value_cents = F.sum(to_cents("total_ingredient_value")).alias("cents")
    stock_by_provider = (
        tables("dim_ingredients").groupBy("provider_id").agg(value_cents)
    )
    stock_with_country = stock_by_provider.join(
        tables("dim_providers"), "provider_id", "left"
    )
    country_totals = stock_with_country.groupBy("provider_country").agg(
        F.sum("cents").alias("cents")
    )
    # An unpartitioned window is safe here because there is only one row per country.
    rank_window = Window.orderBy(
        desc_nulls_last("cents"), asc_nulls_last("provider_country")
    )
    return country_totals.select(
        "provider_country",
        to_dollars("cents").alias("total_value"),
        row_number().over(rank_window).alias("value_rank"),
    )


def provider_inventory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers within their country by the value of the stock that they supply."""
    tables = open_tables(spark, data_dir)
    stock_by_provider = (
        deduplicate_ingredients(tables, "provider_id", "total_ingredient_value")
        .groupBy("provider_id")
        .agg(
            count("*").alias("ingredient_count"),
            F.sum(to_cents("total_ingredient_value")).alias("cents"),
        )
    )
    providers = (
        tables("dim_providers")
        .drop("provider_city")
        .join(stock_by_provider, "provider_id", "left")
    )
    ranked = with_running_totals(
        providers.fillna(0, ["ingredient_count", "cents"]),
        ["provider_country"],
        [desc("cents"), asc("provider_id")],
        {"providers": lit(1), "cents": col("cents")},
    )
    return ranked.select(
        "provider_id",
        "provider_name",
        "provider_country",
        "ingredient_count",
        to_dollars("cents").alias("stock_value"),
        col("running_providers").cast("int").alias("country_rank"),
        divide_if_positive("cents", "total_cents").alias("country_share"),
    )


def cheapest_provider_per_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest offer and the next-best provider's cost for each formula with multiple known providers."""
    tables = open_tables(spark, data_dir)
    priced_ingredients = deduplicate_ingredients(
        tables, "chemical_formula", "provider_id", "cost_per_gram"
    ).filter("cost_per_gram > 0 AND chemical_formula != ''")
    offers = join_dimension(
        priced_ingredients,
        tables("dim_providers").select("provider_id"),
        "provider_id",
        "left_semi",
    )
    provider_offers = offers.groupBy("chemical_formula", "provider_id").agg(
        count("*").alias("offers"),
        F.min(struct("cost_per_gram", "ingredient_id", "provider_id")).alias("best"),
        F.max("cost_per_gram").alias("highest_cost"),
    )
    provider_offers = materialize(provider_offers, "provider_offers")

    formula_stats = provider_offers.groupBy("chemical_formula").agg(
        F.sum("offers").alias("offer_count"),
        count("*").alias("provider_count"),
        F.min("best").alias("best"),
        F.max("highest_cost").alias("highest_cost"),
    )
    next_best_costs = (
        get_top_n_rows(provider_offers, ["chemical_formula"], [asc("best")], 2, "place")
        .filter("place = 2")
        .selectExpr("chemical_formula", "best.cost_per_gram AS next_best_cost")
    )
    return formula_stats.join(next_best_costs, "chemical_formula").selectExpr(
        "chemical_formula",
        "offer_count",
        "provider_count",
        "best.ingredient_id AS best_ingredient_id",
        "best.provider_id AS best_provider_id",
        "best.cost_per_gram AS best_cost",
        "next_best_cost",
        "highest_cost",
    )
