"""Recommend flavours based on what similar customers buy.

Customers are grouped into communities by preference and are recommended their community's most popular flavours.
Every step is linear in the number of purchases: there is no flavour-flavour or customer-flavour cross join.

A community is identified by the id of its seed flavour. The null community represents all customers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from staranise.operators.frames import repeat_rows, union_all
from staranise.operators.latest import get_top_n_rows
from staranise.operators.lookup import join_dimension
from staranise.operators.running import with_running_totals
from staranise.plans.model import open_tables
from staranise.reports.measures import filter_purchases
from staranise.storage.scratch import materialize

# A flavour seeds a community if its buyer count is at least this multiple of the average.
COMMUNITY_SEED_POPULARITY = 2

# Slightly above 1, so the most popular flavour gets a small but nonzero affinity weight.
_POPULARITY_DISCOUNT = 1.25


def flavour_recommendations(
    spark: SparkSession, data_dir: str, learn_before: str = "2025-06-01", top: int = 10
) -> DataFrame:
    """Recommend flavours that each customer has not bought, based on purchases before a cutoff date."""
    sales = open_tables(spark, data_dir)("fct_sales_transactions")
    purchases = filter_purchases(sales, "customer_id", "flavour_id")
    return recommend(
        purchases.filter(col("transaction_date") < date.fromisoformat(learn_before)),
        top,
    )


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return each customer's ``top`` highest-ranked unpurchased flavours, or all of them if there are fewer.

    Args:
        purchases: ``customer_id`` and ``flavour_id`` of each purchase.
        top: The number of recommendations per customer.
    """
    interactions = purchases.groupBy("customer_id", "flavour_id").agg(
        count("*").alias("orders")
    )
    interactions = materialize(interactions, "baskets")
    popularity = materialize(
        interactions.groupBy("flavour_id").agg(count("*").alias("buyers")), "popularity"
    )
    memberships = materialize(
        _assign_communities(interactions, popularity), "communities"
    )
    rankings = materialize(
        _rank_flavours_by_community(interactions, popularity, memberships), "charts"
    )

    # If a customer bought n flavours, the first `top + n` ranks contain at least `top` unpurchased ones.
    # Fall back to the global ranking only when the community's ranking is shorter than that.
    ranking_lengths = rankings.filter("place.position = 1").select(
        "place.community", "length"
    )
    depths = join_dimension(memberships, ranking_lengths, "community").withColumn(
        "depth", col("flavours") + top
    )
    needs_fallback = col("length") < col("depth")
    communities = when(needs_fallback, array("community", lit(None))).otherwise(
        array("community")
    )
    lookups = depths.select(
        "customer_id", explode(communities).alias("community"), "depth"
    )
    lookup_keys = repeat_rows(lookups, "depth", "position").select(
        "customer_id", struct("community", "position").alias("place")
    )

    ranked_flavours = join_dimension(
        lookup_keys, rankings.drop("length"), "place", "inner"
    )
    unpurchased = ranked_flavours.join(
        interactions, ["customer_id", "flavour_id"], "left_anti"
    )
    is_community_rank = isnotnull("place.community")
    candidates = unpurchased.groupBy("customer_id", "flavour_id").agg(
        F.min(when(is_community_rank, col("place.position"))).alias("own_position"),
        F.min("place.position").alias("any_position"),
    )
    sort_order = [asc_nulls_last("own_position"), asc("any_position")]
    recommendations = get_top_n_rows(
        candidates, ["customer_id"], sort_order, top, "recommendation_rank"
    )
    return recommendations.select("customer_id", "recommendation_rank", "flavour_id")


def _assign_communities(interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each customer's ``community`` and the number of distinct ``flavours`` they have bought.

    Each popular flavour seeds a community, so the number of communities grows with the product range. Customers
    are assigned to the seed flavour they order most, discounted by its overall popularity. Customers who have
    bought no seed flavour get a null community.
    """
    mean_buyers, max_buyers = (
        popularity.agg(avg("buyers"), F.max("buyers")).fillna(1).first()
    )
    seed_flavours = popularity.filter(
        col("buyers") >= COMMUNITY_SEED_POPULARITY * mean_buyers
    ).select(
        "flavour_id",
        log(_POPULARITY_DISCOUNT * max_buyers / col("buyers")).alias("weight"),
    )
    affinity = when(
        isnotnull("weight"), struct(col("orders") * col("weight"), "flavour_id")
    )
    return (
        join_dimension(interactions, seed_flavours, "flavour_id")
        .groupBy("customer_id")
        .agg(
            F.max(affinity)["flavour_id"].alias("community"),
            count("*").alias("flavours"),
        )
    )


def _rank_flavours_by_community(
    interactions: DataFrame, popularity: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Rank flavours by descending buyer count, both within each community and globally."""
    with_community = join_dimension(
        interactions, memberships.dropna(subset=["community"]), "customer_id", "inner"
    )
    community_popularity = with_community.groupBy("community", "flavour_id").agg(
        count("*").alias("members")
    )
    buyer_counts = union_all(
        [community_popularity.join(popularity, "flavour_id"), popularity]
    )
    sort_order = [desc("members"), desc("buyers"), asc("flavour_id")]
    return with_running_totals(
        buyer_counts, ["community"], sort_order, {"places": lit(1)}
    ).selectExpr(
        "struct(community, running_places AS position) AS place",
        "flavour_id",
        "total_places AS length",
    )
