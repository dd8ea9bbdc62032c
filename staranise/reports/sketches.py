"""Approximate aggregations that use bounded-size sketches where an exact result would need a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from staranise.operators.frames import union_all
from staranise.operators.frequent import frequent_values
from staranise.plans.model import open_tables
from staranise.reports.measures import country, filter_sales_in_calendar, sales_rows
from staranise.storage.warehouse import Warehouse

# 2^14 registers give a standard error below 1%. Low-cardinality sketches stay small and nearly exact.
HLL_PRECISION = 14

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SKEW_CANDIDATES = {
    "sales_transactions": ("customer_id", "flavour_id"),
    "recipes": ("raw_material_id", "flavour_id", "ingredient_id"),
}


def build_buyer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the buyers for each flavour and quarter."""
    return (
        filter_sales_in_calendar(sales_df, "customer_id", "flavour_id")
        .groupBy("flavour_id", "transaction_year", "transaction_year_quarter")
        .agg(sales_rows(), hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"))
    )


def estimate_buyers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge quarterly sketches to estimate distinct buyers per quarter, per year and overall (``all``)."""
    periods = array(
        "transaction_year_quarter", col("transaction_year").cast("string"), lit("all")
    )
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("flavour_id", "period")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Store buyer sketches per flavour and quarter, then use them to estimate distinct buyers per period."""
    sketch_table = (into or Warehouse.fresh(spark, "buyer_sketches")).table(
        "dashboards", "buyer_sketches"
    )
    sketch_table.replace(
        build_buyer_sketches(open_tables(spark, data_dir)("fct_sales_transactions"))
    )
    return estimate_buyers_by_period(sketch_table.read())


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the sale amounts in each country and year."""
    sales_df = open_tables(spark, data_dir)("fct_sales_transactions")
    estimates = percentile_approx(
        "amount_dollars", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales_df.dropna(subset=["amount_dollars", "transaction_date"])
        .groupBy(country(), col("transaction_year").alias("year"))
        .agg(sales_rows(), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy hitters among the customer, flavour and component keys of the fact tables.

    With the default ``min_share``, every key above 1% of its column's non-null rows is reported, and none below 0.5%.
    """
    tables = open_tables(spark, data_dir)
    return union_all(
        frequent_values(tables(table), column, min_share).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            "value AS key_value",
            "approx_rows",
            "total_rows",
        )
        for table, columns in SKEW_CANDIDATES.items()
        for column in columns
    )
