"""Top-down demand forecasting per flavour.

Most flavours have too few sales to estimate their own trend or seasonality, so total market volume is
forecast first and then allocated to flavours by recent market share.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    when,
    year,
)

from staranise.functions.numbers import sum_or_zero
from staranise.plans.model import open_tables
from staranise.reports.measures import liters, filter_purchases
from staranise.storage.scratch import materialize

# Exponential decay factor: the weight of a month relative to the following month.
MONTHLY_DECAY = 0.85
# How much of the prior years' seasonal effect to apply, from 0 (none) to 1 (all).
SEASONAL_WEIGHT = 0.7
# With few orders a month, the median is about this many orders below the mean. Forecasting the median
# minimizes absolute error.
MEDIAN_SHORTFALL = 0.5


def flavour_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "2025-09-01", months: int = 3
) -> DataFrame:
    """Forecast monthly liters per flavour from prior months, and return the forecasts with actual sales."""
    sales = filter_purchases(
        open_tables(spark, data_dir)("fct_sales_transactions"), "flavour_id"
    )
    return forecast_demand(
        sales, date.fromisoformat(first_month).replace(day=1), months
    )


def forecast_demand(sales: DataFrame, first_month: date, months: int) -> DataFrame:
    """Return one row per forecast month for each flavour sold before ``first_month``.

    Sales from ``first_month`` onward are held out: they appear as ``actual_liters`` but do not affect the forecast.
    """
    offset = (
        (year("transaction_date") - first_month.year) * 12
        + F.month("transaction_date")
        - first_month.month
    )
    monthly_sales = sales.groupBy("flavour_id", offset.alias("month")).agg(
        liters(), count("*").alias("orders")
    )
    monthly_sales = materialize(monthly_sales, "monthly_liters")
    month = col("month")
    liters_sold = col("liters")

    # Safe to collect: there is only one row per calendar month.
    market_volumes = dict(
        monthly_sales.filter(month < 0)
        .groupBy("month")
        .agg(F.sum(liters_sold))
        .collect()
    )
    weighted_total = (
        math.fsum(
            MONTHLY_DECAY**-past_month * volume
            for past_month, volume in market_volumes.items()
        )
        or 1.0
    )

    # Sum as decimals so the forecast is deterministic regardless of row order.
    weighted_liters = F.sum(
        when(month < 0, liters_sold * F.pow(MONTHLY_DECAY, -month)).cast(
            "decimal(28, 9)"
        )
    )
    flavour_stats = monthly_sales.groupBy("flavour_id").agg(
        (weighted_liters.cast("double") / weighted_total).alias("share"),
        (
            F.sum(when(month < 0, liters_sold)) / F.sum(when(month < 0, col("orders")))
        ).alias("order_size"),
        array(
            *[sum_or_zero(when(month == step, liters_sold)) for step in range(months)]
        ).alias("actuals"),
    )

    market_forecasts = lit(
        [_forecast_market_volume(market_volumes, step) for step in range(months)]
    )
    median = col("share") * get(market_forecasts, "ahead") - MEDIAN_SHORTFALL * col(
        "order_size"
    )
    return (
        flavour_stats.filter("share IS NOT NULL")
        .select("*", posexplode("actuals").alias("ahead", "actual_liters"))
        .select(
            "flavour_id",
            add_months(lit(first_month), "ahead").alias("forecast_month"),
            "actual_liters",
            greatest(median, lit(0.0)).alias("forecast_liters"),
        )
    )


def _forecast_market_volume(
    market_volumes: Mapping[int, int], target_month: int
) -> float:
    """Scale the last observed month's liters by the damped seasonal ratio between the same months in prior years.

    Months are offsets from the first forecast month, so historical months are negative.
    """
    if not market_volumes:
        return 0.0
    last_month = max(market_volumes)
    volume_pairs = [
        (market_volumes[month], market_volumes[month + target_month - last_month])
        for month in market_volumes
        if (last_month - month) % 12 == 0
        and month + target_month - last_month in market_volumes
    ]
    ratio = (
        sum(end for _, end in volume_pairs) / sum(start for start, _ in volume_pairs)
        if volume_pairs
        else 1.0
    )
    return market_volumes[last_month] * ratio**SEASONAL_WEIGHT
