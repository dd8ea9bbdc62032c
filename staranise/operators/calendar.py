"""Calendar generation and time series gap filling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    explode,
    lag,
    lead,
    lit,
    month,
    quarter,
    sequence,
    when,
    year,
)

from staranise.functions.dates import year_quarter


def calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day in the inclusive range. ``day_of_week`` runs from Sunday (0) to Saturday (6)."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_key")
    )
    return days.withColumns(
        {
            "year": year("date_key"),
            "quarter": quarter("date_key"),
            "month": month("date_key"),
            "day_of_month": dayofmonth("date_key"),
            "day_of_week": dayofweek("date_key") - 1,
            "month_name": date_format("date_key", "MMMM"),
            "day_name": date_format("date_key", "EEEE"),
            "year_quarter": year_quarter("date_key"),
        }
    )


def fill_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    span: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a zero-filled row for every missing period in each key's time series.

    Each row generates the missing rows that follow it, which avoids a calendar join and lets downstream
    windows over the same keys reuse the shuffle.

    Args:
        df: At most one row per key and period; all other columns must be numeric measures.
        keys: The columns that identify a series.
        period_col: The column containing the integer period index.
        span: The first and last period for all series. Defaults to each series' own range.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    current_period = col(period_col)
    start, end = (current_period, current_period) if span is None else map(lit, span)
    with_bounds = df.withColumns(
        {
            "_from": when(lag(period_col).over(window).isNull(), start).otherwise(
                current_period
            ),
            "_to": coalesce(lead(period_col).over(window) - 1, end),
        }
    )
    filled = with_bounds.withColumn("_period", explode(sequence("_from", "_to")))
    is_original_row = col("_period") == current_period
    measures = [name for name in df.columns if name != period_col and name not in keys]
    return filled.select(
        *keys,
        col("_period").alias(period_col),
        *[
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
