"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    median,
    struct,
    when,
)

from staranise.operators.lookup import join_dimension
from staranise.operators.running import with_running_totals
from staranise.storage.scratch import materialize

# Spark's median buffers a group's values in a single task's memory; this many values take a few dozen megabytes.
MAX_IN_MEMORY_ROWS = 500_000


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    max_in_memory_rows: int = MAX_IN_MEMORY_ROWS,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates`` along with the exact ``median`` of ``value_col``.

    Groups are counted first. Those within ``max_in_memory_rows`` use Spark's built-in median. Larger groups
    use a distributed sort and select the median by position.
    """
    keyed = df.withColumn("_group", struct(*keys))
    group_sizes = df.groupBy(*keys).agg(count(value_col).alias("_size"))
    large_groups = group_sizes.filter(col("_size") > max_in_memory_rows).select(
        struct(*keys).alias("_group")
    )
    large_groups = materialize(large_groups, "large_groups")
    if large_groups.isEmpty():
        return df.groupBy(*keys).agg(*aggregates, median(value_col).alias("median"))

    large_group_medians = _compute_medians_by_position(
        join_dimension(keyed, large_groups, "_group", "left_semi"), value_col
    )
    joined = join_dimension(
        keyed, materialize(large_group_medians, "large_medians"), "_group"
    )
    in_memory_median = median(when(col("_median").isNull(), col(value_col)))
    return joined.groupBy(*keys).agg(
        *aggregates, coalesce(F.max("_median"), in_memory_median).alias("median")
    )


def _compute_medians_by_position(df: DataFrame, value_col: str) -> DataFrame:
    frequencies = (
        df.filter(col(value_col).isNotNull()).groupBy("_group", value_col).count()
    )
    cumulative_counts = with_running_totals(
        frequencies, ["_group"], [col(value_col)], {"rows": col("count")}
    )
    # A value is a median candidate if at most half of the group lies on either side of it.
    rows_below = col("running_rows") - col("count")
    rows_above = col("total_rows") - col("running_rows")
    median_candidates = cumulative_counts.filter(
        greatest(rows_below, rows_above) * 2 <= col("total_rows")
    )
    return median_candidates.groupBy("_group").agg(avg(value_col).alias("_median"))
