"""Distribute rows across tasks so that partitioned writes do not require a sort."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnull, lit, spark_partition_id

from staranise.operators.frames import union_all
from staranise.operators.lookup import fits_broadcast
from staranise.storage.parquet import get_open_files_limit

# Each range requires another scan of the input, so fall back to a shuffle above this limit.
_MAX_RANGES = 4


def limit_partitions_per_task(df: DataFrame, column: str) -> DataFrame:
    """Redistribute rows so that each write task can keep one file open per value of ``column`` in its input.

    A task that reaches its open file limit sorts its remaining rows, which takes about ten times their Parquet
    size. If any task would reach the limit, the column is split into a few ranges and the input is scanned once
    per range, avoiding both a sort and a shuffle. If that needs too many ranges, the rows are rebalanced by the
    partition column instead.

    The input should come directly from files, because the column is scanned once up front. Small inputs and text
    files, whose rows are barely larger in memory, are returned unchanged.
    """
    max_values_per_task = get_open_files_limit(df.sparkSession) - 1
    if (
        max_values_per_task < 1
        or fits_broadcast(df)
        or not any(".parquet" in path for path in df.inputFiles())
    ):
        return df
    values = _find_values_in_overloaded_tasks(df, column, max_values_per_task).take(
        _MAX_RANGES * max_values_per_task + 1
    )
    num_ranges = math.ceil(len(values) / max_values_per_task)
    if num_ranges < 2:
        return df
    if num_ranges > _MAX_RANGES:
        return df.hint("rebalance", column)

    range_size = math.ceil(len(values) / num_ranges)
    below_boundaries = [
        isnull(column) | (col(column) < boundary)
        for (boundary,) in values[range_size::range_size]
    ]
    return union_all(
        df.filter(~below_lower & below_upper)
        for below_lower, below_upper in pairwise(
            [lit(False), *below_boundaries, lit(True)]
        )
    )


def _find_values_in_overloaded_tasks(
    df: DataFrame, column: str, max_values_per_task: int
) -> DataFrame:
    """Return the distinct values in tasks that exceed ``max_values_per_task``, sorted ascending with nulls first."""
    task_values_df = df.select(spark_partition_id().alias("_task"), column).distinct()
    counts_df = task_values_df.withColumn(
        "_values", count("*").over(Window.partitionBy("_task"))
    )
    return (
        counts_df.filter(col("_values") > max_values_per_task)
        .select(column)
        .distinct()
        .orderBy(column)
    )
