"""Find a column's most frequent values (heavy hitters) in bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from staranise.functions.logic import ColumnOrName, as_column

# A sketch with k counters has an error below 3/k of the row count; this keeps it under a tenth of min_share.
_COUNTERS_PER_SHARE = 30
_MAX_COUNTERS = 1_000_000

# Per-task sketches are first merged into this many groups so that no single task has to read them all.
_MERGE_GROUPS = 512


def frequent_values(df: DataFrame, column: ColumnOrName, min_share: float) -> DataFrame:
    """Return the values estimated to account for at least ``min_share`` of the non-null rows.

    The input is scanned once, and each task emits only a fixed-size sketch, regardless of the column's
    cardinality.

    Returns:
        At most about ``1 / min_share`` rows of ``value``, ``approx_rows`` and the exact ``total_rows``.
    """
    num_counters = min(math.ceil(_COUNTERS_PER_SHARE / min_share), _MAX_COUNTERS)
    sketches = (
        df.select(as_column(column).alias("value"))
        .dropna()
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS summary"),
        )
    )
    # Without a grouping key, a task with no input would emit an empty sketch, which fails on Spark 4.1.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(summary, {num_counters})) AS (value, approx_rows)",
        "total_rows",
    )
    return estimates.filter(col("approx_rows") >= col("total_rows") * min_share)
