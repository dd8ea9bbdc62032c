"""Timeline integrity checks for SCD Type 2 history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lead, when


def count_timeline_violations(history: DataFrame, key: str) -> DataFrame:
    """Count the versions and timeline violations for each key.

    Versions are ordered by ``valid_from``, then ``valid_to`` (nulls last), then closed before current. Duplicates
    on these three columns are pre-aggregated, so a heavily duplicated key still has a small window partition.

    Args:
        history: SCD2 rows with the key, ``valid_from``, ``valid_to`` and ``is_current`` columns.
        key: The natural key column.

    Returns:
        One row per key with ``versions``; ``current_rows``; ``ended_current_rows`` (current with an end date);
        ``unclosed_rows`` (closed without an end date); and ``gap_rows`` and ``overlap_rows`` (closed versions
        that end before or after the next one starts, respectively).
    """
    periods = history.groupBy(key, "valid_from", "valid_to", "is_current").agg(
        count("*").alias("copies")
    )
    version_window = Window.partitionBy(key).orderBy(
        asc_nulls_last("valid_from"), asc_nulls_last("valid_to"), "is_current"
    )
    periods_with_next = periods.withColumn(
        "next_from", lead("valid_from").over(version_window)
    )

    row_count = col("copies")
    is_current = col("is_current")
    valid_to = col("valid_to")
    valid_from = col("valid_from")
    next_from = col("next_from")

    def sum_if(condition: Column, value: Column | int) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    # Every duplicate except the last is followed by another row with the same valid_from.
    gaps = sum_if(~is_current & (valid_to < valid_from), row_count - 1) + sum_if(
        ~is_current & (valid_to < next_from), 1
    )
    overlaps = sum_if(~is_current & (valid_to > valid_from), row_count - 1) + sum_if(
        ~is_current & (valid_to > next_from), 1
    )
    return periods_with_next.groupBy(key).agg(
        F.sum(row_count).alias("versions"),
        sum_if(is_current, row_count).alias("current_rows"),
        sum_if(is_current & valid_to.isNotNull(), row_count).alias(
            "ended_current_rows"
        ),
        sum_if(~is_current & valid_to.isNull(), row_count).alias("unclosed_rows"),
        gaps.alias("gap_rows"),
        overlaps.alias("overlap_rows"),
    )


def audit_timeline(history: DataFrame, key: str) -> DataFrame:
    """Return the keys without exactly one current version, or with an unclosed version, a gap or an overlap."""
    violation_counts = count_timeline_violations(history, key).drop(
        "ended_current_rows"
    )
    return violation_counts.filter(
        "current_rows != 1 OR unclosed_rows > 0 OR gap_rows > 0 OR overlap_rows > 0"
    )
