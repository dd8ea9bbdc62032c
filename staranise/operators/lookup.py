"""Skew-aware joins between facts and dimensions of any size.

A dimension is broadcast only if its estimated size is within the session's broadcast threshold. Larger
dimensions use a shuffle join, with the facts' hot keys salted across several tasks. Adaptive query execution
(AQE) alone is not enough: it does not split skewed partitions when the other side is an unmaterialized aggregate.

Detecting hot keys requires an extra scan of the facts' join key. Facts already aggregated to a few rows per
key have no hot keys and should use a plain join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from staranise.operators.frames import constant_rows
from staranise.operators.frequent import frequent_values

# A key is salted if its row count exceeds this fraction of the target rows per task.
_SALT_BUCKET_TASK_FRACTION = 0.25

_TEMP_COLUMNS = ("_dimension_key", "_salt", "_copy")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str = "left",
    condition: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a dimension on ``join_key``, returning the fact columns first.

    Args:
        facts: Any number of rows per key. Null keys never match.
        dimension: At most a few rows per key.
        join_key: The join column, which must be the only column name present on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        condition: An additional join predicate.
        spread_by: Columns to derive the salt from; they should vary within a key. Set them for a result that is
            returned lazily: no jobs run during planning, and filters are still pushed down to the fact scan.
            If omitted, hot keys are salted by input partition, which also spreads identical rows.
    """
    return _join_dimension(facts, facts, dimension, join_key, how, condition, spread_by)


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Left-join each dimension on its join key. Hot keys are detected in the original, unjoined facts."""
    joined = facts
    for join_key, dimension in dimensions.items():
        joined = _join_dimension(
            joined, facts, dimension, join_key, "left", None, spread_by
        )
    return joined


def probe_index(
    index: DataFrame, probes: DataFrame, join_key: str, condition: Column
) -> DataFrame:
    """Inner-join a stored index to probe rows produced by a generator, salting the index's hot keys.

    The optimizer estimates a generator's output to be as small as its input and would broadcast it. This join
    allows only the index, whose size is known, to be broadcast.
    """
    probes = probes.withColumnRenamed(join_key, "_dimension_key")
    join_condition = (col(join_key) == col("_dimension_key")) & condition
    if fits_broadcast(index):
        return broadcast(index).join(probes, join_condition).drop(*_TEMP_COLUMNS)
    if (hot_keys := _find_hot_keys(index, join_key, lazily=False)) is not None:
        index, probes = _salt_hot_keys(index, probes, join_key, hot_keys, ())
        join_condition &= col("_salt") == col("_copy")
    return index.hint("merge").join(probes, join_condition).drop(*_TEMP_COLUMNS)


def build_membership_dimension(rows: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Build a lookup of the distinct keys in ``rows``, with ``flag_col`` set to true."""
    return rows.select(key).distinct().withColumn(flag_col, lit(True))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _join_dimension(
    facts: DataFrame,
    original_facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    how: str,
    condition: Column | None,
    spread_by: Sequence[str],
) -> DataFrame:
    dimension = dimension.withColumnRenamed(join_key, "_dimension_key")
    join_condition = col(join_key) == col("_dimension_key")
    if condition is not None:
        join_condition &= condition

    if fits_broadcast(dimension):
        dimension = broadcast(dimension)
    elif (
        hot_keys := _find_hot_keys(original_facts, join_key, lazily=bool(spread_by))
    ) is not None:
        facts, dimension = _salt_hot_keys(
            facts, dimension, join_key, hot_keys, spread_by
        )
        join_condition &= col("_salt") == col("_copy")
    return facts.join(dimension, join_condition, how).drop(*_TEMP_COLUMNS)


def _find_hot_keys(facts: DataFrame, join_key: str, lazily: bool) -> DataFrame | None:
    """Return the hash and salt bucket count of each hot key, or None if salting can be skipped.

    There can be only a few hot keys and salt buckets per shuffle partition, so the data collected and
    broadcast here is bounded regardless of the size of the facts.
    """
    if fits_broadcast(facts):
        return None
    spark = facts.sparkSession
    bucket_share = _SALT_BUCKET_TASK_FRACTION / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = frequent_values(facts, xxhash64(join_key), bucket_share).select(
        col("value").alias("_hot_key"),
        ceil(col("approx_rows") / col("total_rows") / bucket_share)
        .cast("int")
        .alias("_pieces"),
    )
    if lazily:
        return hot_keys
    hot_key_rows = [row.asDict() for row in hot_keys.collect()]
    return (
        constant_rows(spark, hot_key_rows, "_hot_key bigint, _pieces int")
        if hot_key_rows
        else None
    )


def _salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to the facts and replicate each dimension row once per salt value (``_copy``) of its key.

    Salts are deterministic, so a task retried after an executor loss assigns each row the same salt.
    """
    salt = pmod(
        xxhash64(*spread_by) if spread_by else spark_partition_id(), "_pieces"
    ).cast("int")
    salt_values = explode(sequence(lit(0), col("_pieces") - 1))
    cast_dimension_key = col("_dimension_key").try_cast(dict(facts.dtypes)[join_key])
    return (
        _with_salt_bucket_count(facts, col(join_key), hot_keys)
        .withColumn("_salt", salt)
        .drop("_pieces"),
        _with_salt_bucket_count(dimension, cast_dimension_key, hot_keys)
        .withColumn("_copy", salt_values)
        .drop("_pieces"),
    )


def _with_salt_bucket_count(
    rows: DataFrame, join_key: Column, hot_keys: DataFrame
) -> DataFrame:
    joined = rows.join(
        broadcast(hot_keys), xxhash64(join_key) == col("_hot_key"), "left"
    )
    return joined.withColumn("_pieces", coalesce("_pieces", lit(1))).drop("_hot_key")
