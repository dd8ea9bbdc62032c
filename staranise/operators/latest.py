"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize


def precedence_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of all non-key columns that sorts higher for later rows.

    The ``order_by`` columns come first; the rest follow in schema order as tie-breakers, so the result is
    independent of input row order. Nulls sort lowest, and strings are compared by code point.
    """
    tie_breakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return struct(*order_by, *tie_breakers)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest :func:`precedence_struct`.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    latest = df.groupBy(*keys).agg(
        F.max(precedence_struct(df, keys, order_by)).alias("_winner")
    )
    return latest.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus rare false positives from hash collisions.

    Only key hashes are shuffled to detect duplicates, which avoids shuffling wide rows when duplicates are few.
    """
    hashed = df.dropna(subset=list(keys)).withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count"),
        "repeated_keys",
    )
    return join_dimension(hashed, duplicate_hashes, "_key_hash", "left_semi").drop(
        "_key_hash"
    )


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    For ``n`` below 1,000 Spark applies the limit in every task before the shuffle, so no task receives a
    whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
