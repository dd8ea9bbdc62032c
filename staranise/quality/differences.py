"""Diff two versions of the marts to assess the impact of a load or code change before publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staranise.operators.frames import union_all
from staranise.operators.snapshots import split_newest_batch
from staranise.parallel import run_concurrently
from staranise.plans.model import (
    PRIMARY_KEYS,
    TableReader,
    open_derived_tables,
    open_tables,
)
from staranise.sources.registry import SOURCES


def newest_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys in each mart that are added, removed or changed by the latest batch of every source."""
    tables = open_tables(spark, data_dir)
    splits = run_concurrently(
        spark, [partial(split_newest_batch, tables(name)) for name in SOURCES]
    )
    previous_sources = {name: df for name, (df, _) in zip(SOURCES, splits)}
    return compare_marts(open_derived_tables(spark, previous_sources.get), tables)


def compare_marts(old_tables: TableReader, new_tables: TableReader) -> DataFrame:
    """Count ``added_keys``, ``removed_keys``, ``changed_keys`` and ``unchanged_keys`` for each mart."""
    return union_all(
        compare_rows(old_tables(name), new_tables(name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in PRIMARY_KEYS.items()
    )


def compare_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Count added, removed, changed and unchanged keys. Keys may be duplicated, and null is treated as a key.

    Only the key and a checksum are shuffled. The checksum is the sum of the key's 64-bit row hashes, so it is
    independent of row order but sensitive to row count.
    """

    def hash_rows(df: DataFrame, side: str) -> DataFrame:
        # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
        hash_inputs = ", ".join(
            f"`{name}`, `{name}` IS NULL" for name in new_df.columns
        )
        return df.selectExpr(
            key, f"CAST(xxhash64({hash_inputs}) AS decimal(28, 0)) AS {side}"
        )

    grouped_hashes = union_all(
        [hash_rows(old_df, "old"), hash_rows(new_df, "new")]
    ).groupBy(key)
    return grouped_hashes.agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    ).selectExpr(
        "count_if(old IS NULL) AS added_keys",
        "count_if(new IS NULL) AS removed_keys",
        "count_if(old != new) AS changed_keys",
        "count_if(old = new) AS unchanged_keys",
    )
