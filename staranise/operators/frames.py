"""Small helpers for building DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from staranise.functions.logic import reduce_balanced


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce_balanced(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), list(dfs)
    )


def constant_array(rows: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Build a constant array of structs from a small list of rows."""
    return from_json(lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>")


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame inlined in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(0, 1, 1, numPartitions=1).select(
        inline(constant_array(rows, schema))
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in blocks distributed across partitions, so a large count cannot overload one task.
    """
    block_starts = explode(sequence(lit(1), col(count_col), lit(block_size)))
    blocks = df.filter(col(count_col) > 0).withColumn("_first", block_starts)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    indices = explode(
        sequence("_first", least(col("_first") + (block_size - 1), col(count_col)))
    )
    return (
        blocks.repartition(num_partitions, *blocks.columns)
        .withColumn(index_col, indices)
        .drop("_first")
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown through a projection inlines the projected expressions into the filter, once per
    reference. Emitting the columns from a generator prevents this.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))
