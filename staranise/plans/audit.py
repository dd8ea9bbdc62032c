"""Row and null counts for stored tables, computed for any number of tables in a single aggregation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staranise.functions.numbers import sum_or_zero
from staranise.operators.frames import constant_rows, union_all


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. For Parquet tables, only the footers are read."""
    return _sum_per_table(tables, lambda _: {"row_count": lit(1)})


def count_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``null_cells`` for each table, with zeros for empty tables."""
    return _sum_per_table(
        tables, lambda df: {"row_count": lit(1), "null_cells": null_count_per_row(df)}
    )


def null_count_per_row(df: DataFrame) -> Column:
    """Return an expression that counts the null values in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))


def _sum_per_table(
    tables: Mapping[str, DataFrame],
    get_measures: Callable[[DataFrame], dict[str, Column]],
) -> DataFrame:
    measures_df = union_all(
        df.select(
            lit(table_name).alias("table_name"),
            *[expr.alias(name) for name, expr in get_measures(df).items()],
        )
        for table_name, df in tables.items()
    )
    table_names_df = constant_rows(
        measures_df.sparkSession,
        [{"table_name": table_name} for table_name in tables],
        "table_name string",
    )
    aggregations = [sum_or_zero(name).alias(name) for name in measures_df.columns[1:]]
    return (
        union_all([table_names_df, measures_df])
        .groupBy("table_name")
        .agg(*aggregations)
    )
