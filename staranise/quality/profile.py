"""Column-level data profiling."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when, zeroifnull

from staranise.functions.logic import any_of
from staranise.functions.numbers import sum_or_zero
from staranise.functions.text import trim_spaces
from staranise.operators.frames import constant_rows, union_all
from staranise.plans.model import open_tables
from staranise.sources.registry import SOURCES

# Values are unpivoted into type-specific columns to avoid casting them to strings.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "int": "whole",
    "bigint": "whole",
    "double": "fraction",
    "date": "day",
}
_COLUMN_METADATA_SCHEMA = (
    "position int, table_name string, column_name string, is_text boolean"
)
_VALUE_SCHEMA = "position int, text string, whole bigint, fraction double, day date"


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables: nulls, distinct values, padding, blanks and range."""
    tables = open_tables(spark, data_dir)
    return profile_columns(spark, {name: tables(name) for name in SOURCES})


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics for each string, numeric or date column in the tables.

    Value frequencies for all columns are computed in a single shuffle, and all statistics are derived from
    them. String checks therefore run once per distinct value rather than once per row.
    """
    column_specs = [
        (table, name, _VALUE_COLUMN_BY_TYPE[dtype])
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    empty_values = constant_rows(spark, [], _VALUE_SCHEMA)
    frequencies = (
        union_all([empty_values, *_unpivot_values(tables, column_specs)])
        .groupBy(*empty_values.columns)
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    is_not_null = any_of(map(isnotnull, empty_values.columns[1:]))
    trimmed_text = trim_spaces("text")
    numeric_value = coalesce("fraction", col("whole").cast("double"))
    column_stats = frequencies.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(~is_not_null).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        count_rows_where(trimmed_text != col("text")).alias("padded_count"),
        count_rows_where(trimmed_text == "").alias("blank_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )

    column_metadata = [
        {
            "position": position,
            "table_name": table,
            "column_name": name,
            "is_text": value_column == "text",
        }
        for position, (table, name, value_column) in enumerate(column_specs)
    ]
    profiles = constant_rows(spark, column_metadata, _COLUMN_METADATA_SCHEMA).join(
        column_stats, "position", "left"
    )
    return profiles.select(
        "table_name",
        "column_name",
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        *[
            when(col("is_text"), zeroifnull(name)).alias(name)
            for name in ("padded_count", "blank_count")
        ],
        "min_number",
        "max_number",
        "min_date",
        "max_date",
    )


def _unpivot_values(
    tables: Mapping[str, DataFrame], column_specs: list[tuple[str, str, str]]
) -> Iterator[DataFrame]:
    """Unpivot columns into (``position``, value) rows, yielding one DataFrame per table and value column."""
    struct_exprs_by_group = defaultdict(list)
    for position, (table, name, value_column) in enumerate(column_specs):
        struct_exprs_by_group[table, value_column].append(
            f"struct({position} AS position, `{name}` AS {value_column})"
        )
    for (table, _), struct_exprs in struct_exprs_by_group.items():
        yield tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")
