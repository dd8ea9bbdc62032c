"""Validation of CSV headers against the declared source schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    expr,
    size,
    sort_array,
    transform,
    when,
)

from staranise.functions.csv_fields import split_fields, unquote
from staranise.operators.frames import constant_rows
from staranise.operators.lookup import join_dimension
from staranise.sources.lines import (
    IS_HEADER,
    IS_RECORD,
    read_landing_lines,
    source_folder,
)
from staranise.sources.registry import SOURCES


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each delivered file's header and its source's declared columns before loading."""
    return inspect_headers(file_headers(read_landing_lines(spark, data_dir))).select(
        "file_name",
        "source",
        "missing_columns",
        "extra_columns",
        "repeated_columns",
        "reordered",
        "loadable",
        "record_count",
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` (null if absent) and ``record_count`` for each ``file_name``."""
    return lines.groupBy("file_name").agg(
        F.max(when(expr(IS_HEADER), col("line"))).alias("header"),
        count_if(expr(IS_RECORD)).alias("record_count"),
    )


def inspect_headers(headers_df: DataFrame) -> DataFrame:
    """Compare each file's nullable ``header`` line with the declared columns of its source.

    Names must match exactly. Files outside a registered source folder are excluded.

    Returns:
        The input columns plus the header's ``names``; ``source`` and its ``declared`` names; the sorted arrays
        ``missing_columns``, ``extra_columns`` and ``repeated_columns``; ``reordered``; ``loadable``, true if no
        declared column is missing or duplicated; ``field_count``; and ``positions``, the 1-based position of each
        declared column, or 0 if it is missing.
    """
    declared_columns_df = constant_rows(
        headers_df.sparkSession,
        [
            {"source": source.name, "declared": list(source.columns)}
            for source in SOURCES.values()
        ],
        "source string, declared array<string>",
    )
    parsed_headers_df = headers_df.withColumns(
        {
            "source": source_folder(),
            "names": coalesce(transform(split_fields("header"), unquote), array()),
        }
    )
    duplicate_columns = F.filter(
        "declared", lambda name: size("names") - size(array_remove("names", name)) > 1
    )
    drift_df = join_dimension(
        parsed_headers_df, declared_columns_df, "source", "inner"
    ).withColumns(
        {
            "missing_columns": sort_array(array_except("declared", "names")),
            "extra_columns": sort_array(array_except("names", "declared")),
            "repeated_columns": sort_array(duplicate_columns),
            "reordered": array_intersect("names", "declared")
            != array_intersect("declared", "names"),
            "field_count": size("names"),
            "positions": transform(
                "declared", lambda name: array_position("names", name).cast("int")
            ),
        }
    )
    is_loadable = size("missing_columns") + size("repeated_columns") == 0
    return drift_df.withColumn("loadable", is_loadable)
