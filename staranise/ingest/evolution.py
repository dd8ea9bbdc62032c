"""Schema evolution: load deliveries that have drifted from the declared schema without dropping columns."""

import logging
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
)

from staranise.ingest.headers import file_headers, inspect_headers
from staranise.ingest.loading import store_raw_layer
from staranise.ingest.records import (
    LINEAGE_COLUMNS,
    get_accepted_records,
    parse_records,
    get_rejected_records,
)
from staranise.operators.frames import constant_rows, union_all
from staranise.plans.model import get_model_table
from staranise.sources.lines import read_landing_lines
from staranise.sources.registry import SOURCES, Source
from staranise.storage.scratch import materialize
from staranise.storage.table import quoted
from staranise.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "source string, column_name string, declared boolean, file_count bigint, row_count bigint, filled_values bigint"


def raw_schema_evolution(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Load both declared and undeclared columns into the raw layer and report each column's completeness.

    Columns missing from a file are null in its records. Undeclared columns are loaded as strings. Spark resolves
    names case-insensitively, so when two differ only by case, the later one gets a numeric suffix.
    """
    warehouse = into or Warehouse.fresh(spark, "raw_evolution")
    lines = read_landing_lines(spark, data_dir)
    parsed_df = materialize(
        parse_records(lines, SOURCES.values(), any_columns=True),
        "records",
        partition_by=["source"],
    )

    file_counts_by_source = _count_files_per_column(lines)
    stored_names = {
        name: _stored_column_names(SOURCES[name], file_counts)
        for name, file_counts in file_counts_by_source.items()
    }
    raw_dfs = {}
    for name, file_counts in file_counts_by_source.items():
        source = SOURCES[name]
        undeclared = [
            column for column in stored_names[name] if column not in source.columns
        ]
        if undeclared:
            logger.warning(
                "source %s has undeclared columns: %s", name, ", ".join(undeclared)
            )
        if missing := [
            column
            for column in source.columns
            if file_counts.get(column, 0) < file_counts[None]
        ]:
            logger.warning(
                "some files of source %s lack columns: %s", name, ", ".join(missing)
            )
        extra_columns = [
            try_element_at("by_name", lit(column)).alias(stored_names[name][column])
            for column in undeclared
        ]
        raw_dfs[name] = get_accepted_records(parsed_df, source, *extra_columns).drop(
            *LINEAGE_COLUMNS
        )
    store_raw_layer(warehouse, raw_dfs, get_rejected_records(parsed_df), lines)

    report_dfs = [
        _column_report(
            get_model_table(warehouse, name).read(),
            SOURCES[name],
            stored_names[name],
            file_counts,
        )
        for name, file_counts in file_counts_by_source.items()
    ]
    return union_all([constant_rows(spark, [], _REPORT_SCHEMA), *report_dfs])


def _count_files_per_column(lines: DataFrame) -> dict[str, dict[str | None, int]]:
    """Count the files whose header contains each column, per delivered source. The None key holds the file total."""
    names = array_append(array_except("names", lit([""])), lit(None).cast("string"))
    header_columns_df = inspect_headers(file_headers(lines)).select(
        "source", explode(names).alias("name")
    )
    counts: dict[str, dict[str | None, int]] = {}
    for source, name, file_count in (
        header_columns_df.groupBy("source", "name").count().collect()
    ):
        counts.setdefault(source, {})[name] = file_count
    return counts


def _stored_column_names(
    source: Source, file_counts: Mapping[str | None, int]
) -> dict[str, str]:
    stored_names = {name: name for name in source.columns}
    for name in sorted(file_counts.keys() - {None, *stored_names}):
        used_names = {
            existing.lower() for existing in (*stored_names.values(), *LINEAGE_COLUMNS)
        }
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        stored_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
    return stored_names


def _column_report(
    df: DataFrame,
    source: Source,
    stored_names: Mapping[str, str],
    file_counts: Mapping[str | None, int],
) -> DataFrame:
    column_stats = [
        struct(
            lit(source.name),
            lit(name),
            lit(name in source.columns),
            lit(file_counts.get(name, 0)),
            F.count("*"),
            F.count(quoted(stored_name)),
        ).cast(f"struct<{_REPORT_SCHEMA}>")
        for name, stored_name in stored_names.items()
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
