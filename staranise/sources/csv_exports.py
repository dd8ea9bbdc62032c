"""Read and write full CSV exports with Spark's built-in CSV data source.

Exports are expected to be well-formed, and a malformed record fails the load. Deliveries that need
per-record error handling go through :mod:`staranise.ingest` instead.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, when, year

from staranise.sources.registry import Source, to_ddl_schema
from staranise.storage.table import quoted

logger = logging.getLogger(__name__)

# A multiline CSV file is read by a single task, so cap the file size regardless of the table size.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_reader_options(source: Source) -> dict[str, str | bool]:
    """Return CSV reader options that fail fast on a mismatched header or malformed record.

    Dates may be in the source's declared format or in ISO format.
    """
    return {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "dateFormat": source.date_format.pattern,
        "enableDateTimeParsingFallback": True,
    }


def read_export(
    spark: SparkSession,
    path: str,
    source: Source,
    multiline: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Read a source's CSV files with its declared schema, treating empty fields as null.

    Columns are matched by name, and all files must have the same header. Undeclared columns are appended as strings.

    Args:
        spark: The Spark session.
        path: A CSV file or a folder of CSV files.
        source: The source system that exported the files.
        multiline: Whether quoted fields may contain line breaks. If true, files are not splittable.
        date_pattern: A Spark datetime pattern that overrides the source's declared date format.
    """
    header = spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(path).columns
    missing_cols = [name for name in source.columns if name not in header]
    if missing_cols:
        raise ValueError(
            f"the header of {path} lacks or repeats {', '.join(missing_cols)}"
        )
    if extra_cols := [name for name in header if name not in source.columns]:
        logger.warning(
            "%s has undeclared columns, which only the raw layer keeps: %s",
            path,
            ", ".join(extra_cols),
        )

    schema = to_ddl_schema(
        {name: source.csv_columns.get(name, "string") for name in header}
    )
    reader = spark.read.schema(schema).options(
        **get_reader_options(source), multiLine=multiline
    )
    return reader.csv(path, dateFormat=date_pattern).select(
        *source.columns, *map(quoted, extra_cols)
    )


def write_export(
    df: DataFrame, path: str, source: Source, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a DataFrame to a new folder as CSV files in the source's export format.

    Dates outside 2000-2099 are written in ISO format because a two-digit year cannot represent them. Each file
    contains at most ``rows_per_file`` rows; 0 disables the limit.
    """

    def format_date(col_name: str) -> Column:
        formatted = date_format(col_name, source.date_format.pattern)
        return when(year(col_name).between(2000, 2099), formatted).otherwise(
            col(col_name).cast("string")
        )

    date_cols = {
        name: format_date(name)
        for name, data_type in source.columns.items()
        if data_type == "date"
    }
    df.withColumns(date_cols).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(path, emptyValue="")
