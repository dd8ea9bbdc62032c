"""Test helpers for writing small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from staranise.crosscheck import with_definitions
from staranise.operators.frames import constant_rows
from staranise.sources.registry import SOURCES

EXPORT_COLUMNS = {
    **{name: source.columns for name, source in SOURCES.items()},
    "landing_lines": {"file_name": "string", "line_number": "bigint", "line": "string"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "varchar[]": "array<string>"}


def write_exports(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write one Parquet file per export. Exports that are not provided are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name, columns in EXPORT_COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_delivery(folder: Path, lines_by_file: Mapping[str, Sequence[str]]) -> str:
    """Write the lines of each ``<source>/<file>.csv``."""
    for name, lines in lines_by_file.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export."""
    connection = duckdb.connect()
    for name in EXPORT_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the exports and the SQL table definitions, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_definitions(sql)).fetchall()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from tuples without starting Python workers."""
    column_names = constant_rows(spark, [], schema).columns
    return constant_rows(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest output partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. ``explain`` prints it, which is unsuitable for concurrent tests."""
    return df._jdf.queryExecution().simpleString()


def get_write_plan(spark: SparkSession, table_name: str) -> str:
    """Return the physical plan the session uses to insert rows into a table's partitions."""
    return spark.sql(
        f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {table_name}"
    ).first()[0]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns, then by float columns, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        float_key = [
            (float(f"{value:.9g}"),) if isinstance(value, float) else ()
            for value in row
        ]
        return exact_key, float_key

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if sorted(map(repr, actual)) == sorted(map(repr, expected)):
        return
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query over the same exports."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), result.fetchall())


def list_data_files(path: str) -> set[Path]:
    """Return a table's Parquet files. File names are unique to the write that created them."""
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
