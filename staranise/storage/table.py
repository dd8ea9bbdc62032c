"""A Parquet-backed table."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from staranise.storage import files
from staranise.storage.parquet import parquet_writer

_METADATA_FILE = "_table.json"
_EVOLVED_METADATA_FILE = "_widened.json"
_STORAGE_SLOTS = ("blue", "green")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Snappy cannot compress hexadecimal keys, while Zstandard halves them even at its fastest level.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class MissingTableError(LookupError):
    """Raised when a required table was never written or its write did not complete."""


class ForeignDataError(ValueError):
    """Raised when a target folder or table name is already used by unrelated data."""


@dataclass(frozen=True)
class TableInfo:
    """Table metadata, recorded when a write is committed.

    Attributes:
        schema: The table schema, with columns in write order.
        partition_by: The partition columns.
        run: The build run that wrote the table, if any.
        buckets: The number of hash buckets, if the table is hash-partitioned.
        version: The number of times the table has been replaced.
    """

    schema: StructType
    partition_by: Sequence[str]
    run: int | None
    buckets: int | None
    version: int


@dataclass(frozen=True)
class Table:
    """Parquet files registered as an external table in the Spark catalog.

    Full overwrites alternate between two storage slots (blue/green). A metadata file written after the data commits
    a slot, and the slot with the higher version is active. A failed write therefore leaves the table unchanged, and
    another application can read the table, even an empty one, without sharing a metastore.
    """

    spark: SparkSession
    name: str
    folder: str

    @property
    def path(self) -> str:
        """The path of the active storage slot."""
        return self._side(self.info().version)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(
            files.exists(self.spark, metadata_path) for metadata_path in self._notes
        )

    def info(self) -> TableInfo:
        """Return the table's current schema and partitioning metadata."""
        commits = [
            json.loads(files.read_text(self.spark, p))
            for p in self._notes
            if files.exists(self.spark, p)
        ]
        if not commits:
            raise MissingTableError(
                f"table {self.name} is missing or incomplete at {self.folder}"
            )
        metadata = max(commits, key=lambda commit: commit["version"])
        if files.exists(
            self.spark,
            schema_path := f"{self._side(metadata['version'])}/{_EVOLVED_METADATA_FILE}",
        ):
            metadata["schema"] = json.loads(files.read_text(self.spark, schema_path))
        return TableInfo(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        info = self.info()
        return _restore_column_order(
            self.spark.read.schema(info.schema).parquet(self._side(info.version)), info
        )

    def read_partitions(self, partitions: Iterable[int]) -> DataFrame:
        """Read the rows with the given values of the first partition column, without listing other partitions."""
        info = self.info()
        folders = [self._partition_folder(info, value) for value in partitions]
        folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return self.spark.range(0).select(
                *[lit(None).cast(f.dataType).alias(f.name) for f in info.schema]
            )
        return _restore_column_order(
            self.spark.read.schema(info.schema)
            .option("basePath", self.path)
            .parquet(*folders),
            info,
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        run: int | None = None,
        buckets: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``, creating the table and its namespace if needed.

        The previous version stays readable, including through the catalog, until the write completes, so ``df`` may
        be derived from it. Its files then remain in the inactive slot until the next overwrite.
        """
        is_registered = self._is_registered()
        version = self.info().version + 1 if self.exists() else 0
        info = TableInfo(df.schema, list(partition_by), run, buckets, version)
        _make_writer(df, partition_by, "overwrite").save(self._side(version))
        metadata_json = json.dumps({**vars(info), "schema": info.schema.jsonValue()})
        files.create_text_file(
            self.spark, f"{self._side(version)}/{_METADATA_FILE}", metadata_json
        )
        self._register(info, is_registered)

    def widen(self, types: Mapping[str, str]) -> None:
        """Widen columns to the given types.

        Spark can read stored 32-bit integers as doubles, so the first such change is metadata-only.
        Any other change rewrites the table.
        """
        info, current_df = self.info(), self.read()
        widened_df = current_df.withColumns(
            {name: col(quoted(name)).cast(dtype) for name, dtype in types.items()}
        )
        file_dtypes = {
            name: dtype
            for name, dtype in current_df.dtypes
            if name not in info.partition_by
        }
        is_int_to_double = all(
            (file_dtypes.get(name), dtype) == ("int", "double")
            for name, dtype in types.items()
        )
        schema_path = f"{self._side(info.version)}/{_EVOLVED_METADATA_FILE}"
        if is_int_to_double and not files.exists(self.spark, schema_path):
            files.create_text_file(self.spark, schema_path, widened_df.schema.json())
            self.register()
        else:
            self.replace(widened_df, info.partition_by, info.run, info.buckets)

    def blank_previous_rows(self) -> None:
        """Truncate the inactive slot, for cases where the previous version must not be retained."""
        inactive_path = self._side(self.info().version + 1)
        if files.exists(self.spark, inactive_path):
            _make_writer(self.read().limit(0), (), "overwrite").save(inactive_path)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[int] | None = None,
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``, leaving all others untouched.

        Spark commits the partitions after the last task finishes, so ``df`` may be derived from this table, and
        an executor failure leaves the table unchanged. Pass ``partitions`` to avoid a full partition listing.
        """
        if not self.exists():
            self.replace(df, partition_by)
            return
        self.require_all_partitions()
        _make_writer(df, partition_by, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        self._refresh(partitions)

    def put_partition(
        self, value: int, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the partition whose first partition column equals ``value`` with ``df``, which may be empty.

        ``df`` must not contain that column or read from that partition.
        """
        if not self.exists():
            self.replace(df.withColumn(partition_by[0], lit(value)), partition_by)
            return
        _make_writer(df, partition_by[1:], "overwrite").save(
            self._partition_folder(self.info(), value)
        )
        self._refresh([value])

    def append(self, df: DataFrame, partitions: Iterable[int] | None = None) -> None:
        """Append ``df`` to the existing table. Pass its ``partitions`` to avoid a full partition listing."""
        _make_writer(df, self.info().partition_by, "append").save(self.path)
        self._refresh(partitions)

    def register(self) -> None:
        """Register the table in this session's catalog so that it can be queried by name."""
        self._register(self.info(), self._is_registered())

    def require_all_partitions(self) -> None:
        """Raise if the last writer was killed between deleting a partition and committing its replacement."""
        for staged_path in files.glob_paths(
            self.spark, f"{self.path}/.spark-staging-*/*=*"
        ):
            if not files.exists(
                self.spark, f"{self.path}/{staged_path.rpartition('/')[2]}"
            ):
                raise MissingTableError(
                    f"table {self.name} lacks a partition; move {staged_path} into {self.path}"
                )

    def unpublished_files(self) -> list[str]:
        """List the uncommitted data files that interrupted writes left in hidden folders, which readers ignore."""
        info = self.info()
        data_file_glob = "*=*/" * len(info.partition_by) + "part-*"
        hidden_folder_globs = (
            "[._]*",
            "{,.spark-staging-*/}_temporary/*/{,_temporary/}*",
        )
        patterns = [
            f"{self._side(info.version)}/{folder}/{data_file_glob}"
            for folder in hidden_folder_globs
        ]
        return [
            path
            for pattern in patterns
            for path in files.glob_paths(self.spark, pattern)
        ]

    @property
    def _notes(self) -> list[str]:
        return [f"{self.folder}/{slot}/{_METADATA_FILE}" for slot in _STORAGE_SLOTS]

    @property
    def _comment(self) -> str:
        return f"Written by staranise to {self.folder}"

    def _side(self, version: int) -> str:
        return f"{self.folder}/{_STORAGE_SLOTS[version % 2]}"

    def _partition_folder(self, info: TableInfo, value: int) -> str:
        return f"{self._side(info.version)}/{info.partition_by[0]}={value}"

    def _is_registered(self) -> bool:
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            return False
        if catalog.getTable(self.name).description != self._comment:
            raise ForeignDataError(
                f"the catalog has another table named {self.name}; use a different prefix"
            )
        return True

    def _register(self, info: TableInfo, is_registered: bool) -> None:
        namespace = self.name.rpartition(".")[0]
        namespace_path = self.folder.rpartition("/")[0]
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in info.schema
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(info.partition_by)})"
            if info.partition_by
            else ""
        )
        if is_registered:
            # Dropping an external table does not delete its files.
            self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(namespace_path)}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING parquet {partition_ddl} "
            f"LOCATION {_quote_sql_string(self._side(info.version))} COMMENT {_quote_sql_string(self._comment)}"
        )
        if info.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _refresh(self, partitions: Iterable[int] | None) -> None:
        info = self.info()
        if not self._is_registered():
            self._register(info, is_registered=False)
        elif info.partition_by and partitions is None:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            depth = len(info.partition_by)
            patterns = [
                self._partition_folder(info, value) + "/*=*" * (depth - 1)
                for value in partitions or ()
            ]
            if folders := [
                folder
                for pattern in patterns
                for folder in files.glob_paths(self.spark, pattern)
            ]:
                clauses = " ".join(
                    _partition_clause(folder.split("/")[-depth:]) for folder in folders
                )
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
            self.spark.catalog.refreshTable(self.name)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def _restore_column_order(df: DataFrame, info: TableInfo) -> DataFrame:
    return df.select(*map(quoted, info.schema.names)) if info.partition_by else df


def _make_writer(
    df: DataFrame, partition_by: Sequence[str], mode: str
) -> DataFrameWriter:
    return (
        parquet_writer(df, partition_by)
        .mode(mode)
        .options(**_COMPRESSION_OPTIONS, partitionOverwriteMode="static")
    )


def _partition_clause(folder_names: Sequence[str]) -> str:
    spec = dict(name.split("=") for name in folder_names)
    literals = {
        name: "null" if value == _NULL_PARTITION else _quote_sql_string(unquote(value))
        for name, value in spec.items()
    }
    return (
        "PARTITION ("
        + ", ".join(f"{name} = {literal}" for name, literal in literals.items())
        + ")"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
