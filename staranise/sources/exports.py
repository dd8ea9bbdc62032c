"""Read source data from a folder with one full export per source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from staranise.sources.csv_exports import read_export
from staranise.sources.registry import Source
from staranise.storage import files
from staranise.storage.table import MissingTableError


@dataclass(frozen=True)
class ExportFolder:
    """A folder of exports, each stored as ``<source>.parquet``, ``<source>.csv`` or CSV files under ``<source>/``.

    Attributes:
        spark: The Spark session.
        path: The path to the export folder.
        multiline: Whether quoted CSV fields may contain line breaks. If true, each file is read by a single task.
        date_patterns: Spark datetime patterns by source name, overriding the declared CSV date formats.
    """

    spark: SparkSession
    path: str
    multiline: bool = False
    date_patterns: Mapping[str, str] = field(default_factory=dict)

    def find(self, source: Source) -> DataFrame | None:
        """Read a source with its declared schema plus any extra CSV columns, or return None if it has no export."""
        parquet_path = f"{self.path}/{source.name}.parquet"
        if files.exists(self.spark, parquet_path):
            return self.spark.read.schema(source.schema).parquet(parquet_path)
        for csv_path in (
            f"{self.path}/{source.name}.csv",
            f"{self.path}/{source.name}",
        ):
            if files.exists(self.spark, csv_path):
                return read_export(
                    self.spark,
                    csv_path,
                    source,
                    self.multiline,
                    self.date_patterns.get(source.name),
                )
        return None

    def read(self, source: Source) -> DataFrame:
        """Read a source's declared columns, raising ``MissingTableError`` if it has no export."""
        df = self.find(source)
        if df is None:
            raise MissingTableError(
                f"raw table {source.name} has no export in {self.path}"
            )
        return df.select(*source.columns)
