"""Parquet writer configuration for tables and scratch files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file holds buffers that cannot spill. A task writing more partitions than this sorts its remaining rows.
_DEFAULT_MAX_OPEN_FILES = 32


def get_open_files_limit(spark: SparkSession) -> int:
    """Return the number of open files at which a :func:`parquet_writer` task falls back to sorting."""
    return int(spark.conf.get(OPEN_FILES_SETTING, str(_DEFAULT_MAX_OPEN_FILES)))


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a Parquet writer that writes rows directly to their partition files without sorting first.

    By default, each task sorts all its rows uncompressed, even if they belong to a single partition. Only a session
    config disables the sort, so it is set here unless already configured. It is never reset, because that would
    fail any concurrent write that another thread has planned without the sort.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(OPEN_FILES_SETTING, None) is None:
        conf.set(OPEN_FILES_SETTING, str(_DEFAULT_MAX_OPEN_FILES))
    return df.write.format("parquet").partitionBy(*partition_by)
