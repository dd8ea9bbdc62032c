"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from staranise.storage import files
from staranise.storage.parquet import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch root folder that is accessible to all executors.

    Local mode falls back to a temporary folder. A cluster requires a configured checkpoint directory, because
    the fallback would write files to each executor's local disk.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/staranise"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder().name


def make_unique_name(purpose: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary files that do not need to outlive the application."""
    folder = _block_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder}/{make_unique_name(purpose)}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch files created in this context when it exits. Intended for long-running applications."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(
    rows: DataFrame,
    purpose: str,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute a DataFrame once, write it to shared scratch storage and read it back.

    This truncates lineage, and the result survives executor loss. Unlike ``checkpoint()``, it also preserves
    column pruning and gives the optimizer accurate size statistics for choosing broadcast joins.

    Args:
        rows: The DataFrame to materialize.
        purpose: A prefix for the scratch folder name.
        reader: The session used to read the result back. Defaults to the session of ``rows``, which may be
            private to a streaming query.
        partition_by: Partition columns, for partition pruning on read. They move to the end of the schema.
    """
    spark = reader or rows.sparkSession
    path = make_scratch_path(spark, purpose)
    parquet_writer(rows, partition_by).save(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="staranise-", ignore_cleanup_errors=True)


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)
