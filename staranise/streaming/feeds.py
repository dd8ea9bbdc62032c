"""Shared feed utilities: a file stream source and exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from staranise.sources.csv_exports import get_reader_options
from staranise.sources.registry import Source, to_ddl_schema
from staranise.storage.scratch import short_lived_scratch
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

NAMESPACE = "live"
MICRO_BATCH = "micro_batch"


@dataclass(frozen=True)
class Inbox:
    """A landing folder for one source. Fully written files are moved into it or its subfolders.

    Attributes:
        path: The path of the landing folder.
        file_format: ``parquet``, or ``csv`` with a header that lists the declared columns in order.
        schema: The file schema, if it differs from the source's declared schema.
    """

    path: str
    file_format: str = "parquet"
    schema: StructType | None = None

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read incoming files as a streaming DataFrame, without schema inference."""
        # By default, Spark silently skips files more than a week older than the newest file it has seen.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        declared_schema = source.schema
        if self.file_format == "csv":
            reader = reader.options(**get_reader_options(source))
            declared_schema = to_ddl_schema(source.csv_columns)
        return (
            reader.schema(self.schema or declared_schema)
            .format(self.file_format)
            .load(self.path)
        )


def for_each_micro_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a stream writer that calls ``write_batch`` on each micro-batch and checkpoints to the warehouse.

    After a failure, Spark retries the last micro-batch with the same rows and batch ID, so ``write_batch``
    must be idempotent.
    """

    def write_batch_with_cleanup(rows: DataFrame, micro_batch: int) -> None:
        with short_lived_scratch(warehouse.spark):
            write_batch(rows, micro_batch)

    checkpoint_path = f"{warehouse.side_folder('streams')}/{checkpoint_name}"
    return stream_df.writeStream.foreachBatch(write_batch_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )


def append_once(
    table: Table, rows: DataFrame, micro_batch: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch idempotently by writing it to its own partition, which a retry overwrites."""
    table.put_partition(micro_batch, rows, [MICRO_BATCH, *partition_by])
