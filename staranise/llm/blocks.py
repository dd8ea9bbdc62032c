"""Run NumPy code on text inside Spark tasks, in blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staranise.storage import files
from staranise.storage.scratch import get_shared_folder, make_unique_name

# Large enough to amortize NumPy call overhead, small enough for the working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def block_udf(func: Callable[..., Sequence], schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to consecutive blocks of rows and returns a struct.

    If the first argument is binary, each block holds about ``BLOCK_BYTES`` of it, and more only to avoid splitting a
    value. A task's memory usage therefore depends on its longest text rather than its row count.

    Args:
        func: Takes one Arrow array per argument and returns one array or list per field of the schema.
        schema: The struct's fields, as a DDL string.
    """
    spark = SparkSession.active()
    ship_package(spark)
    _use_small_batches(spark)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def apply_in_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in _block_bounds(arguments[0]):
                results = func(*[argument[start:stop] for argument in arguments])
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return arrow_udf(apply_in_blocks, result_type)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[list[pa.Array]]:
    """Concatenate consecutive batches into columns of at least ``min_rows`` rows; the last result may have fewer."""
    batches = iter(batches)
    for first_batch in batches:
        buffered_columns, num_rows = [first_batch.columns], first_batch.num_rows
        while num_rows < min_rows and (batch := next(batches, None)) is not None:
            buffered_columns.append(batch.columns)
            num_rows += batch.num_rows
        yield [pa.concat_arrays(chunks) for chunks in zip(*buffered_columns)]


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes. Null becomes empty, and invalid byte sequences become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its value offsets including the final end offset."""
    _, offset_buffer, data = values.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_type, values.offset + len(values) + 1
    )[values.offset :].astype(int)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes between consecutive offsets; the inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenated_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared folder and make it importable on the executors."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark distributes itself.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{files.make_temporary_folder(spark, get_shared_folder(spark))}/{make_unique_name(package_dir.name)}.zip"
    files.create_binary_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about two blocks, unless the session already configures a limit.

    The default is 64 MB, and the JVM and the Python worker each keep several off-heap copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)


def _block_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    split_points = []
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
        block_numbers = (np.cumsum(lengths) - lengths) // BLOCK_BYTES
        split_points = (np.flatnonzero(np.diff(block_numbers)) + 1).tolist()
    return pairwise([0, *split_points, len(values)])
