import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rpad

from staranise.llm.blocks import (
    BATCH_BYTES_SETTING,
    BLOCK_BYTES,
    block_udf,
    coalesce_batches,
    to_utf8_bytes,
)
from tests.support import settings


def get_max_block_and_batch_sizes(spark) -> tuple[int, int]:
    def measure_sizes(texts: pa.Array) -> list[list[int]]:
        return [
            [size] * len(texts)
            for size in (texts.nbytes, texts.get_total_buffer_size())
        ]

    text = to_utf8_bytes(rpad(col("id").cast("string"), 10_000, "a"))
    sizes_df = spark.range(0, 1000, 1, 1).select(
        block_udf(measure_sizes, "block int, batch int")(text).alias("sizes")
    )
    return sizes_df.select(F.max("sizes.block"), F.max("sizes.batch")).first()


def test_default_block_and_batch_sizes_are_bounded(spark):
    block_bytes, batch_bytes = get_max_block_and_batch_sizes(spark)
    assert block_bytes < 1.1 * BLOCK_BYTES and batch_bytes < 2.2 * BLOCK_BYTES


def test_batches_use_session_batch_size_and_split_into_blocks(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "8m"}):
        block_bytes, batch_bytes = get_max_block_and_batch_sizes(spark)
    assert block_bytes < 1.1 * BLOCK_BYTES and batch_bytes > 7 << 20


def test_coalesce_batches_preserves_rows_and_order():
    batches = [
        pa.record_batch({"n": range(start, start + 2)}) for start in range(0, 10, 2)
    ]
    assert [column.to_pylist() for (column,) in coalesce_batches(batches, 3)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
    assert list(coalesce_batches([], 3)) == []
