"""Read landing CSV files as a table of numbered lines: ``file_name``, ``line_number`` and ``line``.

File names have the form ``<source>/<file>.csv``, and line 1 of each file is the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

from staranise.operators.lookup import join_dimension
from staranise.storage import files
from staranise.storage.scratch import materialize

LINES_SCHEMA = "file_name string, line_number bigint, line string"

# Empty lines are neither headers nor records.
IS_HEADER = "line_number = 1 AND line != ''"
IS_RECORD = "line_number > 1 AND line != ''"


def source_folder() -> Column:
    """Extract the folder from ``file_name``, which identifies the source."""
    return substring_index("file_name", "/", 1)


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending delivery's lines from ``landing_lines.parquet``, falling back to the CSV files."""
    parquet_path = f"{data_dir}/landing_lines.parquet"
    if files.exists(spark, parquet_path):
        return spark.read.schema(LINES_SCHEMA).parquet(parquet_path)
    return read_numbered_lines(spark, data_dir)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<source>/*.csv`` and assign line numbers within each file.

    Large files are split into blocks that are read in parallel. Order is preserved within a block, so a line's
    number is its position in the block plus the line count of the file's preceding blocks.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    block = struct(
        substring_index(path, "/", -2).alias("file_name"), "_metadata.file_block_start"
    )
    raw_lines_df = spark.read.text(f"{folder}/*/*.csv").select(
        block.alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
    )
    lines_df = materialize(raw_lines_df, "delivered_lines")

    blocks_df = lines_df.groupBy("block").agg(
        F.min("serial").alias("first_serial"), count("*").alias("lines")
    )
    file_window = Window.partitionBy("block.file_name").orderBy(
        "block.file_block_start"
    )
    preceding_line_count = F.sum("lines").over(file_window) - col("lines")
    offsets_df = blocks_df.select(
        "block", (preceding_line_count + 1 - col("first_serial")).alias("shift")
    )
    return join_dimension(
        lines_df, materialize(offsets_df, "block_shifts"), "block"
    ).select(
        "block.file_name", (col("serial") + col("shift")).alias("line_number"), "line"
    )
