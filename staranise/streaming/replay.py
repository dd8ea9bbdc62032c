"""Backfill a feed by replaying a stored table through it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staranise.functions.keys import hash_bucket
from staranise.storage import files
from staranise.storage.parquet import parquet_writer
from staranise.storage.scratch import make_scratch_path
from staranise.streaming.feeds import Inbox

# Delivery IDs per run: process two deliveries, restart the query, then process the third.
DEFAULT_RUNS = ((0, 1), (2,))


def replay(
    df: DataFrame,
    feed: Callable[[Inbox], DataStreamWriter],
    runs: Sequence[Sequence[int]] = DEFAULT_RUNS,
) -> None:
    """Replay ``df`` through a feed as several file deliveries, restarting from the checkpoint between runs.

    Rows are hash-partitioned into deliveries, so the deliveries are evenly sized and rows arrive
    out of order.

    Args:
        df: The rows to replay, with the columns of their source.
        feed: A function that builds the stream writer for an inbox.
        runs: The zero-based delivery IDs to process in each run.
    """
    spark = df.sparkSession
    staging_path = make_scratch_path(spark, "outbox")
    inbox_path = make_scratch_path(spark, "inbox")
    delivery_col = hash_bucket(sum(map(len, runs)), *df.columns)
    parquet_writer(df.withColumn("delivery", delivery_col), ["delivery"]).save(
        staging_path
    )
    files.make_folder(spark, inbox_path)

    for delivery_ids in runs:
        query = feed(Inbox(inbox_path, schema=df.schema)).start()
        try:
            for delivery_id in delivery_ids:
                partition_path = f"{staging_path}/delivery={delivery_id}"
                if not files.exists(spark, partition_path):
                    df.limit(0).write.parquet(partition_path)
                files.move(
                    spark, partition_path, f"{inbox_path}/delivery-{delivery_id}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
