"""Feeds that maintain dimensions from snapshot rows, which may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staranise.operators.buckets import PARTITION, Buckets, distinct_partitions
from staranise.operators.history import full_history, deduplicate_snapshots
from staranise.operators.merge import (
    apply_changes,
    create_history,
    read_merged,
    upsert_latest,
)
from staranise.operators.snapshots import EXPORT_ORDER
from staranise.plans.model import open_tables
from staranise.plans.rules import FLAVOUR_HISTORY
from staranise.plans.staging import stage_flavours, stage_providers
from staranise.sources.registry import FLAVOURS, PROVIDERS
from staranise.storage.warehouse import Warehouse
from staranise.streaming.feeds import NAMESPACE, Inbox, for_each_micro_batch
from staranise.streaming.replay import replay

PROVIDER_DIMENSION = "dim_providers"
FLAVOUR_SNAPSHOTS = "flavour_snapshots"
FLAVOUR_VERSIONS = "flavour_history"


def provider_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    """Upsert the latest row for each provider. Late-arriving older rows never overwrite newer ones."""
    table = warehouse.table(NAMESPACE, PROVIDER_DIMENSION)

    def write_batch(batch_df: DataFrame, _micro_batch: int) -> None:
        upsert_latest(table, batch_df, "provider_id", EXPORT_ORDER)

    staged_df = stage_providers(inbox.read(warehouse.spark, PROVIDERS))
    return for_each_micro_batch(warehouse, PROVIDER_DIMENSION, staged_df, write_batch)


def flavour_history_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    """Maintain the SCD Type 2 flavour history, correcting it for late-arriving snapshots.

    A late row can split, shift or remove a version, which cannot be determined from the history alone. Snapshots
    are therefore stored too, and used to rebuild all versions of the flavours in each micro-batch. Only the buckets
    of those flavours are read from either table. Snapshot rows written twice after a failure are deduplicated.
    """
    key = FLAVOUR_HISTORY.key
    snapshots = Buckets(warehouse.table(NAMESPACE, FLAVOUR_SNAPSHOTS), key)
    history = Buckets(warehouse.table(NAMESPACE, FLAVOUR_VERSIONS), key)

    def write_batch(batch_df: DataFrame, _micro_batch: int) -> None:
        deduplicated_df = deduplicate_snapshots(batch_df, FLAVOUR_HISTORY)
        if not history.table.exists():
            snapshots.create(deduplicated_df, batch_df.count())
            create_history(history.table, snapshots.table.read(), FLAVOUR_HISTORY)
            return
        bucket_ids = snapshots.touched_by(batch_df)
        snapshots.append(deduplicated_df, bucket_ids)
        affected_df = snapshots.table.read_partitions(bucket_ids).join(
            batch_df.select(key).distinct(), key, "left_semi"
        )
        versions_df = full_history(affected_df, FLAVOUR_HISTORY).withColumn(
            PARTITION, history.placement()
        )
        history.grow_if_full(
            distinct_partitions(apply_changes(history.table, versions_df, [key]))
        )
        snapshots.grow_if_full(bucket_ids)

    staged_df = stage_flavours(inbox.read(warehouse.spark, FLAVOURS))
    return for_each_micro_batch(warehouse, FLAVOUR_VERSIONS, staged_df, write_batch)


def stream_provider_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the provider snapshots, out of order and across a restart, into a new provider dimension."""
    warehouse = Warehouse.fresh(spark, "live_providers")
    replay(
        open_tables(spark, data_dir)(PROVIDERS.name), partial(provider_feed, warehouse)
    )
    return read_merged(warehouse.table(NAMESPACE, PROVIDER_DIMENSION))


def stream_flavour_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flavour snapshots, out of order and across a restart, into a new SCD Type 2 history."""
    warehouse = Warehouse.fresh(spark, "live_flavours")
    replay(
        open_tables(spark, data_dir)(FLAVOURS.name),
        partial(flavour_history_feed, warehouse),
    )
    return read_merged(warehouse.table(NAMESPACE, FLAVOUR_VERSIONS))
