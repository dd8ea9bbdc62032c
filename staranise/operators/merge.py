"""Merge new rows into a Parquet table, rewriting only the affected partitions.

All rows for a key live in one partition, so each partition is independently consistent. A merge that is
interrupted between partitions can be completed by rerunning it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    isnull,
    lit,
)

from staranise.functions.logic import all_of, any_of, first_matching_label
from staranise.operators.buckets import PARTITION, Buckets, distinct_partitions
from staranise.operators.frames import union_all
from staranise.operators.history import (
    SOURCE_BATCH,
    HistorySpec,
    full_history,
    deduplicate_snapshots,
    recompute_changed_history,
)
from staranise.operators.latest import get_latest_rows, precedence_struct
from staranise.operators.lookup import fits_broadcast, join_dimension
from staranise.storage.scratch import materialize
from staranise.storage.table import Table

ACTION_COLUMN = "merge_action"

_IS_STORED_COLUMN = "_is_stored"

# Number of full rows that a single task compares in memory.
_ROWS_PER_TASK = 500_000


def read_merged(table: Table) -> DataFrame:
    """Read a merge target table without its partition column."""
    return table.read().drop(PARTITION)


def upsert_latest(
    table: Table,
    incoming: DataFrame,
    key: str,
    order_by: Sequence[str],
    placement: Column | None = None,
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert each incoming row unless the table already has a newer or equal row for its key.

    The upsert is idempotent, and the resulting table does not depend on delivery order.

    Args:
        table: Target table, created if it does not exist.
        incoming: Rows with non-null keys. Duplicate keys are allowed.
        key: Column that uniquely identifies a row in the target table.
        order_by: Columns that determine the latest row; see :func:`~staranise.operators.latest.get_latest_rows`.
        placement: Integer expression that permanently assigns a new key to a partition. By default, keys are
            partitioned using :class:`~staranise.operators.buckets.Buckets`.
        compared: Columns in which a change counts as an update. Defaults to all non-key columns.

    Returns:
        The keys of the written rows, with ``merge_action`` set to ``inserted``, ``updated``, or null if only
        columns outside ``compared`` changed.
    """
    latest_df, buckets = get_latest_rows(incoming, [key], order_by), Buckets(table, key)
    if not table.exists():
        if placement is None:
            buckets.create(latest_df, incoming.count())
        else:
            overwrite_partitions(table, latest_df.withColumn(PARTITION, placement))
        return table.read().select(key, lit("inserted").alias(ACTION_COLUMN))

    latest_df = materialize(latest_df, "incoming", table.spark)
    precedence = precedence_struct(latest_df, [key], order_by)
    is_new = isnull("_stored")
    compared = compared or [name for name in latest_df.columns if name != key]
    is_changed = any_of(~equal_null(name, f"_stored.{name}") for name in compared)

    def merge_into(stored_df: DataFrame, new_partition: Column) -> DataFrame:
        joined_df = latest_df.join(
            stored_df.select(key, PARTITION, precedence.alias("_stored")), key, "left"
        )
        changes_df = joined_df.filter(is_new | (precedence > col("_stored"))).select(
            *latest_df.columns,
            coalesce(PARTITION, new_partition).alias(PARTITION),
            first_matching_label({"inserted": is_new, "updated": is_changed}).alias(
                ACTION_COLUMN
            ),
        )
        return apply_changes(table, changes_df, [key]).select(key, ACTION_COLUMN)

    if placement is not None:
        return merge_into(_read_matching_rows(table, latest_df, key), placement)
    affected_buckets = buckets.touched_by(latest_df)
    actions_df = merge_into(
        table.read_partitions(affected_buckets).join(latest_df, key, "left_semi"),
        buckets.placement(),
    )
    buckets.grow_if_full(affected_buckets)
    return actions_df


def append_unseen(buckets: Buckets, incoming: DataFrame) -> None:
    """Append the distinct incoming rows that are not already in the table, creating the table if needed.

    Keys are compared first, pruning by bucket and key range. Only stored rows with a matching key are then
    compared in full. The incoming rows are shuffled once, unless a hot key has too many rows for one task.
    """
    table = buckets.table
    key = buckets.key
    row_count = incoming.count()
    if not table.exists():
        buckets.create(incoming.limit(0), row_count)
    min_key, max_key, affected_buckets = incoming.agg(
        F.min(key), F.max(key), collect_set(buckets.placement())
    ).first()
    stored_df = (
        table.read_partitions(affected_buckets)
        .filter(col(key).between(min_key, max_key))
        .drop(PARTITION)
    )

    incoming_count = count_if(~col(_IS_STORED_COLUMN))
    key_flags_df = (
        _union_with_stored_flag(incoming, stored_df)
        .groupBy(key)
        .agg(
            (F.max(_IS_STORED_COLUMN) & (incoming_count > 0)).alias("_is_known"),
            (incoming_count > _ROWS_PER_TASK).alias("_is_hot"),
        )
    )
    key_flags_df = materialize(
        key_flags_df.filter("_is_known OR _is_hot"), "repeated_keys", table.spark
    )
    matched_df = materialize(
        join_dimension(
            stored_df, key_flags_df.filter("_is_known").select(key), key, "left_semi"
        ),
        "seen_rows",
    )
    if key_flags_df.filter("_is_hot").isEmpty():
        table.append(
            _unseen_by_bucket(buckets, incoming, matched_df, row_count),
            affected_buckets,
        )
    else:
        buckets.append(incoming.subtract(matched_df), affected_buckets)
    buckets.grow_if_full(affected_buckets)


def merge_history(
    table: Table, snapshots_df: DataFrame, spec: HistorySpec, start_batch: int | None
) -> DataFrame:
    """Merge all snapshots from ``start_batch`` onward into an SCD Type 2 table, even if some were already applied.

    Returns:
        The key and source batch of each version of the changed keys, with the ``merge_action`` from
        :func:`~staranise.operators.history.recompute_changed_history`.
    """
    buckets = Buckets(table, spec.key)
    snapshots_df = materialize(
        deduplicate_snapshots(snapshots_df, spec), "incoming", table.spark
    )
    affected_buckets = buckets.touched_by(snapshots_df)
    stored_df = table.read_partitions(affected_buckets).join(
        snapshots_df, spec.key, "left_semi"
    )
    versions_df = recompute_changed_history(
        stored_df, snapshots_df, spec, start_batch
    ).withColumn(PARTITION, buckets.placement())
    changes_df = apply_changes(table, versions_df, [spec.key])
    buckets.grow_if_full(affected_buckets)
    return changes_df.select(spec.key, SOURCE_BATCH, ACTION_COLUMN)


def create_history(table: Table, snapshots_df: DataFrame, spec: HistorySpec) -> None:
    """Create a bucketed SCD Type 2 table from the snapshots, ready for incremental merges."""
    Buckets(table, spec.key).create(
        full_history(snapshots_df, spec), snapshots_df.count()
    )


def apply_changes(
    table: Table, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows by key. Each row must include its target partition.

    The table is created if it does not exist. Key comparison is null-safe.

    Returns:
        The materialized changes, which no longer depend on the table's previous files.
    """
    changes_df = materialize(changes_df, "changes", table.spark)
    if not table.exists():
        overwrite_partitions(table, changes_df.drop(ACTION_COLUMN))
    elif affected_partitions := distinct_partitions(changes_df):
        stored_df = table.read_partitions(affected_partitions)
        join_condition = all_of(
            stored_df[key].eqNullSafe(changes_df[key]) for key in keys
        )
        merged_df = stored_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df.drop(ACTION_COLUMN)
        )
        overwrite_partitions(table, merged_df, affected_partitions)
    return changes_df


def overwrite_partitions(
    table: Table, rows: DataFrame, partitions: Sequence[int] | None = None
) -> None:
    """Overwrite the partitions present in ``rows``, rebalancing to produce evenly sized files."""
    table.replace_partitions(rows.hint("rebalance", PARTITION), [PARTITION], partitions)


def read_with_merge_actions(
    table: Table, actions_df: DataFrame, untouched: str
) -> DataFrame:
    """Read the table with each row's merge action, using the ``untouched`` label for rows without one."""
    stored_df = read_merged(table)
    join_keys = [name for name in actions_df.columns if name != ACTION_COLUMN]
    action = coalesce(ACTION_COLUMN, lit(untouched)).alias(ACTION_COLUMN)
    return stored_df.join(actions_df, join_keys, "left").select(
        *stored_df.columns, action
    )


def _union_with_stored_flag(incoming: DataFrame, stored_df: DataFrame) -> DataFrame:
    return union_all(
        [
            incoming.withColumn(_IS_STORED_COLUMN, lit(False)),
            stored_df.withColumn(_IS_STORED_COLUMN, lit(True)),
        ]
    )


def _unseen_by_bucket(
    buckets: Buckets, incoming: DataFrame, stored_df: DataFrame, size: int
) -> DataFrame:
    """Return the distinct incoming rows that are not in ``stored_df``, with their bucket.

    ``size`` is the incoming row count. Range partitioning by bucket and key co-locates duplicates and gives each
    task only a few buckets, so the write needs no additional shuffle.
    """
    bucketed_df = _union_with_stored_flag(incoming, stored_df).withColumn(
        PARTITION, buckets.placement()
    )
    repartitioned_df = bucketed_df.repartitionByRange(
        size // _ROWS_PER_TASK + 1, PARTITION, buckets.key
    )
    deduplicated_df = repartitioned_df.groupBy(*incoming.columns, PARTITION).agg(
        F.max(_IS_STORED_COLUMN).alias(_IS_STORED_COLUMN)
    )
    return deduplicated_df.filter(~col(_IS_STORED_COLUMN)).drop(_IS_STORED_COLUMN)


def _read_matching_rows(table: Table, rows: DataFrame, key: str) -> DataFrame:
    """Read the stored rows whose key appears in ``rows``, when the partition cannot be derived from the key.

    For a large table, a key-only scan finds the matching partitions, and only those are read in full.
    If keys increase over time, the key range filter lets that scan skip older files. No shuffle is needed
    if Spark estimates that ``rows`` is small enough to broadcast.
    """
    stored_df = table.read()
    keys_df = rows.select(key)
    if not fits_broadcast(stored_df):
        stored_df = stored_df.filter(
            col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        )
        stored_df = stored_df.filter(
            col(PARTITION).isin(
                distinct_partitions(stored_df.join(keys_df, key, "left_semi"))
            )
        )
    return stored_df.join(keys_df, key, "left_semi")
