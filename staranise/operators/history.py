"""Build Type 2 slowly changing dimensions (SCD2) from snapshots.

Snapshots are deduplicated to one row per key and batch before any window is applied, so the size of a window
partition is bounded by the number of batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    equal_null,
    expr,
    first,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from staranise.functions.keys import surrogate_key
from staranise.functions.logic import any_of, first_matching_label, is_true
from staranise.operators.frames import union_all
from staranise.operators.latest import get_latest_rows
from staranise.operators.lookup import join_dimension
from staranise.operators.snapshots import BATCH, EXPORT_DATE

SOURCE_BATCH = "source_batch_number"


@dataclass(frozen=True)
class HistorySpec:
    """Column specification for an SCD2 dimension.

    Attributes:
        key: The natural key.
        version_key: The name of the surrogate key, a hash of natural key, start date and source batch.
        tracked: Attributes that start a new version when they change.
        fixed: Attributes that keep the value from the key's first snapshot in all versions.
    """

    key: str
    version_key: str
    tracked: tuple[str, ...]
    fixed: tuple[str, ...] = ()

    @property
    def state(self) -> tuple[str, ...]:
        """The snapshot columns in precedence order. Deduplication keeps the greatest row per key and batch."""
        return (EXPORT_DATE, *self.tracked, *self.fixed)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the history table."""
        validity_cols = ("valid_from", "valid_to", "is_current", SOURCE_BATCH)
        return (self.version_key, self.key, *self.fixed, *self.tracked, *validity_cols)


def deduplicate_snapshots(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate snapshots to one row per key and batch."""
    return get_latest_rows(
        snapshots.select(spec.key, BATCH, *spec.state), [spec.key, BATCH], spec.state
    )


def compare_batches(
    snapshots: DataFrame, spec: HistorySpec, earlier_batch: int, later_batch: int
) -> DataFrame:
    """Compare two batches by key in a single aggregation.

    Returns:
        One row per key in either batch, with ``before`` and ``after`` structs (null if the key is missing from
        that batch) and a ``changed`` flag. An attribute that is null on either side does not count as changed.
    """
    state = struct(*spec.state)
    comparison = (
        snapshots.filter(col(BATCH).isin(earlier_batch, later_batch))
        .groupBy(spec.key)
        .agg(
            F.max(when(col(BATCH) == earlier_batch, state)).alias("before"),
            F.max(when(col(BATCH) == later_batch, state)).alias("after"),
        )
    )
    has_changed = any_of(
        col(f"before.{name}") != col(f"after.{name}") for name in spec.tracked
    )
    return comparison.withColumn("changed", is_true(has_changed))


def two_batch_history(
    snapshots: DataFrame, spec: HistorySpec, earlier_batch: int, later_batch: int
) -> DataFrame:
    """Build SCD2 history for keys present in both batches: two versions if the key changed, otherwise one."""

    def build_version(side: str, batch: int, is_current: Column) -> Column:
        return struct(
            *[f"{side}.{name}" for name in spec.tracked],
            col(f"{side}.{EXPORT_DATE}").alias("valid_from"),
            when(~is_current, col(f"after.{EXPORT_DATE}")).alias("valid_to"),
            is_current.alias("is_current"),
            lit(batch).alias(SOURCE_BATCH),
        )

    first_version = build_version("before", earlier_batch, is_current=~col("changed"))
    second_version = build_version("after", later_batch, is_current=lit(True))
    versions = when(col("changed"), array(first_version, second_version)).otherwise(
        array(first_version)
    )
    matched = compare_batches(snapshots, spec, earlier_batch, later_batch).dropna(
        subset=["before", "after"]
    )
    fixed_cols = [f"before.{name}" for name in spec.fixed]
    return _with_version_key(
        matched.select(spec.key, *fixed_cols, inline(versions)), spec
    ).select(*spec.columns)


def full_history(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build SCD2 history from any number of batches.

    A version starts at a key's first row and whenever a tracked attribute differs from the previous row.
    The comparison is null-safe, since the sequence A, null, B would otherwise hide a change. A key that is
    missing from a batch keeps its current version.
    """
    return _build_versions(deduplicate_snapshots(snapshots, spec), spec).select(
        *spec.columns
    )


def recompute_changed_history(
    history: DataFrame, snapshots: DataFrame, spec: HistorySpec, start_batch: int | None
) -> DataFrame:
    """Recompute history from ``start_batch`` and return all versions of the keys whose history changed.

    Versions from earlier batches are used in place of their source snapshots. Later versions are rebuilt, so
    a late-arriving row may split, shift or remove a version, and reprocessing the same snapshots is idempotent.

    Args:
        history: The stored versions for the keys in ``snapshots``.
        snapshots: All rows from ``start_batch`` onwards.
        spec: The dimension's column specification.
        start_batch: The first batch to apply.

    Returns:
        The history columns and ``merge_action``: ``inserted``, ``closed``, ``corrected``, or null if unchanged.
    """
    prior_versions = history.filter(col(SOURCE_BATCH) < start_batch)
    prior_snapshots = prior_versions.withColumnsRenamed(
        {SOURCE_BATCH: BATCH, "valid_from": EXPORT_DATE}
    )
    all_snapshots = union_all(
        [
            prior_snapshots.select(spec.key, BATCH, *spec.state),
            deduplicate_snapshots(snapshots, spec),
        ]
    )

    def wrap_in_struct(versions: DataFrame, name: str) -> DataFrame:
        return versions.select(
            spec.key, SOURCE_BATCH, struct(*spec.columns).alias(name)
        )

    combined = union_all(
        [
            wrap_in_struct(_build_versions(all_snapshots, spec), "new"),
            wrap_in_struct(history, "old"),
        ]
    ).repartition(spec.key)
    comparison = combined.groupBy(spec.key, SOURCE_BATCH).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    has_changed = ~equal_null("new", "old")
    merge_action = first_matching_label(
        {
            "inserted": isnull("old"),
            "closed": expr("old.is_current AND NOT new.is_current"),
            "corrected": has_changed,
        }
    )
    flagged = comparison.withColumn(
        "_changed", F.max(has_changed).over(Window.partitionBy(spec.key))
    )
    return flagged.filter("_changed AND new IS NOT NULL").select(
        "new.*", merge_action.alias("merge_action")
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    date_col: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the dimension version valid as of ``date_col``, or to nulls if there is none.

    Missing or out-of-order export dates can make versions overlap, in which case the highest batch takes
    precedence. Ending each version at the earliest start of any later version gives the same result with
    disjoint intervals, so the join never fans out and needs no deduplication.

    Hot keys are salted using the ``spread_by`` columns. Omit them if the facts have one row per key and date.
    """
    newest_first_window = Window.partitionBy(spec.key).orderBy(desc(SOURCE_BATCH))
    later_versions_window = newest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    periods = history.withColumn(
        "_superseded", F.min("valid_from").over(later_versions_window)
    )
    in_period = (col("valid_from") <= col(date_col)) & ~is_true(
        col("_superseded") <= col(date_col)
    )
    if spread_by:
        return join_dimension(
            facts, periods, spec.key, condition=in_period, spread_by=spread_by
        ).drop("_superseded")
    periods = periods.withColumnRenamed(spec.key, "_key")
    return facts.join(periods, (col(spec.key) == col("_key")) & in_period, "left").drop(
        "_key", "_superseded"
    )


def _build_versions(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    window = Window.partitionBy(spec.key).orderBy(BATCH)
    tracked = struct(*spec.tracked)
    flagged = snapshots.withColumn(
        "_starts", ~equal_null(tracked, lag(tracked).over(window))
    )
    versions = flagged.filter("_starts").withColumns(
        {
            **{name: first(name).over(window) for name in spec.fixed},
            "valid_to": lead(EXPORT_DATE).over(window),
            "is_current": isnull(lead(BATCH).over(window)),
        }
    )
    renamed = versions.withColumnsRenamed(
        {EXPORT_DATE: "valid_from", BATCH: SOURCE_BATCH}
    )
    return _with_version_key(renamed, spec)


def _with_version_key(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    return versions.withColumn(
        spec.version_key, surrogate_key(spec.key, "valid_from", SOURCE_BATCH)
    )
