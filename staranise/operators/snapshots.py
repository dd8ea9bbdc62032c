"""Operators for sources that are exported as snapshots in numbered batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lag,
    struct,
    when,
)

from staranise.functions.logic import any_of, first_matching_label, matching_labels
from staranise.operators.frames import constant_rows
from staranise.operators.latest import get_latest_rows
from staranise.operators.lookup import join_dimension

BATCH = "batch_number"
EXPORT_DATE = "generation_date"

# A higher batch number takes precedence regardless of date; the later export date breaks ties within a batch.
EXPORT_ORDER = (BATCH, EXPORT_DATE)


def get_latest_snapshot_rows(snapshots_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently exported row for each key, even if the key is missing from later batches."""
    return get_latest_rows(snapshots_df, [key], EXPORT_ORDER)


def get_max_batch_number(rows: DataFrame) -> int | None:
    """Return the highest batch number, or None if there are no rows."""
    return rows.agg(F.max(BATCH)).first()[0]


def split_newest_batch(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into two DataFrames: all earlier batches, and the latest batch."""
    latest_batch = get_max_batch_number(rows)
    return rows.filter(col(BATCH) < latest_batch), rows.filter(
        col(BATCH) == latest_batch
    )


def get_changed_rows(
    rows: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that changed since the previous batch containing their key. Null keys are ignored.

    Each batch is deduplicated first, so a window partition never has more rows than there are batches.

    Returns:
        The newer row, plus ``changed_columns`` (the ``compare_columns`` that differ) and a ``previous`` struct
        with the earlier row's batch number, ``compare_columns`` and ``carried`` columns.
    """
    deduplicated_df = get_latest_rows(
        rows.dropna(subset=[key]), [key, BATCH], [EXPORT_DATE]
    )
    previous = lag(struct(BATCH, *compare_columns, *carried)).over(
        Window.partitionBy(key).orderBy(BATCH)
    )
    change_conditions = {
        name: expr(f"{name} IS DISTINCT FROM previous.{name}")
        for name in compare_columns
    }
    return (
        deduplicated_df.withColumn("previous", previous)
        .filter(isnotnull("previous") & any_of(change_conditions.values()))
        .withColumn("changed_columns", matching_labels(change_conditions))
    )


def diff_snapshots(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compare each full snapshot with the previous one.

    Each row serves as the ``new`` side for its own batch and the ``old`` side for the next, so a single
    aggregation both deduplicates each batch and pairs the two sides.

    Returns:
        The key, the later ``batch_number``, the ``old`` and ``new`` structs (null if that side has no row)
        and ``change_type``: ``added``, ``removed`` or ``changed``. Unchanged keys are excluded.
    """
    # Safe to collect: there is only one batch number per export, regardless of row count.
    batches = sorted(
        row[BATCH] for row in snapshots_df.select(BATCH).distinct().collect()
    )
    batch_mapping = [
        {BATCH: batch, "_later_batch": later_batch}
        for earlier_batch, later_batch in zip(batches, batches[1:])
        for batch in (earlier_batch, later_batch)
    ]
    batch_mapping_df = constant_rows(
        snapshots_df.sparkSession, batch_mapping, f"{BATCH} int, _later_batch int"
    )

    row_struct = struct(EXPORT_DATE, *attributes)
    is_new = col(BATCH) == col("_later_batch")
    paired_df = (
        join_dimension(snapshots_df, batch_mapping_df, BATCH, "inner")
        .groupBy(key, "_later_batch")
        .agg(
            F.max(when(~is_new, row_struct)).alias("old"),
            F.max(when(is_new, row_struct)).alias("new"),
        )
        .withColumnRenamed("_later_batch", BATCH)
    )
    change_type = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "changed": any_of(
                ~equal_null(f"old.{name}", f"new.{name}") for name in attributes
            ),
        }
    )
    return paired_df.withColumn("change_type", change_type).filter(
        isnotnull("change_type")
    )
