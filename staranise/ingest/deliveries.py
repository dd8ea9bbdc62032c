"""Tables that accumulate rows across deliveries using file-level upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from staranise.operators.lookup import join_dimension, build_membership_dimension
from staranise.storage.scratch import materialize
from staranise.storage.table import Table

DELIVERY = "delivery"


def store_by_file(table: Table, rows: DataFrame, lines: DataFrame) -> None:
    """Upsert a delivery's rows into the table by ``file_name``.

    A redelivered file replaces all rows previously stored under its name, so reloading a delivery is idempotent
    and a corrected file clears its earlier rejections.

    Args:
        table: Target table, created if it does not exist.
        rows: Rows to store for the delivered files. Must include ``file_name``.
        lines: All lines of the delivery, needed to identify files that have no entries in ``rows``.
    """
    delivery_stats = []
    if table.exists():
        delivered_files_df = materialize(
            build_membership_dimension(lines, "file_name", "again"), "delivered_files"
        )
        stored_files_df = (
            table.read()
            .select(DELIVERY, "file_name")
            .distinct()
            .join(delivered_files_df, "file_name", "left")
        )
        delivery_stats = (
            stored_files_df.groupBy(DELIVERY).agg(count("again"), count("*")).collect()
        )
        if partly_superseded_ids := [
            delivery_id
            for delivery_id, redelivered, total in delivery_stats
            if 0 < redelivered < total
        ]:
            retained_df = join_dimension(
                table.read_partitions(partly_superseded_ids),
                delivered_files_df,
                "file_name",
                "left_anti",
            )
            table.replace_partitions(retained_df, [DELIVERY], partly_superseded_ids)

    # Reuse the id of a fully superseded delivery so that reloading it leaves the stored rows unchanged.
    superseded_ids = sorted(
        delivery_id
        for delivery_id, redelivered, total in delivery_stats
        if redelivered == total
    )
    target_id = (
        superseded_ids.pop()
        if superseded_ids
        else max((delivery_id for delivery_id, _, _ in delivery_stats), default=0) + 1
    )
    for delivery_id in superseded_ids:
        table.put_partition(delivery_id, rows.limit(0), [DELIVERY])
    table.put_partition(target_id, rows, [DELIVERY])


def read_delivered(table: Table) -> DataFrame:
    """Read the rows of all deliveries, without the delivery partition column."""
    return table.read().drop(DELIVERY)
