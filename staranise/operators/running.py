"""Ranks and running totals within groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, zeroifnull

from staranise.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned into evenly
    sized slices along the sort order. Each slice is summed independently, then offset by the preceding slices.

    Args:
        df: Input DataFrame. All of its columns are preserved.
        group_by: Grouping columns, or empty to treat all rows as one group. Null is a valid group value.
        order_by: Sort order, which must have no ties within a group.
        measures: Non-null integer expressions. The running total of ``lit(1)`` is the rank.
    """
    repartitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", struct(*group_by, spark_partition_id().alias("_number"))
    )
    # Range boundaries are sampled, so materialize to ensure both sides of the join see the same slices.
    sliced_df = materialize(repartitioned_df, "slices")

    group_window = Window.partitionBy(*[f"_slice.{name}" for name in group_by])
    preceding_slices_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = sliced_df.groupBy("_slice").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    offsets_df = slice_totals_df.select(
        "_slice",
        *[
            zeroifnull(F.sum(name).over(preceding_slices_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    return (
        sliced_df.join(offsets_df, "_slice").withColumns(running_totals).drop("_slice")
    )
