"""Tests for how rows are distributed across tasks in partitioned writes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from staranise.operators.partitions import limit_partitions_per_task
from staranise.storage.parquet import OPEN_FILES_SETTING, get_open_files_limit
from staranise.storage.scratch import materialize
from tests.support import get_physical_plan, collect_sorted, settings

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def make_interleaved_file(spark, num_values):
    """Return a single-file DataFrame with interleaved ``part`` values (including null) and two copies of each row."""
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "id % 1000 AS n", f"nullif(id % 1000 % {num_values}, 7) AS part"
    )
    return materialize(df, "mixed")


def get_max_values_per_task(df):
    task_values_df = df.select(spark_partition_id().alias("task"), "part").distinct()
    return task_values_df.groupBy("task").count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("values", "scans"), [(31, 1), (32, 2), (62, 2), (63, 3), (124, 4)]
)
def test_interleaved_partitions_are_scanned_in_ranges_without_sort_or_shuffle(
    spark, values, scans
):
    df = make_interleaved_file(spark, values)
    result_df = limit_partitions_per_task(df, "part")
    plan = get_physical_plan(result_df)
    assert (
        plan.count("FileScan") == scans
        and "Exchange" not in plan
        and "Sort" not in plan
    )
    assert get_max_values_per_task(result_df) < get_open_files_limit(spark)
    assert collect_sorted(result_df) == collect_sorted(df)


@pytest.mark.usefixtures("many_tasks")
def test_too_many_interleaved_partitions_fall_back_to_rebalance(spark):
    df = make_interleaved_file(spark, 125)
    result_df = limit_partitions_per_task(df, "part")
    assert get_physical_plan(result_df).count(
        "FileScan"
    ) == 1 and "REBALANCE" in get_physical_plan(result_df)
    assert get_max_values_per_task(result_df) < get_open_files_limit(spark)
    assert collect_sorted(result_df) == collect_sorted(df)


def test_input_sorted_by_partition_column_is_returned_unchanged(spark):
    df = materialize(
        spark.range(0, 1000, 1, 4).selectExpr("id", "id DIV 10 AS part"), "ordered"
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        assert limit_partitions_per_task(df, "part") is df


def test_input_is_returned_unchanged_when_session_uses_sort_based_writes(spark):
    df = make_interleaved_file(spark, 40)
    with settings(spark, {OPEN_FILES_SETTING: "0"}):
        assert limit_partitions_per_task(df, "part") is df
