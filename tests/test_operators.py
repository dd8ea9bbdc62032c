"""Tests of the generic operators against plain Python on skewed synthetic data (one key has at least 1/3 of rows)."""

import random
import statistics
from collections import defaultdict
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from staranise.operators.calendar import calendar, fill_periods
from staranise.operators.components import cluster_by_shared_value, connected_components
from staranise.operators.frames import repeat_rows
from staranise.operators.frequent import frequent_values
from staranise.operators.latest import get_latest_rows, get_top_n_rows
from staranise.operators.lookup import join_dimension
from staranise.operators.median import aggregate_with_median
from staranise.operators.running import with_running_totals
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted,
)


@pytest.fixture
def skewed_facts(spark):
    """Return facts where half the rows have key 1, a quarter have a null key and the rest have unique keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 4 = 1 THEN NULL ELSE id END"
    return spark.range(0, 8000, numPartitions=32).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture
def dimension(spark):
    return spark.range(4000).selectExpr("int(id) AS key", "-id AS attribute")


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed_facts, dimension, how):
    assert collect_sorted(
        join_dimension(skewed_facts, dimension, "key", how)
    ) == collect_sorted(skewed_facts.join(dimension, "key", how))


@pytest.mark.usefixtures("without_broadcasts", "many_tasks")
def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    skewed_facts, dimension
):
    assert largest_partition_share(skewed_facts.join(dimension, "key", "left")) > 0.5
    assert (
        largest_partition_share(join_dimension(skewed_facts, dimension, "key")) < 0.25
    )


def test_only_small_dimensions_are_broadcast(spark, skewed_facts, dimension):
    large_dimension_df = spark.range(10**12).selectExpr("id AS key", "-id AS attribute")
    assert "BroadcastExchange" in get_physical_plan(
        join_dimension(skewed_facts, dimension, "key")
    )
    assert "BroadcastExchange" not in get_physical_plan(
        join_dimension(skewed_facts, large_dimension_df, "key")
    )


def test_frequent_values_returns_only_values_above_threshold(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 400 = 1 THEN -2 WHEN id % 10 = 3 THEN NULL ELSE id END"
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(f"{key_expr} AS key")
    [(value, approx_rows, total_rows)] = frequent_values(df, "key", 0.01).collect()
    assert (value, total_rows) == (-1, 180_000)
    assert approx_rows == pytest.approx(4000, abs=180)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("size", "expected"), [(0, []), (1, [(0, 1, 1)])])
def test_frequent_values_handles_empty_partitions(spark, size, expected):
    assert (
        collect_sorted(
            frequent_values(spark.range(8).filter(col("id") < size), "id", 0.5)
        )
        == expected
    )


def test_get_latest_rows_keeps_whole_row_and_breaks_ties_deterministically(spark):
    rows = [
        (1, 1, "old"),
        (1, 2, None),
        (2, 1, "Z"),
        (2, 1, "a"),
        (2, None, "zz"),
        (None, 1, "x"),
        (None, 1, "x"),
    ]
    for ordering in (rows, rows[::-1]):
        latest_df = get_latest_rows(
            create_df(spark, "id int, batch int, name string", ordering),
            ["id"],
            ["batch"],
        )
        assert collect_sorted(latest_df) == [(None, 1, "x"), (1, 2, None), (2, 1, "a")]


def test_top_n_limit_is_applied_before_shuffle(skewed_facts):
    top_df = get_top_n_rows(skewed_facts, ["key"], [desc("id")], 2, "place")
    assert collect_sorted(top_df.filter("key = 1")) == [(1, 7996, 2), (1, 7998, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(skewed_facts, groups):
    ids_by_group = defaultdict(list)
    for row in sorted(skewed_facts.collect(), key=lambda row: -row.id):
        ids_by_group[tuple(row[name] for name in groups)].append(row.id)
    expected = [
        (row_id, running_total, sum(ids))
        for ids in ids_by_group.values()
        for row_id, running_total in zip(ids, accumulate(ids))
    ]

    totals_df = with_running_totals(
        skewed_facts, groups, [desc("id")], {"ids": col("id")}
    )
    assert_same_rows(
        totals_df.select("id", "running_ids", "total_ids").collect(), expected
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("max_in_memory_rows", [0, 50, 10_000])
def test_medians_are_exact_above_and_below_in_memory_limit(spark, max_in_memory_rows):
    rng = random.Random(1)
    group_sizes = {None: 300, "hot": 601, "pair": 2, "single": 1, "small": 40}
    values_by_key = {
        key: [float(rng.randrange(200)) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, value) for key, group in values_by_key.items() for value in [*group, None]
    ]

    medians_df = aggregate_with_median(
        create_df(spark, "key string, value double", rows),
        ["key"],
        "value",
        max_in_memory_rows=max_in_memory_rows,
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }


@pytest.mark.parametrize("max_local_links", [0, 1000])
def test_connected_components_match_python_reference(spark, max_local_links):
    rng = random.Random(2)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    edges += [(node, node + 1) for node in range(1000, 1300)]
    edges += [(2**62, node) for node in range(2000, 2300)]

    component_by_node: dict[int, set[int]] = {}
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = endpoints.union(
            *[component_by_node.get(node, ()) for node in endpoints]
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (5000, 5000)]), max_local_links
    )
    assert collect_sorted(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_clustering_by_shared_value_is_transitive(spark):
    pairs_df = create_df(
        spark,
        "id int, value string",
        [(3, "a"), (2, "a"), (2, "b"), (1, "b"), (8, "c"), (9, None)],
    )
    assert collect_sorted(cluster_by_shared_value(pairs_df, "id", "value")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = create_df(
        spark,
        "name string, times bigint",
        [("none", 0), ("block", 100), ("many", 20_001)],
    )
    repeated_df = repeat_rows(df, "times", "number", block_size=100)
    summary_df = repeated_df.groupBy("name").agg(
        F.min("number"), F.max("number"), count_distinct("number"), count("*")
    )
    assert collect_sorted(summary_df) == [
        ("block", 1, 100, 100, 100),
        ("many", 1, 20_001, 20_001, 20_001),
    ]
    assert largest_partition_share(repeated_df) < 0.25


def test_calendar_includes_leap_day_and_starts_weeks_on_sunday(spark):
    days = collect_sorted(calendar(spark, date(2024, 2, 28), date(2024, 3, 3)))
    assert len(days) == 5
    assert days[1] == (
        date(2024, 2, 29),
        2024,
        1,
        2,
        29,
        4,
        "February",
        "Thursday",
        "2024-Q1",
    )
    assert days[4] == (date(2024, 3, 3), 2024, 1, 3, 3, 0, "March", "Sunday", "2024-Q1")


def test_missing_periods_are_filled_with_zeros(spark):
    series_df = create_df(
        spark,
        "key string, period int, amount int",
        [(None, 1, 5), (None, 3, 7), ("b", 2, 1)],
    )
    assert collect_sorted(fill_periods(series_df, ["key"], "period")) == [
        (None, 1, 5),
        (None, 2, 0),
        (None, 3, 7),
        ("b", 2, 1),
    ]
    filled_df = fill_periods(series_df, ["key"], "period", span=(1, 3)).filter(
        "key = 'b'"
    )
    assert collect_sorted(filled_df) == [("b", 1, 0), ("b", 2, 1), ("b", 3, 0)]
