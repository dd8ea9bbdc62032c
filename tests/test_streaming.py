"""Feeds that fail after storing a micro-batch, and so are handed the same one again, must double nothing."""

import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from staranise.crosscheck import crosscheck_sql
from staranise.operators import merge
from staranise.operators.buckets import PARTITION, ROWS_PER_BUCKET_SETTING, Buckets
from staranise.plans.model import open_tables
from staranise.sources.registry import SOURCES
from staranise.storage.scratch import get_shared_folder
from staranise.storage.table import Table
from staranise.streaming import dimensions, feeds, recipes, sales
from staranise.streaming.feeds import MICRO_BATCH, NAMESPACE, Inbox
from staranise.streaming.replay import replay
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    get_physical_plan,
    collect_sorted,
    settings,
)

OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


@pytest.fixture
def crash_once(monkeypatch):
    """Makes every feed fail once, after it has stored its second micro-batch and before Spark records that."""
    crashes = [ConnectionError("made-up crash")]

    def crashing_writer(warehouse, name, stream, store):
        def store_then_crash(rows, micro_batch):
            store(rows, micro_batch)
            if micro_batch == 1 and crashes:
                raise crashes.pop()

        return feeds.for_each_micro_batch(warehouse, name, stream, store_then_crash)

    for module in (dimensions, recipes, sales):
        monkeypatch.setattr(module, "for_each_micro_batch", crashing_writer)


def deliver_in_reverse_with_crash(rows, feed, inbox):
    def take_arrivals():
        feed(Inbox(str(inbox))).trigger(availableNow=True).start().awaitTermination()

    rows.filter("batch_number > 1").write.parquet(f"{inbox}/newer")
    take_arrivals()
    rows.filter("batch_number <= 1").write.parquet(f"{inbox}/older")
    for delayed in list_data_files(f"{inbox}/older"):
        os.utime(delayed, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        take_arrivals()
    take_arrivals()


@pytest.mark.usefixtures("crash_once")
@pytest.mark.parametrize(
    ("source", "feed", "table", "definition"),
    [
        (
            "providers",
            dimensions.provider_feed,
            dimensions.PROVIDER_DIMENSION,
            "stream_provider_upsert",
        ),
        (
            "flavours",
            dimensions.flavour_history_feed,
            dimensions.FLAVOUR_VERSIONS,
            "stream_flavour_scd2",
        ),
        (
            "sales_transactions",
            sales.distinct_sales_feed,
            sales.DISTINCT_SALES,
            "stream_sales_dedup",
        ),
        (
            "sales_transactions",
            sales.daily_totals_feed,
            sales.DAILY_TOTALS,
            "stream_daily_country_revenue",
        ),
    ],
)
def test_a_crash_and_late_rows_leave_the_batch_result_and_no_scratch_files(
    spark, awkward_dir, warehouse, tmp_path, source, feed, table, definition
):
    scratch_files = list_data_files(get_shared_folder(spark))
    deliver_in_reverse_with_crash(
        open_tables(spark, awkward_dir)(source),
        partial(feed, warehouse),
        tmp_path / "in",
    )
    assert list_data_files(get_shared_folder(spark)) == scratch_files
    stored = warehouse.table(NAMESPACE, table).read().drop(PARTITION, MICRO_BATCH)
    assert_matches_sql(stored, crosscheck_sql(definition), awkward_dir)


@pytest.mark.usefixtures("crash_once")
def test_the_sales_fact_gets_each_row_once_despite_a_crash(
    spark, awkward_dir, warehouse, tmp_path
):
    tables = open_tables(spark, awkward_dir)
    feed = partial(sales.sales_fact_feed, warehouse, customers=tables("dim_customers"))
    deliver_in_reverse_with_crash(tables("sales_transactions"), feed, tmp_path / "in")
    stored = warehouse.table(NAMESPACE, sales.SALES_FACT).read().drop(MICRO_BATCH)
    assert_matches_sql(stored, crosscheck_sql("stream_sales_fact_append"), awkward_dir)


@pytest.mark.usefixtures("crash_once")
def test_each_recipe_is_accepted_or_quarantined_once_despite_a_crash(
    spark, awkward_dir, warehouse, tmp_path
):
    tables = open_tables(spark, awkward_dir)
    feed = partial(
        recipes.recipe_feed, warehouse, ingredients=tables("dim_ingredients")
    )
    deliver_in_reverse_with_crash(tables("recipes"), feed, tmp_path / "in")

    expected = tables("int_recipes")
    accepted, quarantined = (
        warehouse.table(NAMESPACE, name).read().select(expected.columns).collect()
        for name in (recipes.ACCEPTED_TABLE, recipes.QUARANTINE_TABLE)
    )
    assert accepted and quarantined
    assert_same_rows(accepted + quarantined, expected.collect())
    assert_matches_sql(
        recipes.get_violation_counts(warehouse),
        crosscheck_sql("stream_recipe_quality"),
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("source", "feed", "changed", "rows_of_key"),
    [
        ("providers", dimensions.provider_feed, "name", 1),
        ("flavours", dimensions.flavour_history_feed, "description", 2),
        ("sales_transactions", sales.distinct_sales_feed, "postal_code", 2),
    ],
)
def test_a_delivery_of_one_key_touches_only_its_own_bucket(
    spark, warehouse, tmp_path, source, feed, changed, rows_of_key
):
    columns = SOURCES[source].columns
    key = next(iter(columns))

    def deliver(keys, batch):
        records = [
            {key: value, changed: f"text {batch}", "batch_number": batch}
            for value in keys
        ]
        rows = create_df(
            spark,
            SOURCES[source].schema,
            [map(record.get, columns) for record in records],
        )
        rows.write.parquet(f"{tmp_path}/in/{batch}")
        with settings(spark, {ROWS_PER_BUCKET_SETTING: "20"}):
            feed(warehouse, Inbox(f"{tmp_path}/in")).trigger(
                availableNow=True
            ).start().awaitTermination()
        return rows

    delivered = deliver(range(100), 1)
    seventh = delivered.filter(f"{key} = 7")
    bucketed = [table for table in warehouse.complete_tables() if table.info().buckets]
    own = {table: Buckets(table, key).touched_by(seventh) for table in bucketed}
    others = set()
    for table, (bucket,) in own.items():
        others |= list_data_files(table.path) - list_data_files(
            f"{table.path}/{PARTITION}={bucket}"
        )
    # The other buckets' files are corrupted on purpose, so that reading any of them fails.
    for path in others:
        path.write_bytes(b"unreadable")

    deliver([7], 2)

    assert len(others) >= 5 and others < list_data_files(warehouse.root)
    assert all(
        table.read_partitions(own[table]).filter(f"{key} = 7").count() == rows_of_key
        for table in own
    )


def test_a_replay_may_be_cut_and_ordered_in_any_way(spark, awkward_dir, warehouse):
    flavours = open_tables(spark, awkward_dir)("flavours")
    replay(
        flavours,
        partial(dimensions.flavour_history_feed, warehouse),
        runs=[[3], [0, 4], [2, 1]],
    )
    stored = (
        warehouse.table(NAMESPACE, dimensions.FLAVOUR_VERSIONS).read().drop(PARTITION)
    )
    assert_matches_sql(stored, crosscheck_sql("stream_flavour_scd2"), awkward_dir)


def test_sales_that_were_loaded_from_csv_can_be_replayed(spark, built):
    replayed = sales.stream_sales_fact_append(spark, built.root).drop("customer_known")
    assert_same_rows(
        replayed.collect(),
        open_tables(spark, built.root)("fct_sales_transactions").collect(),
    )


def test_a_delivery_is_shuffled_once_and_its_table_grows_without_a_shuffle(
    spark, warehouse, monkeypatch
):
    buckets = Buckets(warehouse.table(NAMESPACE, "things"), "id")
    shuffles = []

    def recording(write):
        def record(table, rows, *layout, **options):
            shuffles.append((write.__name__, get_physical_plan(rows).count("Exchange")))
            write(table, rows, *layout, **options)

        return record

    monkeypatch.setattr(merge, "_ROWS_PER_TASK", 20)
    with settings(spark, {ROWS_PER_BUCKET_SETTING: "10"}):
        merge.append_unseen(
            buckets, spark.range(15).selectExpr("id", "id / 2 AS amount")
        )
        for write in (Table.append, Table.replace):
            monkeypatch.setattr(Table, write.__name__, recording(write))
        for _ in range(2):
            merge.append_unseen(
                buckets,
                spark.range(100).selectExpr("id % 50 AS id", "id % 50 / 2 AS amount"),
            )

    assert shuffles == [("append", 1), ("replace", 0), ("append", 1)]
    assert collect_sorted(merge.read_merged(buckets.table)) == [
        (key, key / 2) for key in range(50)
    ]


def test_a_key_with_too_many_rows_for_one_task_keeps_each_of_its_versions_once(
    spark, warehouse, monkeypatch
):
    buckets = Buckets(warehouse.table(NAMESPACE, "things"), "id")
    monkeypatch.setattr(merge, "_ROWS_PER_TASK", 20)
    monkeypatch.setattr(merge, "_unseen_by_bucket", None)
    for versions in (2, 3):
        merge.append_unseen(
            buckets,
            spark.range(90).selectExpr(
                f"nullif(id % {versions}, 0) AS amount", "7 AS id"
            ),
        )
    assert collect_sorted(merge.read_merged(buckets.table)) == [
        (None, 7),
        (1, 7),
        (2, 7),
    ]
