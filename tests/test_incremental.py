"""Tests that incremental jobs are idempotent and do not rewrite unaffected files."""

from datetime import date
from itertools import permutations

import pytest

from staranise.incremental.customers import (
    customer_history,
    inferred_customer_members,
    landed_customers_upsert,
)
from staranise.incremental.flavours import flavour_scd2_all_batches, flavour_scd2_merge
from staranise.incremental.progress import IncompleteSourceError, BatchProgress
from staranise.incremental.sales import sales_fact_merge, sales_quarter_refresh
from staranise.operators.buckets import PARTITION, ROWS_PER_BUCKET_SETTING
from staranise.operators.merge import ACTION_COLUMN, read_merged, upsert_latest
from staranise.plans.marts import SALES_PARTITION
from staranise.plans.model import get_model_table, open_tables
from staranise.plans.table_jobs import fct_sales_transactions
from staranise.sources.registry import CUSTOMERS
from tests.support import (
    assert_same_rows,
    list_data_files,
    query_duckdb,
    create_df,
    collect_sorted,
    settings,
    write_delivery,
    write_exports,
)

JAN, APR, JUL = (date(2024, month, 15) for month in (1, 4, 7))
VERSION_SCHEMA = "id int, batch int, name string"


def make_sale(transaction_id, transaction_date, amount, batch, customer_id=1):
    return (
        transaction_id,
        customer_id,
        1,
        1,
        transaction_date,
        "Avalon",
        "Norvik",
        "1",
        amount,
        JUL,
        batch,
    )


def collect_stored_rows(warehouse):
    return {
        table.name: collect_sorted(table.read())
        for table in warehouse.complete_tables()
    }


@pytest.mark.parametrize(
    "job",
    [
        sales_fact_merge,
        sales_quarter_refresh,
        flavour_scd2_merge,
        landed_customers_upsert,
        inferred_customer_members,
    ],
)
def test_incremental_job_is_idempotent(spark, awkward_dir, warehouse, job):
    job(spark, awkward_dir, into=warehouse)
    rows_before = collect_stored_rows(warehouse)
    job(spark, awkward_dir, into=warehouse)
    assert collect_stored_rows(warehouse) == rows_before != {}


def test_upsert_is_independent_of_delivery_order(spark, warehouse):
    deliveries = [
        [(1, 1, "old"), (2, 2, "b")],
        [(1, 2, None), (2, 2, "a"), (3, 1, "c"), (3, 1, "c")],
    ]
    for index, ordering in enumerate(permutations(deliveries)):
        table = warehouse.table("merged", f"order_{index}")
        for rows in ordering:
            upsert_latest(
                table, create_df(spark, VERSION_SCHEMA, rows), "id", ["batch"]
            )
        assert collect_sorted(read_merged(table)) == [
            (1, 2, None),
            (2, 2, "b"),
            (3, 1, "c"),
        ]


def test_upsert_rebuckets_growing_table_and_rewrites_only_changed_bucket(
    spark, warehouse
):
    table = warehouse.table("merged", "growing")
    with settings(spark, {ROWS_PER_BUCKET_SETTING: "10"}):
        upsert_latest(
            table,
            create_df(spark, VERSION_SCHEMA, [(key, 1, "old") for key in range(15)]),
            "id",
            ["batch"],
        )
        assert len(list_data_files(table.path)) == 2
        upsert_latest(
            table,
            create_df(spark, VERSION_SCHEMA, [(key, 2, "new") for key in range(1, 50)]),
            "id",
            ["batch"],
        )
        files_before = list_data_files(table.path)
        upsert_latest(
            table, create_df(spark, VERSION_SCHEMA, [(0, 2, "new")]), "id", ["batch"]
        )

    assert (len(files_before), len(files_before - list_data_files(table.path))) == (
        6,
        1,
    )
    assert collect_sorted(read_merged(table)) == [(key, 2, "new") for key in range(50)]


def test_merge_backfills_missed_batches_and_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    initial_rows = [
        make_sale(1, JAN, 10.0, 1),
        make_sale(2, APR, 20.0, 2),
        make_sale(None, APR, 1.0, 2),
    ]
    new_rows = [
        make_sale(2, JUL, 25.0, 3),
        make_sale(None, JUL, 2.0, 3),
        make_sale(3, JUL, 30.0, 4),
    ]
    table = warehouse.table("incremental", "sales_transactions")
    sales_fact_merge(
        spark,
        write_exports(tmp_path / "first", sales_transactions=initial_rows),
        into=warehouse,
    )
    unaffected_files = list_data_files(f"{table.path}/{PARTITION}=1")

    merged_df = sales_fact_merge(
        spark,
        write_exports(tmp_path / "all", sales_transactions=initial_rows + new_rows),
        into=warehouse,
    )

    assert collect_sorted(
        merged_df.select(
            "transaction_id", "transaction_date", "amount_dollars", ACTION_COLUMN
        )
    ) == [
        (1, JAN, 10.0, "kept"),
        (2, JUL, 25.0, "updated"),
        (3, JUL, 30.0, "inserted"),
    ]
    assert list_data_files(f"{table.path}/{PARTITION}=1") == unaffected_files != set()
    quarantined_df = warehouse.table("quarantine", "sales_without_id").read()
    assert collect_sorted(quarantined_df.select("amount_dollars")) == [(1.0,), (2.0,)]


def test_refresh_skips_unaffected_quarters_and_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    initial_rows = [
        make_sale(1, JAN, 10.0, 1),
        make_sale(2, APR, 20.0, 2),
        make_sale(3, None, 5.0, 2),
    ]
    export_dir = write_exports(
        tmp_path / "all",
        sales_transactions=[
            *initial_rows,
            make_sale(4, JAN, 1.5, 3),
            make_sale(5, None, 1.0, 3),
        ],
    )
    fact_table = get_model_table(warehouse, "fct_sales_transactions")
    sales_quarter_refresh(
        spark,
        write_exports(tmp_path / "first", sales_transactions=initial_rows),
        into=warehouse,
    )
    unaffected_files = list_data_files(f"{fact_table.path}/{SALES_PARTITION}=2024-Q2")

    report_df = sales_quarter_refresh(spark, export_dir, into=warehouse)

    assert collect_sorted(report_df) == [
        (None, 1, 2, 6.0, True),
        ("2024-Q1", 1, 2, 11.5, True),
        ("2024-Q2", 1, 1, 20.0, False),
    ]
    assert (
        list_data_files(f"{fact_table.path}/{SALES_PARTITION}=2024-Q2")
        == unaffected_files
        != set()
    )
    assert collect_sorted(fact_table.read()) == collect_sorted(
        open_tables(spark, export_dir)("fct_sales_transactions")
    )


def test_refresh_rejects_export_missing_earlier_batches(spark, warehouse, tmp_path):
    initial_rows = [make_sale(1, JAN, 10.0, 1), make_sale(2, JAN, 20.0, 2)]
    sales_quarter_refresh(
        spark,
        write_exports(tmp_path / "first", sales_transactions=initial_rows),
        into=warehouse,
    )
    partial_export_dir = write_exports(
        tmp_path / "new", sales_transactions=[make_sale(3, JAN, 30.0, 3)]
    )
    with pytest.raises(ValueError, match="would lose stored rows"):
        sales_quarter_refresh(spark, partial_export_dir, into=warehouse)
    assert get_model_table(warehouse, "fct_sales_transactions").read().count() == 2


def test_scd2_merge_requires_only_new_snapshots(spark, warehouse, tmp_path):
    initial_rows = [(1, "Quince", "tart", JAN, 1), (2, "Medlar", "mellow", JAN, 1)]
    new_rows = [
        (1, "Renamed", None, APR, 2),
        (1, "Renamed", "tart", JUL, 3),
        (3, "Sloe", "dry", JUL, 3),
    ]
    flavour_scd2_merge(
        spark, write_exports(tmp_path / "old", flavours=initial_rows), into=warehouse
    )
    merged_df = flavour_scd2_merge(
        spark, write_exports(tmp_path / "new", flavours=new_rows), into=warehouse
    )
    rebuilt_df = flavour_scd2_all_batches(
        spark, write_exports(tmp_path / "all", flavours=initial_rows + new_rows)
    )
    assert collect_sorted(merged_df.drop(ACTION_COLUMN)) == collect_sorted(rebuilt_df)


def test_batches_are_pending_until_recorded_and_again_when_row_count_grows(
    spark, warehouse
):
    table = warehouse.table("merged", "batches")
    table.replace(spark.range(0))

    def make_progress(*batches):
        return BatchProgress(
            table, create_df(spark, "batch_number int", [(batch,) for batch in batches])
        )

    assert make_progress(1, 2, 4).pending == [1, 2, 4]
    make_progress(1, 2, 4).record([1, 2, 4])
    assert make_progress(1, 2, 4).pending == [4]
    assert make_progress(1, 2, 2, 3, 4, 5).pending == [2, 3, 5]
    make_progress(2, 2).record([2])
    with pytest.raises(IncompleteSourceError, match=r"batches \[2\]"):
        make_progress(1, 2, 4)


@pytest.mark.parametrize(
    ("job", "source", "table", "rebuild"),
    [
        (
            sales_fact_merge,
            "sales_transactions",
            ("incremental", "sales_transactions"),
            "sales_fact_merge",
        ),
        (
            sales_quarter_refresh,
            "sales_transactions",
            ("marts", "fct_sales_transactions"),
            "fct_sales_transactions",
        ),
        (
            flavour_scd2_merge,
            "flavours",
            ("incremental", "flavour_history"),
            "flavour_scd2_all_batches",
        ),
        (
            customer_history,
            "customers",
            ("incremental", "customer_history"),
            "customer_history",
        ),
    ],
)
def test_incremental_load_with_late_arriving_data_matches_full_rebuild(
    spark, warehouse, tmp_path, job, source, table, rebuild
):
    make_row = {
        "sales_transactions": lambda key, day, value, batch: make_sale(
            key, day, float(value), batch
        ),
        "flavours": lambda key, day, value, batch: (
            key,
            f"name {batch}",
            str(value),
            day,
            batch,
        ),
        "customers": lambda key, day, value, batch: (
            key,
            "Elm",
            str(value),
            "Avalon",
            day,
            batch,
        ),
    }[source]
    rows_by_step = {
        "first": [
            (1, JAN, 1, 1),
            (1, APR, 2, 2),
            (1, APR, 3, 4),
            (2, JAN, 1, 2),
            (2, APR, 5, 4),
        ],
        "highest_grown": [(1, JUL, 2, 4)],
        "late": [(2, date(2023, 5, 5), 5, 3), (3, None, 1, 3)],
        "earlier_grown_and_new": [(2, JAN, 9, 1), (4, JUL, 1, 1), (5, JUL, 1, 5)],
    }
    rows = []
    for step, new_rows in rows_by_step.items():
        rows += [make_row(*row) for row in new_rows]
        export_dir = write_exports(tmp_path / step, **{source: rows})
        job(spark, export_dir, into=warehouse)
        stored_df = read_merged(warehouse.table(*table))
        assert_same_rows(
            stored_df.collect(),
            query_duckdb(
                export_dir, f"SELECT {', '.join(stored_df.columns)} FROM {rebuild}"
            ),
        )


def test_scd2_merge_rejects_late_snapshot_without_subsequent_batches(
    spark, warehouse, tmp_path
):
    initial_rows = [(1, "Quince", "tart", JAN, 1), (1, "Quince", "tart", JUL, 3)]
    flavour_scd2_merge(
        spark, write_exports(tmp_path / "known", flavours=initial_rows), into=warehouse
    )
    late_export_dir = write_exports(
        tmp_path / "late", flavours=[(1, "Quince", "dry", APR, 2)]
    )
    with pytest.raises(IncompleteSourceError):
        flavour_scd2_merge(spark, late_export_dir, into=warehouse)


def test_refresh_after_full_build_skips_unaffected_quarters_and_rejects_partial_export(
    spark, warehouse, tmp_path
):
    initial_rows = [make_sale(1, JAN, 10.0, 1), make_sale(2, APR, 20.0, 2)]
    new_rows = [make_sale(3, JAN, 1.0, 3), make_sale(4, JAN, 2.0, 3)]
    fct_sales_transactions(
        spark,
        write_exports(tmp_path / "first", sales_transactions=initial_rows),
        into=warehouse,
    )
    fact_table = get_model_table(warehouse, "fct_sales_transactions")
    files_before = list_data_files(fact_table.path)
    unaffected_files = list_data_files(f"{fact_table.path}/{SALES_PARTITION}=2024-Q2")

    for partial_rows in (new_rows, [*new_rows, make_sale(5, APR, 3.0, 3)], []):
        export_dir = write_exports(
            tmp_path / "partial", sales_transactions=partial_rows
        )
        with pytest.raises(IncompleteSourceError):
            sales_quarter_refresh(spark, export_dir, into=warehouse)
    assert list_data_files(fact_table.path) == files_before

    sales_quarter_refresh(
        spark,
        write_exports(tmp_path / "all", sales_transactions=initial_rows + new_rows),
        into=warehouse,
    )
    assert fact_table.read().count() == 4
    assert (
        list_data_files(f"{fact_table.path}/{SALES_PARTITION}=2024-Q2")
        == unaffected_files
        != set()
    )


def test_late_arriving_customer_replaces_inferred_member(spark, warehouse, tmp_path):
    export_dir = write_exports(
        tmp_path / "exports",
        sales_transactions=[make_sale(1, JAN, 10.0, 1, customer_id=9)],
    )
    members_df = inferred_customer_members(spark, export_dir, into=warehouse)
    assert collect_sorted(members_df) == [(9, "Unknown", "Unknown", "Unknown", True, 1)]

    lines = [",".join(CUSTOMERS.columns), "9, Elm,,Avalon,15/4/2024,5"]
    delivery_dir = write_delivery(tmp_path / "delivery", {"customers/new.csv": lines})
    upserted_df = landed_customers_upsert(
        spark, export_dir, into=warehouse, delivery_dir=delivery_dir
    )
    assert collect_sorted(upserted_df) == [
        (9, "Elm", None, "Avalon", APR, 5, "updated")
    ]
