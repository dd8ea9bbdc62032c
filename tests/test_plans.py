"""Tests for the structure of physical plans, which determines job cost on large tables."""

import re

import pytest

from staranise.incremental.progress import BatchProgress
from staranise.jobs import JOBS
from staranise.plans.model import DERIVATIONS, open_tables
from staranise.storage.table import Table
from tests.support import get_physical_plan, settings

# Tables that group rows by key. The inventory fact is included because it groups its providers.
GROUPED_TABLES = (
    "customers",
    "providers",
    "flavours_scd2",
    "flavours",
    "provider_inventory",
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def parse_read_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]


@pytest.mark.parametrize("name", DERIVATIONS)
def test_grouped_tables_shuffle_once_and_others_do_not_shuffle(spark, sample_dir, name):
    is_grouped = (
        not name.startswith("stg_") and name.partition("_")[2] in GROUPED_TABLES
    )
    assert (
        get_physical_plan(open_tables(spark, sample_dir)(name)).count(
            "Exchange hashpartitioning"
        )
        == is_grouped
    )


def test_report_on_view_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(JOBS["top_customers_by_sales"](spark, sample_dir))
    assert ["customer_id", "amount_dollar"] in parse_read_columns(plan)
    assert "TakeOrderedAndProject" in plan


def test_flavour_lookup_pushes_filters_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(
        JOBS["flavour_description_history"](spark, sample_dir, flavour_id=7)
    )
    assert "EqualTo(flavour_id,7)" in plan
    assert "In(batch_number, [1,2])" in plan


def test_range_checks_on_same_table_share_one_scan(spark, sample_dir):
    plan = get_physical_plan(JOBS["dq_recipe_rules"](spark, sample_dir))
    assert parse_read_columns(plan) == [
        ["raw_material_ratio", "flavour_ratio", "ingredient_ratio", "yield"]
    ]


@pytest.mark.parametrize("name", ["dq_primary_keys", "dq_foreign_keys"])
def test_key_checks_avoid_joins_and_sorts(spark, built, name):
    plan = get_physical_plan(JOBS[name](spark, built.root))
    assert "Join" not in plan
    assert "Sort" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_quarter_filter_prunes_sales_fact_partitions(spark, built):
    quarter_df = open_tables(spark, built.root)("fct_sales_transactions").filter(
        "transaction_year_quarter = '2024-Q1'"
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-Q1", get_physical_plan(quarter_df)
    )


def test_sales_fact_is_written_without_shuffle(spark, built, warehouse, monkeypatch):
    plans, original_replace = [], Table.replace

    def capture_plan_and_replace(table, df, *args):
        plans.append(get_physical_plan(df))
        original_replace(table, df, *args)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    JOBS["fct_sales_transactions"](spark, built.root, into=warehouse)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_merge_prunes_staged_sales_partitions_by_batch(spark, built, warehouse):
    progress = BatchProgress(
        warehouse.table("merged", "sales"),
        open_tables(spark, built.root)("stg_sales_transactions"),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*batch_number",
        get_physical_plan(progress.rows([progress.highest])),
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("name", "condition", "pushed"),
    [
        (
            "sales_flavour_as_of",
            "transaction_date = '2024-03-01'",
            "EqualTo(transaction_date,2024-03-01)",
        ),
        ("recipe_ingredient_cost", "batch_number = 2", "EqualTo(batch_number,2)"),
    ],
)
def test_filter_is_pushed_down_through_salted_join(
    spark, sample_dir, name, condition, pushed
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir).filter(condition))
    assert "_salt" in plan and pushed in plan


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("name", "measure", "key"),
    [
        ("revenue_by_customer_country", "amount_dollar", "customer_id"),
        ("inventory_value_by_country", "cost_per_gram", "provider_id"),
    ],
)
def test_facts_are_scanned_once_and_aggregated_before_join(
    spark, sample_dir, name, measure, key
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert sum(measure in columns for columns in parse_read_columns(plan)) == 1
    assert re.search(
        rf"HashAggregate\(keys=\[{key}.*partial_sum", plan[plan.rindex("Join") :]
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name", ["dq_primary_keys", "dq_row_counts", "dq_value_validity"]
)
def test_quality_checks_on_exports_avoid_unnecessary_joins(spark, sample_dir, name):
    assert "Join" not in get_physical_plan(JOBS[name](spark, sample_dir))
