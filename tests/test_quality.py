import pytest
from pyspark.sql.functions import expr

from staranise.plans.model import open_tables, open_stored_tables
from staranise.quality.checks import Check, Expect, RowCount, run_checks
from staranise.quality.quarantine import sales_quarantine
from staranise.quality.suite import (
    get_baseline_expectations,
    check_warehouse,
    quality_suite,
    build_suite_checks,
)
from tests.clean_exports import EXPECTATIONS
from tests.support import assert_same_rows, list_data_files

SALES = "fct_sales_transactions"
INVENTORY = "fct_provider_inventory"
COMPOSITION = "fct_recipe_composition"


def get_failed_checks(spark, built, group, corrupt):
    """Return the names of the group's checks that fail after applying ``corrupt(name, df)`` to the clean marts."""
    tables = open_stored_tables(built)
    results = run_checks(
        spark,
        build_suite_checks([group], EXPECTATIONS),
        lambda name: corrupt(name, tables(name)),
    )
    return {row.check_name for row in results.collect() if not row.passed}


def test_clean_marts_pass_all_37_checks_and_are_not_modified(spark, built):
    files_before = list_data_files(built.root)
    results = quality_suite(spark, built.root, EXPECTATIONS).collect()
    assert len(results) == 37
    assert all(row.passed and row.suite_passed for row in results)
    assert list_data_files(built.root) == files_before


def test_failures_are_reported_with_observed_and_expected_values(spark, built, caplog):
    results = quality_suite(spark, built.root).collect()
    assert len(results) == 37
    assert not any(row.suite_passed for row in results)
    assert {row.check_name for row in results if not row.passed} == set(EXPECTATIONS)
    assert "dim_customers_count failed: observed 2, expected 75" in caplog.messages
    assert (
        "amounts_non_negative failed: observed 0 with 1 zeros, expected 0 with 22 zeros"
        in caplog.messages
    )


def test_baseline_expectations_match_recorded_check_results(built):
    assert not check_warehouse(built)
    assert get_baseline_expectations(built) == EXPECTATIONS


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda _, df: df.limit(0), id="empty"),
        pytest.param(lambda _, df: df.union(df.limit(1)), id="repeated"),
        pytest.param(
            lambda _, df: df.unionByName(
                df.limit(1).select(), allowMissingColumns=True
            ),
            id="null",
        ),
    ],
)
def test_every_primary_key_check_can_fail(spark, built, damage):
    assert len(get_failed_checks(spark, built, "primary_keys", damage)) == 10


def test_every_row_count_check_can_fail(spark, built):
    assert (
        len(get_failed_checks(spark, built, "row_counts", lambda _, df: df.limit(0)))
        == 7
    )


@pytest.mark.parametrize(
    ("group", "table", "column", "value", "failed"),
    [
        ("foreign_keys", SALES, "customer_id", "NULL", {"sales_customer"}),
        ("foreign_keys", SALES, "transaction_date", "'2026-01-01'", {"sales_date"}),
        (
            "foreign_keys",
            "dim_flavours",
            "is_current",
            "false",
            {"sales_flavour", "recipe_flavour"},
        ),
        (
            "foreign_keys",
            "dim_providers",
            "provider_id",
            "110",
            {"ingredient_provider"},
        ),
        (
            "foreign_keys",
            COMPOSITION,
            "raw_material_id",
            "404",
            {"recipe_raw_material"},
        ),
        ("foreign_keys", COMPOSITION, "ingredient_id", "1", {"recipe_ingredient"}),
        (
            "scd2_integrity",
            "dim_flavours",
            "is_current",
            "true",
            {"one_current_row", "current_has_no_valid_to"},
        ),
        (
            "scd2_integrity",
            "dim_flavours",
            "is_current",
            "false",
            {"one_current_row", "closed_has_valid_to"},
        ),
        (
            "scd2_integrity",
            "dim_flavours",
            "valid_to",
            "valid_to - 1",
            {"no_timeline_gaps"},
        ),
        (
            "scd2_integrity",
            "dim_flavours",
            "flavour_id",
            "nullif(flavour_id, 2)",
            {"all_flavours_present"},
        ),
        ("recipe_rules", COMPOSITION, "total_ratio", "0.989", {"ratios_sum_to_one"}),
        ("recipe_rules", COMPOSITION, "total_ratio", "1.01", set()),
        (
            "recipe_rules",
            COMPOSITION,
            "flavour_ratio",
            "-0.1",
            {"ratios_in_unit_range"},
        ),
        ("recipe_rules", COMPOSITION, "yield_percentage", "100.1", {"yield_in_range"}),
        ("recipe_rules", COMPOSITION, "yield_percentage", "NULL", set()),
        (
            "value_validity",
            SALES,
            "amount_dollars",
            "-amount_dollars",
            {"amounts_non_negative"},
        ),
        ("value_validity", SALES, "quantity_liters", "0", {"quantities_non_negative"}),
        (
            "value_validity",
            SALES,
            "transaction_date",
            "'2022-12-31'",
            {"dates_in_range"},
        ),
        (
            "value_validity",
            "dim_ingredients",
            "weight_in_grams",
            "0",
            {"ingredient_weights_positive"},
        ),
        (
            "value_validity",
            INVENTORY,
            "total_ingredient_value",
            "0",
            {"ingredient_values_positive"},
        ),
    ],
)
def test_injected_value_fails_only_expected_checks(
    spark, built, group, table, column, value, failed
):
    def inject_value(name, df):
        return (
            df.withColumn(column, expr(value).cast(dict(df.dtypes)[column]))
            if name == table
            else df
        )

    assert get_failed_checks(spark, built, group, inject_value) == failed


def test_expectation_upper_bound_is_optional(spark, built):
    checks = [
        Check("own", f"at_least_{low}", RowCount(SALES), Expect(low=low, high=None))
        for low in (3, 4)
    ]
    results = run_checks(spark, checks, open_stored_tables(built)).select(
        "expected", "passed"
    )
    assert dict(results.collect()) == {"3 or more": True, "4 or more": False}


def test_expectation_for_unknown_check_is_rejected():
    with pytest.raises(ValueError, match="dim_costumers_count"):
        build_suite_checks(expectations={"dim_costumers_count": Expect()})


def test_each_sale_is_either_validated_or_quarantined(spark, awkward_dir, warehouse):
    sales_quarantine(spark, awkward_dir, into=warehouse)
    valid = warehouse.table("validated", "sales").read().collect()
    quarantined = (
        warehouse.table("quarantine", "sales").read().drop("reasons").collect()
    )
    assert valid and quarantined
    assert_same_rows(
        valid + quarantined,
        open_tables(spark, awkward_dir)("stg_sales_transactions").collect(),
    )
