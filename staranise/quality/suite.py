"""The 37 data quality checks for the star schema.

The default expectations reflect the row counts and known defects of the first full export from the source
systems. For other exports, pass overrides as ``expectations``, keyed by check name.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staranise.operators.frames import union_all
from staranise.parallel import run_concurrently
from staranise.plans import rules
from staranise.plans.build import write_tables
from staranise.plans.model import (
    MARTS,
    PRIMARY_KEYS,
    derive,
    open_tables,
    open_stored_tables,
    list_layer_tables,
)
from staranise.quality.checks import (
    Check,
    Expect,
    ForeignKey,
    RowCount,
    Rule,
    Timeline,
    UniqueKey,
    WithinRange,
    run_checks,
)
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse, is_warehouse

logger = logging.getLogger(__name__)

Expectations = Mapping[str, Expect] | None

_SALES = "fct_sales_transactions"
_INVENTORY = "fct_provider_inventory"
_COMPOSITION = "fct_recipe_composition"

RULES: dict[str, dict[str, Rule]] = {
    "primary_keys": {
        f"{table}_pk": UniqueKey(table, column)
        for table, column in PRIMARY_KEYS.items()
    },
    "foreign_keys": {
        "sales_customer": ForeignKey(
            _SALES, "customer_id", "dim_customers", "customer_id"
        ),
        "sales_flavour": ForeignKey(
            _SALES, "flavour_id", "dim_flavours", "flavour_id", "is_current"
        ),
        "sales_date": ForeignKey(_SALES, "transaction_date", "dim_date", "date_key"),
        "ingredient_provider": ForeignKey(
            "dim_ingredients", "provider_id", "dim_providers", "provider_id"
        ),
        "recipe_raw_material": ForeignKey(
            _COMPOSITION, "raw_material_id", "dim_raw_materials", "raw_material_id"
        ),
        "recipe_flavour": ForeignKey(
            _COMPOSITION, "flavour_id", "dim_flavours", "flavour_id", "is_current"
        ),
        "recipe_ingredient": ForeignKey(
            _COMPOSITION, "ingredient_id", "dim_ingredients", "ingredient_id"
        ),
    },
    "scd2_integrity": {
        "one_current_row": Timeline(
            "dim_flavours", "flavour_id", "count_if(current_rows != 1)"
        ),
        "closed_has_valid_to": Timeline(
            "dim_flavours", "flavour_id", "sum(unclosed_rows)"
        ),
        "current_has_no_valid_to": Timeline(
            "dim_flavours", "flavour_id", "sum(ended_current_rows)"
        ),
        "no_timeline_gaps": Timeline(
            "dim_flavours", "flavour_id", "sum(gap_rows + overlap_rows)"
        ),
        "all_flavours_present": Timeline(
            "dim_flavours", "flavour_id", "count(flavour_id)"
        ),
    },
    "recipe_rules": {
        "ratios_sum_to_one": WithinRange(_COMPOSITION, rules.RATIOS_SUM_TO_ONE),
        "ratios_in_unit_range": WithinRange(_COMPOSITION, rules.RATIOS_ARE_FRACTIONS),
        "yield_in_range": WithinRange(_COMPOSITION, rules.YIELD_IS_PERCENTAGE),
    },
    "value_validity": {
        "amounts_non_negative": WithinRange(
            _SALES, rules.AMOUNT_NOT_NEGATIVE, count_zeros=True
        ),
        "quantities_non_negative": WithinRange(
            _SALES, rules.QUANTITY_NOT_NEGATIVE, count_zeros=True
        ),
        "dates_in_range": WithinRange(_SALES, rules.IN_CALENDAR),
        "ingredient_weights_positive": WithinRange(
            "dim_ingredients", rules.WEIGHT_POSITIVE, count_zeros=True
        ),
        "ingredient_values_positive": WithinRange(
            _INVENTORY, rules.VALUE_POSITIVE, count_zeros=True
        ),
    },
    "row_counts": {
        "dim_customers_count": RowCount("dim_customers"),
        "dim_providers_count": RowCount("dim_providers"),
        "dim_raw_materials_count": RowCount("dim_raw_materials"),
        "dim_ingredients_count": RowCount("dim_ingredients"),
        "dim_flavours_count": RowCount("dim_flavours", distinct="flavour_id"),
        "fct_sales_transactions_count": RowCount(_SALES),
        "fct_provider_inventory_count": RowCount(_INVENTORY),
    },
}

# Checks that are not listed here expect zero violations.
DEFAULT_EXPECTATIONS = {
    **dict.fromkeys(RULES["primary_keys"], Expect(min_rows=1)),
    # Known defects: a provider that was never exported, and ingredient ids from a legacy numbering scheme.
    "ingredient_provider": Expect.exactly(2),
    "recipe_ingredient": Expect(low=1, high=59_999),
    # Known sales with a zero amount or zero quantity.
    "amounts_non_negative": Expect(zeros=22),
    "quantities_non_negative": Expect(zeros=475),
    # Counts from the first full export.
    "all_flavours_present": Expect.exactly(500),
    "dim_customers_count": Expect.exactly(75),
    "dim_providers_count": Expect.exactly(108),
    "dim_raw_materials_count": Expect.exactly(200),
    "dim_ingredients_count": Expect.exactly(300),
    "dim_flavours_count": Expect.exactly(500),
    "fct_sales_transactions_count": Expect.exactly(50_000),
    "fct_provider_inventory_count": Expect.exactly(300),
}


def build_suite_checks(
    groups: Sequence[str] = tuple(RULES), expectations: Expectations = None
) -> list[Check]:
    """Build the checks for the given groups, with ``expectations`` overriding the defaults."""
    unknown_names = set(expectations or ()) - {
        name for group in RULES.values() for name in group
    }
    if unknown_names:
        raise ValueError(f"there is no check named {', '.join(sorted(unknown_names))}")
    merged_expectations = {**DEFAULT_EXPECTATIONS, **(expectations or {})}
    return [
        Check(group, name, rule, merged_expectations.get(name, Expect()))
        for group in groups
        for name, rule in RULES[group].items()
    ]


def check_warehouse(warehouse: Warehouse, expectations: Expectations = None) -> bool:
    """Run all checks on the stored marts, log failures, and write the results to ``quality.check_results``.

    Returns:
        Whether every check passed.
    """
    results = _run_suite(warehouse, expectations)
    get_results_table(warehouse).replace(results)
    return _report_results(results)


def latest_checks_passed(warehouse: Warehouse) -> bool:
    """Return whether every check passed in the latest recorded run."""
    return get_results_table(warehouse).read().filter("NOT passed").isEmpty()


def get_baseline_expectations(warehouse: Warehouse) -> dict[str, Expect]:
    """Return expectations that accept the row counts and known defects observed in the latest run.

    Only values that vary between exports are overridden. Primary keys must still be unique, and all other
    checks still apply.
    """
    baseline = {}
    for check in (
        get_results_table(warehouse)
        .read()
        .filter("check_group != 'primary_keys'")
        .collect()
    ):
        if default := DEFAULT_EXPECTATIONS.get(check.check_name):
            expectation = (
                Expect.exactly(check.observed)
                if default.zeros is None
                else Expect(zeros=check.zero_rows)
            )
            baseline[check.check_name] = expectation
    return baseline


def get_results_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the latest check results."""
    return warehouse.table("quality", "check_results")


def quality_suite(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Run all 37 checks on the stored marts and return the results with an overall pass/fail flag.

    An existing warehouse is not modified. If ``data_dir`` contains raw exports instead, the marts are first
    written to a new warehouse.
    """
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
    else:
        warehouse = Warehouse.fresh(spark, "quality_suite")
        write_tables(
            warehouse,
            list_layer_tables(MARTS),
            partial(derive, spark, tables=open_tables(spark, data_dir)),
        )
    results = _run_suite(warehouse, expectations)
    suite_passed = lit(_report_results(results)).alias("suite_passed")
    return results.select(
        "check_group", "check_name", "observed", "passed", suite_passed
    )


def dq_primary_keys(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Check that each mart is non-empty and has a unique, non-null primary key."""
    return _run_group(spark, data_dir, "primary_keys", expectations).selectExpr(
        "check_name",
        "checked_rows AS total_rows",
        "null_rows AS null_keys",
        "checked_rows - observed AS distinct_keys",
        "observed",
        "passed",
    )


def dq_foreign_keys(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Count orphaned rows for the seven foreign keys, allowing for known defects."""
    results = _run_group(spark, data_dir, "foreign_keys", expectations)
    return results.selectExpr(
        "check_name",
        "checked_rows AS child_rows",
        "null_rows AS null_keys",
        "observed",
        "passed",
    )


def dq_scd2_integrity(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Check the flavour SCD2 history: one current row per key, valid end dates, no gaps, overlaps or missing keys."""
    results = _run_group(spark, data_dir, "scd2_integrity", expectations)
    return results.selectExpr(
        "check_name", "observed", "nearest_expected AS expected", "passed"
    )


def dq_recipe_rules(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Check that recipe ratios are fractions that sum to one, and that yields are valid percentages."""
    results = _run_group(spark, data_dir, "recipe_rules", expectations)
    return results.select(
        "check_name", "checked_rows", "null_rows", "observed", "passed"
    )


def dq_value_validity(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Check amounts, quantities, dates, weights and stock values against valid ranges and expected zero counts."""
    results = _run_group(spark, data_dir, "value_validity", expectations)
    return results.select("check_name", "observed", "zero_rows", "null_rows", "passed")


def dq_row_counts(
    spark: SparkSession, data_dir: str, expectations: Expectations = None
) -> DataFrame:
    """Compare the row counts of seven marts with the expected counts."""
    results = _run_group(spark, data_dir, "row_counts", expectations)
    return results.selectExpr(
        "check_name", "observed", "nearest_expected AS expected", "passed"
    )


def _run_suite(warehouse: Warehouse, expectations: Expectations) -> DataFrame:
    spark = warehouse.spark
    tables = cache(open_stored_tables(warehouse))

    def materialize_group_results(group: str) -> DataFrame:
        return materialize(
            run_checks(spark, build_suite_checks([group], expectations), tables), group
        )

    return union_all(
        run_concurrently(
            spark, [partial(materialize_group_results, group) for group in RULES]
        )
    )


def _report_results(results: DataFrame) -> bool:
    """Log the observed and expected values of each failed check, and return whether all checks passed."""
    checks = results.collect()
    failures = [check for check in checks if not check.passed]
    for check in sorted(failures):
        zeros_suffix = (
            "" if check.zero_rows is None else f" with {check.zero_rows} zeros"
        )
        logger.warning(
            "%s failed: observed %d%s, expected %s",
            check.check_name,
            check.observed,
            zeros_suffix,
            check.expected,
        )
    logger.info("%d of %d checks passed", len(checks) - len(failures), len(checks))
    return not failures


def _run_group(
    spark: SparkSession, data_dir: str, group: str, expectations: Expectations
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    # As a view, the inventory fact is the ingredient dimension plus provider columns, which no check reads.
    table_overrides = (
        {} if is_warehouse(spark, data_dir) else {_INVENTORY: "dim_ingredients"}
    )
    return run_checks(
        spark,
        build_suite_checks([group], expectations),
        lambda name: tables(table_overrides.get(name, name)),
    )
