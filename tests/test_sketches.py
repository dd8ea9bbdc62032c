"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from staranise.reports.sketches import (
    QUANTILES,
    approx_active_customers,
    approx_dominant_keys,
    approx_sale_amount_quantiles,
    build_buyer_sketches,
    estimate_buyers_by_period,
)
from tests.support import query_duckdb


def test_approx_distinct_buyers_are_within_tolerance_for_every_period(
    spark, either_dir
):
    exact = query_duckdb(
        either_dir,
        """
        SELECT flavour_id, coalesce(transaction_year_quarter, transaction_year::VARCHAR, 'all'),
               count(*), count(DISTINCT customer_id)
        FROM fct_sales_transactions
        WHERE customer_id IS NOT NULL AND flavour_id IS NOT NULL AND transaction_year BETWEEN 2023 AND 2025
        GROUP BY flavour_id, ROLLUP (transaction_year, transaction_year_quarter)
        """,
    )
    estimated = approx_active_customers(spark, either_dir).collect()
    for (*actual, estimate), (*expected, exact_count) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_large_sketches_merge_without_double_counting_buyers(spark):
    sales_df = spark.range(300_000).selectExpr(
        "id % 200000 AS customer_id",
        "1 AS flavour_id",
        "DATE '2024-01-01' AS transaction_date",
        "2024 AS transaction_year",
        "concat('2024-Q', id DIV 150000 + 1) AS transaction_year_quarter",
    )
    estimates = dict(
        estimate_buyers_by_period(build_buyer_sketches(sales_df))
        .select("period", "approx_customers")
        .collect()
    )
    assert estimates == pytest.approx(
        {"2024-Q1": 150_000, "2024-Q2": 150_000, "2024": 200_000, "all": 200_000}, 0.03
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, either_dir):
    groups = query_duckdb(
        either_dir,
        """
        SELECT transaction_country, transaction_year, list(amount_dollars ORDER BY amount_dollars)
        FROM fct_sales_transactions
        WHERE amount_dollars IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
        """,
    )
    unmatched_groups = {(country, year): amounts for country, year, amounts in groups}
    for row in approx_sale_amount_quantiles(spark, either_dir).collect():
        amounts = unmatched_groups.pop((row.country, row.year))
        assert row.sales_rows == len(amounts)
        tolerance = 0.005 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
    assert not unmatched_groups


def test_dominant_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, either_dir
):
    counts = query_duckdb(
        either_dir,
        """
        SELECT source, name, value, count(*), sum(count(*)) OVER (PARTITION BY source, name)
        FROM (
            SELECT 'sales_transactions' AS source, name, value
            FROM (UNPIVOT sales_transactions ON customer_id, flavour_id)
            UNION ALL
            SELECT 'recipes', name, value FROM (UNPIVOT recipes ON raw_material_id, flavour_id, ingredient_id)
        )
        GROUP BY source, name, value
        """,
    )
    estimates_by_key = {
        tuple(row)[:3]: row for row in approx_dominant_keys(spark, either_dir).collect()
    }
    for *key, row_count, total in counts:
        if estimate := estimates_by_key.pop(tuple(key), None):
            assert row_count >= 0.005 * total
            assert estimate.total_rows == total
            assert estimate.approx_rows == pytest.approx(row_count, abs=0.005 * total)
        else:
            assert row_count <= 0.01 * total
    assert not estimates_by_key
