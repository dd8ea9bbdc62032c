"""Test reports that depend on the data's end date against manually calculated results."""

from datetime import date, timedelta

from staranise.quality.audits import sales_arrival_completeness
from staranise.reports.customers import customer_churn
from staranise.reports.revenue import (
    revenue_by_customer_country,
    revenue_price_volume_bridge,
)
from staranise.reports.supply_chain import ingredient_stock_cover, provider_recall_trace
from tests.support import collect_sorted, write_exports


def sale(day, customer_id=1, liters=1, amount=10.0, exported=None):
    sale_date = day and date.fromisoformat(day)
    return (
        1,
        customer_id,
        1,
        liters,
        sale_date,
        "Avalon",
        "Norvik",
        "1",
        amount,
        exported or sale_date + timedelta(9),
        1,
    )


def make_recipe(recipe_id, ingredient_id, exported=None, batch=1):
    return recipe_id, 1, 0.25, 1, 0.25, ingredient_id, 0.5, None, 90.0, exported, batch


MISTYPED_DATE_SALE = sale("2034-01-05", exported=date(2024, 2, 1))


def test_data_ending_on_quarter_boundary_reports_no_later_churn(spark, tmp_path):
    sales = [
        *map(
            sale, ["2023-05-01", "2023-08-01", "2023-11-01", "2024-02-01", "2024-06-30"]
        ),
        MISTYPED_DATE_SALE,
    ]
    exports = write_exports(tmp_path, sales_transactions=sales)
    retained = [
        (quarter, "retained", 1, 10.0, False)
        for quarter in ("2023-Q3", "2023-Q4", "2024-Q1", "2024-Q2")
    ]
    assert collect_sorted(customer_churn(spark, exports)) == [
        ("2023-Q2", "new", 1, 10.0, False),
        *retained,
    ]
    assert collect_sorted(revenue_price_volume_bridge(spark, exports)) == [
        ("AVALON", "2024-Q2", 10, 0, 0, 0, 0, 10, False)
    ]


def test_partial_quarter_is_flagged_and_compared_with_same_period_of_prior_year(
    spark, tmp_path
):
    prior_year_sales = [
        sale("2025-01-10", liters=2, amount=20.0),
        sale("2025-03-20", amount=500.0),
    ]
    recent_sales = [
        sale("2025-12-01", customer_id=2),
        sale("2026-02-01", liters=3, amount=36.0),
        sale("2026-03-01"),
    ]
    sales = prior_year_sales + recent_sales
    exports = write_exports(tmp_path, sales_transactions=sales)
    bridge_df = revenue_price_volume_bridge(spark, exports, as_of="2026-02-15")
    assert collect_sorted(bridge_df) == [
        ("AVALON", "2026-Q1", 20, 10, 6, 0, 0, 36, True)
    ]
    assert collect_sorted(
        customer_churn(spark, exports, first_day="2025-10-01", as_of="2026-02-15")
    ) == [
        ("2025-Q4", "new", 1, 10.0, False),
        ("2026-Q1", "lost", 1, 10.0, True),
        ("2026-Q1", "new", 1, 36.0, True),
    ]


def test_sales_outside_date_dimension_are_included_and_unknown_stock_is_null(
    spark, tmp_path
):
    exports = write_exports(
        tmp_path,
        sales_transactions=[sale("2026-02-10", liters=72)],
        customers=[(1, "Elm", "Norvik", "Avalon", date(2024, 1, 1), 1)],
        recipes=[make_recipe(f"R{n}", n) for n in (1, 2, 3, 4)],
        ingredients=[
            (n, "Testol", "C", grams, 1.0, 1, None, 1)
            for n, grams in [(1, 500.0), (2, 0.0), (3, None)]
        ],
    )
    assert collect_sorted(revenue_by_customer_country(spark, exports)) == [
        ("2026-Q1", "Avalon", 10.0, 10.0)
    ]
    assert (
        collect_sorted(
            revenue_by_customer_country(spark, exports, last_day="2025-12-31")
        )
        == []
    )
    assert collect_sorted(sales_arrival_completeness(spark, exports)) == [
        (date(2026, 2, 1), 1, 1, 10.0, 10.0, 1.0)
    ]
    stock_cover_df = ingredient_stock_cover(spark, exports, last_day="2026-03-31")
    assert collect_sorted(
        stock_cover_df["ingredient_id", "in_catalogue", "days_of_cover"]
    ) == [
        (1, True, 5.0),
        (2, True, 0.0),
        (3, True, None),
        (4, False, None),
    ]


def test_recall_covers_only_dates_when_recipe_contained_ingredient(spark, tmp_path):
    march, april, june = (date(2024, month, 1) for month in (3, 4, 6))
    sale_dates = [
        "2024-02-29",
        "2024-03-01",
        "2024-03-31",
        "2024-04-01",
        "2024-06-01",
        None,
    ]
    exports = write_exports(
        tmp_path,
        ingredients=[(7, "Testol", "C", 1.0, 1.0, 1, None, 1)],
        recipes=[
            make_recipe("R1", 7, march),
            make_recipe("R1", 7, march),
            make_recipe("R1", 8, april, 2),
            make_recipe("R2", 7, june),
        ],
        sales_transactions=[
            sale(day, customer_id, exported=june)
            for customer_id, day in enumerate(sale_dates)
        ],
    )
    affected_df = provider_recall_trace(spark, exports)
    assert collect_sorted(affected_df["customer_id", "sales_rows"]) == [
        (1, 1),
        (2, 1),
        (4, 1),
        (5, 1),
    ]
