"""Revenue variance reports: restatements, point-in-time attribution and the year-over-year price-volume bridge."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    explode,
    expr,
    floor,
    lit,
    when,
)

from staranise.functions.dates import (
    is_cutoff_within_quarter,
    quarter_index,
    quarter_label,
    year_quarter,
)
from staranise.functions.logic import all_of, is_true
from staranise.functions.numbers import sum_or_zero, to_cents, to_dollars
from staranise.operators.frames import union_all
from staranise.operators.history import full_history, join_as_of
from staranise.operators.latest import find_duplicate_candidates
from staranise.operators.snapshots import get_latest_snapshot_rows
from staranise.plans.model import open_tables
from staranise.plans.rules import CUSTOMER_HISTORY
from staranise.reports.measures import (
    country,
    make_sales_date_range,
    get_sales_cutoff_date,
    revenue_cents,
)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate and superseded rows in the sales fact overstate each quarter's revenue.

    Gross totals include every row. Net totals include the latest row of each transaction, attributed to that
    row's quarter, plus all rows with a null transaction id.
    """
    sales = open_tables(spark, data_dir)("stg_sales_transactions")
    duplicate_candidates = find_duplicate_candidates(sales, ["transaction_id"])

    def to_ledger_entries(
        df: DataFrame, gross_weight: int, net_weight: int
    ) -> DataFrame:
        return df.selectExpr(
            "transaction_date",
            "amount_dollars",
            f"{gross_weight} AS gross",
            f"{net_weight} AS net",
        )

    def sum_weighted_revenue(weight: Column) -> Column:
        return to_dollars(sum_or_zero(weight * to_cents("amount_dollars")))

    # For the net totals, reverse every row of a duplicated id, then add back its latest row.
    latest_rows = get_latest_snapshot_rows(duplicate_candidates, "transaction_id")
    ledger = union_all(
        [
            to_ledger_entries(sales, 1, 1),
            to_ledger_entries(duplicate_candidates, 0, -1),
            to_ledger_entries(latest_rows, 0, 1),
        ]
    )
    gross_weight = col("gross")
    net_weight = col("net")
    return ledger.groupBy(year_quarter("transaction_date").alias("year_quarter")).agg(
        F.sum(gross_weight).alias("gross_rows"),
        F.sum(net_weight).alias("net_rows"),
        sum_weighted_revenue(gross_weight).alias("gross_revenue"),
        sum_weighted_revenue(net_weight).alias("net_revenue"),
        sum_weighted_revenue(gross_weight - net_weight).alias("overstatement"),
    )


def revenue_by_customer_country(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Aggregate quarterly revenue by the customer's country as of the transaction date and by its current country.

    The customer dimension holds only current state, so it reattributes past sales when a customer moves. Sales to
    unknown customers have a null country, as do sales before a customer's first snapshot for ``revenue_then``.
    Without a date range, all sales are included, and undated sales are grouped under a null quarter.
    """
    tables = open_tables(spark, data_dir)
    sales = tables("fct_sales_transactions").filter(
        make_sales_date_range(first_day, last_day).kept()
    )
    daily_revenue = sales.groupBy("customer_id", "transaction_date").agg(
        revenue_cents()
    )

    history = full_history(tables("stg_customers"), CUSTOMER_HISTORY)
    current_countries = tables("dim_customers").selectExpr(
        "customer_id", "customer_country AS country_now"
    )
    revenue_with_countries = join_as_of(
        daily_revenue, history, CUSTOMER_HISTORY, "transaction_date"
    ).join(current_countries, "customer_id", "left")
    unpivot_expr = expr(
        "stack(2, customer_country, cents, 0L, country_now, 0L, cents) AS (customer_country, then, now)"
    )
    return (
        revenue_with_countries.select(
            year_quarter("transaction_date").alias("year_quarter"), unpivot_expr
        )
        .groupBy("year_quarter", "customer_country")
        .agg(
            *[
                to_dollars(F.sum(column)).alias(f"revenue_{column}")
                for column in ("then", "now")
            ]
        )
    )


def revenue_price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Decompose each country's year-over-year change in quarterly revenue into volume, price and assortment effects.

    For a flavour sold in both quarters, the volume effect is the change in liters at the prior-year price, and the
    price effect is the remainder. Other flavours count as gained or lost. The effects reconcile to the cent. Only
    sales with a positive quantity and amount have a unit price, so all others are excluded.

    Sales are included from ``first_day`` through ``as_of``, which defaults to the sales cutoff date. A quarter
    truncated by this range is flagged ``is_partial`` and compared with the same days of the prior year. A quarter
    is reported only if it has sales in both years, in any country.
    """
    tables = open_tables(spark, data_dir)
    date_range = make_sales_date_range(
        first_day, as_of or get_sales_cutoff_date(tables)
    )
    start_date = lit(date_range.at_least).cast("date")
    end_date = lit(date_range.at_most)
    has_unit_price = (
        "flavour_id IS NOT NULL AND quantity_liters > 0 AND amount_dollars > 0"
    )
    sales = (
        tables("fct_sales_transactions")
        .filter(date_range.kept())
        .filter(has_unit_price)
    )

    # Emit each sale twice: as a current-year row on its own date, and as a prior-year row 12 months later.
    exploded_sales = sales.withColumn("is_new", explode(lit([True, False])))
    is_current_year = col("is_new")
    comparison_date = when(is_current_year, col("transaction_date")).otherwise(
        add_months("transaction_date", 12)
    )
    comparable_sales = exploded_sales.filter(
        (comparison_date <= end_date)
        & ~is_true(comparison_date < add_months(start_date, 12))
    )
    measures = {"liters": col("quantity_liters"), "cents": to_cents("amount_dollars")}
    period_aggs = [
        F.sum(when(condition, value)).alias(f"{period}_{measure}")
        for period, condition in (("old", ~is_current_year), ("new", is_current_year))
        for measure, value in measures.items()
    ]
    flavour_totals = comparable_sales.groupBy(
        country(), quarter_index(comparison_date).alias("quarter"), "flavour_id"
    ).agg(*period_aggs)

    prior_cents = col("old_cents")
    current_cents = col("new_cents")
    cents_at_prior_price = floor(
        prior_cents / col("old_liters") * col("new_liters") + 0.5
    )
    bridge_components = {
        "year_ago_revenue": prior_cents,
        "volume_effect": cents_at_prior_price - prior_cents,
        "price_effect": current_cents - cents_at_prior_price,
        "gained_flavours_effect": when(prior_cents.isNull(), current_cents),
        "lost_flavours_effect": when(current_cents.isNull(), -prior_cents),
        "revenue": current_cents,
    }
    bridge_aggs = [
        to_dollars(sum_or_zero(cents)).alias(name)
        for name, cents in bridge_components.items()
    ]
    bridges = flavour_totals.groupBy("country", "quarter").agg(*bridge_aggs)

    # Window partitions stay small because each quarter has only one row per country.
    has_sales_conditions = [
        F.max(name).over(Window.partitionBy("quarter")) > 0
        for name in ("year_ago_revenue", "revenue")
    ]
    is_partial = is_cutoff_within_quarter(
        end_date, "quarter"
    ) | is_cutoff_within_quarter(date_sub(add_months(start_date, 12), 1), "quarter")
    return (
        bridges.withColumn("in_both_years", all_of(has_sales_conditions))
        .filter("in_both_years")
        .select(
            "country",
            quarter_label("quarter").alias("year_quarter"),
            *bridge_components,
            is_partial.alias("is_partial"),
        )
    )
