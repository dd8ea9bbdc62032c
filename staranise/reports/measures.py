"""Sales measures and filters shared across reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from staranise.functions.numbers import sum_or_zero, to_cents, to_dollars
from staranise.functions.ranges import Range
from staranise.plans.model import TableReader
from staranise.plans.rules import IN_CALENDAR


def revenue_cents() -> Column:
    """Sum revenue exactly in cents, net of refunds and treating null amounts as zero."""
    return sum_or_zero(to_cents("amount_dollars")).alias("cents")


def revenue() -> Column:
    """Sum revenue in cents and convert the total to dollars."""
    return to_dollars(revenue_cents()).alias("revenue")


def liters() -> Column:
    """Sum the liters sold, treating null quantities as zero."""
    return sum_or_zero("quantity_liters").alias("liters")


def sales_rows() -> Column:
    """Count the sales rows."""
    return count("*").alias("sales_rows")


def country() -> Column:
    """Return the cleaned transaction country, aliased as ``country`` for reports."""
    return col("transaction_country").alias("country")


def make_sales_date_range(first_day: str | None, last_day: str | None) -> Range:
    """Build an inclusive transaction date range from ISO dates. None leaves that side unbounded."""
    start_date, end_date = (
        day and date.fromisoformat(day) for day in (first_day, last_day)
    )
    return Range(("transaction_date",), at_least=start_date, at_most=end_date)


def get_sales_cutoff_date(tables: TableReader) -> str:
    """Return the sales cutoff as an ISO date: the latest transaction date that is not after its export date.

    The overall maximum date is unreliable, as a mistyped year can put a sale in the future.

    Raises:
        ValueError: If there are dated sales, but none is dated on or before its export date.
    """
    max_valid_date = expr(
        "max(if(transaction_date <= generation_date, transaction_date, NULL))"
    )
    cutoff_date, dated_sales_count = (
        tables("stg_sales_transactions")
        .agg(max_valid_date, count("transaction_date"))
        .first()
    )
    if dated_sales_count and cutoff_date is None:
        raise ValueError(
            "the export dates do not tell up to which day sales are known; name that day"
        )
    return (cutoff_date or date.today()).isoformat()


def filter_sales_in_calendar(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return sales dated within the reporting calendar that have no nulls in the required columns."""
    return sales.filter(IN_CALENDAR.kept()).dropna(
        subset=["transaction_date", *required_columns]
    )


def filter_purchases(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Return sales within the reporting calendar with a positive quantity, excluding returns and cancellations."""
    return filter_sales_in_calendar(sales, *required_columns).filter(
        "quantity_liters > 0"
    )
