"""Audits of source system exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    trunc,
    when,
)

from staranise.functions.dates import parse_date_by_format
from staranise.functions.logic import first_matching_label
from staranise.functions.numbers import sum_or_zero, to_cents, to_dollars
from staranise.plans.model import open_tables
from staranise.reports.measures import make_sales_date_range


def ingredient_date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in the ingredient export and how many dates staging cannot parse."""
    return audit_date_formats(
        open_tables(spark, data_dir)("ingredients"), "generation_date"
    )


def audit_date_formats(df: DataFrame, column: str) -> DataFrame:
    """Return the row count, distinct value count and date range per format of a free-text date column.

    Nulls are reported as ``missing``, and strings that match no format as ``unparsed``.
    """
    parsed_by_format = parse_date_by_format(column)
    value_counts = df.groupBy(column).count().withColumns(parsed_by_format)
    format_conditions = {
        "missing": isnull(column),
        **{name: isnotnull(name) for name in parsed_by_format},
    }
    parsed_date = coalesce(*parsed_by_format)
    return value_counts.groupBy(
        first_matching_label(format_conditions, default="unparsed").alias("date_format")
    ).agg(
        F.sum("count").alias("row_count"),
        count(column).alias("distinct_texts"),
        F.min(parsed_date).alias("first_date"),
        F.max(parsed_date).alias("last_date"),
    )


def sales_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sale dates missing from the date dimension, with the row count and revenue excluded from reports.

    ``postdated_rows`` counts sales dated after their export date, which indicates a data entry error. Gaps with
    no such rows suggest that the calendar needs extending. Sales with a null date are grouped into one row.
    """
    tables = open_tables(spark, data_dir)
    daily_sales = (
        tables("stg_sales_transactions")
        .groupBy("transaction_date")
        .agg(
            count("*").alias("sales_rows"),
            count_if(col("transaction_date") > col("generation_date")).alias(
                "postdated_rows"
            ),
            to_dollars(sum_or_zero(to_cents("amount_dollars"))).alias("revenue"),
            F.min("batch_number").alias("first_batch"),
            F.max("batch_number").alias("last_batch"),
        )
    )
    return daily_sales.join(
        tables("dim_date"), col("transaction_date") == col("date_key"), "left_anti"
    )


def sales_arrival_completeness(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report cumulative monthly sales by batch, to show how long to wait for late data before closing a month.

    ``completeness`` is the fraction of the month's currently known rows received up to and including a batch.
    If no date range is given, all sales are included, and those with a null date are grouped under a null month.
    """
    sales = open_tables(spark, data_dir)("stg_sales_transactions").filter(
        make_sales_date_range(first_day, last_day).kept()
    )
    batch_totals = sales.groupBy(
        trunc("transaction_date", "month").alias("sales_month"), "batch_number"
    ).agg(
        count("*").alias("sales_rows"),
        sum_or_zero(to_cents("amount_dollars")).alias("cents"),
    )
    month_window = Window.partitionBy("sales_month")
    cumulative_window = month_window.orderBy("batch_number")
    return batch_totals.select(
        "sales_month",
        "batch_number",
        "sales_rows",
        to_dollars("cents").alias("revenue"),
        to_dollars(F.sum("cents").over(cumulative_window)).alias("revenue_so_far"),
        (
            F.sum("sales_rows").over(cumulative_window)
            / F.sum("sales_rows").over(month_window)
        ).alias("completeness"),
    )


def sales_batch_reconciliation(
    spark: SparkSession, data_dir: str, late_after_days: int = 45
) -> DataFrame:
    """Report revenue and counts of new, restated, duplicate and late-arriving rows for each sales batch."""
    return reconcile_batches(
        open_tables(spark, data_dir)("stg_sales_transactions"), late_after_days
    )


def reconcile_batches(sales: DataFrame, late_after_days: int) -> DataFrame:
    """Classify every sales row and aggregate the results per batch.

    Rows with a null ID are counted separately. An ID's first row in a batch is new, or restated if the ID
    appeared in an earlier batch; any further rows are duplicates (``surplus_rows``). A row is also late if it
    was exported more than ``late_after_days`` after the sale.
    """
    delay_days = datediff("generation_date", "transaction_date")
    transaction_stats = sales.groupBy("transaction_id", "batch_number").agg(
        count("*").alias("rows"),
        count_if(delay_days > late_after_days).alias("late_rows"),
        F.max(delay_days).alias("max_delay"),
        F.sum(to_cents("amount_dollars")).alias("cents"),
    )
    with_first_batch = transaction_stats.withColumn(
        "first_batch", F.min("batch_number").over(Window.partitionBy("transaction_id"))
    )

    has_id = isnotnull("transaction_id")
    is_first_batch = col("batch_number") == col("first_batch")
    return with_first_batch.groupBy("batch_number").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(~has_id, col("rows"))).alias("null_id_rows"),
        count_if(has_id & is_first_batch).alias("new_transactions"),
        count_if(has_id & ~is_first_batch).alias("restated_transactions"),
        sum_or_zero(when(has_id, col("rows") - 1)).alias("surplus_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_delay").alias("max_delay_days"),
        to_dollars(sum_or_zero("cents")).alias("revenue"),
    )
