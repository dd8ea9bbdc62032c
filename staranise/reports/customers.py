"""Customer revenue, retention and order frequency reports.

Sales are aggregated by customer and period before any window function is applied. Each customer's window partition
is therefore bounded by the number of calendar periods, even when sales are heavily skewed towards one customer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    create_map,
    datediff,
    desc,
    desc_nulls_last,
    equal_null,
    explode,
    isnull,
    lag,
    lead,
    lit,
    median,
    row_number,
    when,
)

from staranise.functions.dates import (
    is_cutoff_within_quarter,
    quarter_index,
    quarter_label,
)
from staranise.functions.logic import first_matching_label
from staranise.functions.numbers import divide_if_positive, to_cents, to_dollars
from staranise.operators.calendar import fill_periods
from staranise.operators.running import with_running_totals
from staranise.plans.model import open_tables
from staranise.reports.measures import (
    make_sales_date_range,
    get_sales_cutoff_date,
    filter_purchases,
    revenue_cents,
    filter_sales_in_calendar,
)

# A customer gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked customers.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def top_customers_by_sales(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """List the customer names with the highest total sales; the branches of a chain count together."""
    tables = open_tables(spark, data_dir)
    sales = tables("fct_sales_transactions")
    sales_by_customer = sales.groupBy("customer_id").agg(
        F.sum(to_cents("amount_dollars")).alias("cents")
    )
    sales_by_name = (
        sales_by_customer.join(tables("dim_customers"), "customer_id")
        .groupBy("customer_name")
        .agg(F.sum("cents").alias("cents"))
    )
    sort_order = [desc_nulls_last("cents"), asc_nulls_last("customer_name")]
    top_customers = sales_by_name.orderBy(*sort_order).limit(top)
    return top_customers.select(
        row_number().over(Window.orderBy(*sort_order)).alias("sales_rank"),
        "customer_name",
        to_dollars("cents").alias("total_sales"),
    )


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers with positive revenue and assign ABC classes by cumulative revenue share."""
    sales = open_tables(spark, data_dir)("fct_sales_transactions").dropna(
        subset=["customer_id"]
    )
    customer_revenue = (
        sales.groupBy("customer_id").agg(revenue_cents()).filter("cents > 0")
    )
    ranked = with_running_totals(
        customer_revenue,
        [],
        [desc("cents"), asc("customer_id")],
        {"customers": lit(1), "cents": col("cents")},
    )
    # Use decimals to keep threshold comparisons exact where multiplying by 100 would overflow a 64-bit integer.
    preceding_cents = (col("running_cents") - col("cents")).cast("decimal(20, 0)")
    total_cents = col("total_cents").cast("decimal(20, 0)")
    class_conditions = {
        name: preceding_cents * 100 < total_cents * percent
        for name, percent in ABC_PERCENTAGES.items()
    }
    return ranked.select(
        "customer_id",
        to_dollars("cents").alias("revenue"),
        col("running_customers").alias("revenue_rank"),
        (col("running_cents") / col("total_cents")).alias("cumulative_share"),
        first_matching_label(class_conditions, default="C").alias("abc_class"),
    )


def customer_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year revenue growth for each customer.

    Quarters without sales between a customer's first and last active quarter count as zero revenue.
    """
    quarterly_revenue = fill_periods(
        _load_quarterly_customer_revenue(spark, data_dir), ["customer_id"], "quarter"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    revenue_with_lags = quarterly_revenue.withColumns(
        {
            "previous": lag("cents", 1).over(customer_window),
            "year_ago": lag("cents", 4).over(customer_window),
        }
    )
    return revenue_with_lags.select(
        "customer_id",
        quarter_label("quarter").alias("year_quarter"),
        to_dollars("cents").alias("revenue"),
        to_dollars("previous").alias("previous_revenue"),
        to_dollars("year_ago").alias("year_ago_revenue"),
        divide_if_positive(col("cents") - col("previous"), "previous").alias(
            "quarter_growth"
        ),
        divide_if_positive(col("cents") - col("year_ago"), "year_ago").alias(
            "year_growth"
        ),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly retention for customer cohorts, defined by the quarter of their first sale."""
    cohort = F.min("quarter").over(Window.partitionBy("customer_id"))
    activity = (
        _load_quarterly_customer_revenue(spark, data_dir)
        .withColumn("cohort", cohort)
        .groupBy("cohort", (col("quarter") - col("cohort")).alias("quarters_since"))
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    # Every customer is active in the cohort's first quarter, so the maximum active count is the cohort size.
    activity_with_size = activity.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return activity_with_size.select(
        quarter_label("cohort").alias("cohort_quarter"),
        "quarters_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        to_dollars("cents").alias("revenue"),
    )


def customer_churn(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Count new, retained, won-back and lost customers per quarter, and sum their revenue.

    A customer is lost in the first inactive quarter after an active one, and is reported with that active quarter's
    revenue. Sales are included from ``first_day`` through ``as_of``, which defaults to the sales cutoff date. Later
    quarters are omitted. An incomplete quarter is flagged ``is_partial``, as its lost customers may still buy.
    """
    tables = open_tables(spark, data_dir)
    date_range = make_sales_date_range(
        first_day, as_of or get_sales_cutoff_date(tables)
    )
    sales = (
        tables("fct_sales_transactions")
        .filter(date_range.kept())
        .dropna(subset=["customer_id"])
    )
    end_date = lit(date_range.at_most)

    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    quarter = col("quarter")
    active_quarters = _aggregate_quarterly_revenue(sales).withColumns(
        {
            "previous": lag(quarter).over(customer_window),
            "next": lead(quarter).over(customer_window),
        }
    )
    active_status = first_matching_label(
        {"new": isnull("previous"), "retained": col("previous") == quarter - 1},
        "won_back",
    )
    churns_next_quarter = ~equal_null("next", quarter + 1) & (
        quarter < quarter_index(end_date)
    )
    movements = create_map(
        quarter, active_status, quarter + 1, when(churns_next_quarter, "lost")
    )
    return (
        active_quarters.select(
            "cents", explode(movements).alias("moved_in", "movement")
        )
        .dropna(subset=["movement"])
        .groupBy(quarter_label("moved_in").alias("year_quarter"), "movement")
        .agg(
            count("*").alias("customers"),
            to_dollars(F.sum("cents")).alias("revenue"),
            F.max(is_cutoff_within_quarter(end_date, "moved_in")).alias("is_partial"),
        )
    )


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between orders for each customer and flavour; same-day orders count once."""
    group_keys = ("customer_id", "flavour_id")
    orders = filter_purchases(
        open_tables(spark, data_dir)("fct_sales_transactions"), *group_keys
    )
    previous_order_date = lag("transaction_date").over(
        Window.partitionBy(*group_keys).orderBy("transaction_date")
    )
    reorders = (
        orders.select(*group_keys, "transaction_date")
        .distinct()
        .withColumn("gap", datediff("transaction_date", previous_order_date))
        .filter("gap IS NOT NULL")
    )
    return reorders.groupBy(*group_keys).agg(
        (count("*") + 1).alias("order_days"),
        F.max("transaction_date").alias("last_order"),
        F.min("gap").alias("min_gap_days"),
        median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def _load_quarterly_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_quarterly_revenue(
        filter_sales_in_calendar(
            open_tables(spark, data_dir)("fct_sales_transactions"), "customer_id"
        )
    )


def _aggregate_quarterly_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        "customer_id", quarter_index("transaction_date").alias("quarter")
    ).agg(revenue_cents())
