"""Sales reports by country, period and flavour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_distinct,
    date_add,
    datediff,
    desc,
    grouping_id,
    lit,
    try_divide,
    year,
)

from staranise.functions.dates import quarter_index, quarter_label
from staranise.functions.logic import first_matching_label
from staranise.functions.numbers import to_dollars
from staranise.operators.calendar import fill_periods
from staranise.operators.latest import get_top_n_rows
from staranise.operators.lookup import join_dimension, join_dimensions
from staranise.operators.median import aggregate_with_median
from staranise.plans.marts import get_current_flavours
from staranise.plans.model import open_tables
from staranise.plans.rules import CALENDAR_END, CALENDAR_START
from staranise.reports.measures import (
    country,
    liters,
    revenue_cents,
    filter_sales_in_calendar,
    sales_rows,
)
from staranise.storage.scratch import materialize
from staranise.storage.warehouse import Warehouse

ROLLUP_GRAINS = {
    "country_quarter": ("country", "year", "quarter"),
    "country_year": ("country", "year"),
    "country": ("country",),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "total": (),
}


def sales_star_wide(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Publish a denormalized dashboard table of sales with customer, current flavour and date attributes.

    The joins neither drop nor duplicate sales. Attributes are null where a dimension has no matching row.
    """
    tables = open_tables(spark, data_dir)
    dimensions = {
        "transaction_date": tables("dim_date").withColumnRenamed(
            "date_key", "transaction_date"
        ),
        "customer_id": tables("dim_customers").drop("customer_city"),
        # Join flavours last so that the other joins do not shuffle the long descriptions.
        "flavour_id": get_current_flavours(tables("dim_flavours")),
    }
    wide_df = join_dimensions(tables("fct_sales_transactions"), dimensions).select(
        "transaction_id",
        "transaction_date",
        "year_quarter",
        "month_name",
        "day_name",
        "customer_id",
        "customer_name",
        "customer_country",
        "flavour_id",
        "flavour_scd_key",
        "flavour_name",
        "flavour_description",
        "quantity_liters",
        "amount_dollars",
    )
    table = (into or Warehouse.fresh(spark, "sales_wide")).table(
        "dashboards", "sales_wide"
    )
    table.replace(wide_df)
    return table.read()


def sales_country_period_rollup(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Precompute dashboard totals by country, year and quarter, with all subtotals.

    ``grain`` distinguishes subtotals from groups with a null country or date. Sales are pre-aggregated by
    customer, country and quarter, so only the aggregated rows are expanded into the six grouping sets.
    """
    rollup_cols = ROLLUP_GRAINS["country_quarter"]
    sales_df = open_tables(spark, data_dir)("fct_sales_transactions")
    customer_totals_df = (
        sales_df.withColumnsRenamed(
            {f"transaction_{name}": name for name in rollup_cols}
        )
        .groupBy(*rollup_cols, "customer_id")
        .agg(sales_rows(), liters(), revenue_cents())
    )
    grain = first_matching_label(
        {
            name: grouping_id() == _grouping_id(cols)
            for name, cols in ROLLUP_GRAINS.items()
        }
    )
    totals_df = customer_totals_df.groupingSets(
        list(ROLLUP_GRAINS.values()), *rollup_cols
    ).agg(
        grain.alias("grain"),
        F.sum("sales_rows").alias("sales_rows"),
        count_distinct("customer_id").alias("customers"),
        F.sum("liters").alias("liters"),
        to_dollars(F.sum("cents")).alias("revenue"),
    )
    table = (into or Warehouse.fresh(spark, "sales_rollup")).table(
        "dashboards", "sales_rollup"
    )
    table.replace(
        totals_df.select(
            "grain", *rollup_cols, "sales_rows", "customers", "liters", "revenue"
        )
    )
    return table.read()


def top_flavours_per_country_quarter(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Rank the top flavours by revenue in each country and quarter, breaking ties by lowest flavour ID."""
    tables = open_tables(spark, data_dir)
    totals_df = (
        tables("fct_sales_transactions")
        .dropna(subset=["flavour_id", "transaction_date"])
        .groupBy(
            country(), quarter_index("transaction_date").alias("quarter"), "flavour_id"
        )
        .agg(liters(), revenue_cents())
    )
    top_df = get_top_n_rows(
        totals_df,
        ["country", "quarter"],
        [desc("cents"), asc("flavour_id")],
        top,
        "flavour_rank",
    )
    flavour_names_df = get_current_flavours(tables("dim_flavours")).select(
        "flavour_id", "flavour_name"
    )
    return top_df.join(flavour_names_df, "flavour_id", "left").select(
        "country",
        quarter_label("quarter").alias("year_quarter"),
        "flavour_rank",
        "flavour_id",
        "flavour_name",
        "liters",
        to_dollars("cents").alias("revenue"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country for every calendar day, with rolling and year-to-date totals."""
    sales_df = filter_sales_in_calendar(
        open_tables(spark, data_dir)("fct_sales_transactions")
    )
    day_index = datediff("transaction_date", lit(CALENDAR_START)).alias("day")
    daily_df = sales_df.groupBy(country(), day_index).agg(sales_rows(), revenue_cents())
    filled_df = fill_periods(
        daily_df, ["country"], "day", span=(0, (CALENDAR_END - CALENDAR_START).days)
    )
    time_series_df = filled_df.withColumn(
        "date_key", date_add(lit(CALENDAR_START), "day")
    )

    def rolling_sum(num_days: int) -> Column:
        return F.sum("cents").over(
            Window.partitionBy("country").orderBy("day").rowsBetween(1 - num_days, 0)
        )

    ytd_window = Window.partitionBy("country", year("date_key")).orderBy("day")
    return time_series_df.select(
        "country",
        "date_key",
        "sales_rows",
        to_dollars("cents").alias("revenue"),
        to_dollars(rolling_sum(7)).alias("revenue_7d"),
        to_dollars(rolling_sum(28)).alias("revenue_28d"),
        to_dollars(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def sales_price_outliers(
    spark: SparkSession, data_dir: str, min_sales: int = 5, factor: float = 3.0
) -> DataFrame:
    """Find sales with an outlier price per liter, such as amounts entered in cents.

    An outlier differs by more than ``factor`` times from the flavour's exact median, a baseline that is robust
    to outliers. Flavours with fewer than ``min_sales`` priced sales are excluded.
    """
    unit_prices_df = (
        open_tables(spark, data_dir)("stg_sales_transactions")
        .filter("flavour_id IS NOT NULL AND amount_dollars > 0 AND quantity_liters > 0")
        .select(
            "transaction_id",
            "batch_number",
            "flavour_id",
            "quantity_liters",
            "amount_dollars",
        )
        .withColumn("unit_price", try_divide("amount_dollars", "quantity_liters"))
    )
    medians_df = aggregate_with_median(
        unit_prices_df, ["flavour_id"], "unit_price", sales_rows()
    )
    baseline_df = medians_df.filter(col("sales_rows") >= min_sales).selectExpr(
        "flavour_id", "median AS median_price"
    )

    price = col("unit_price")
    median = col("median_price")
    direction = first_matching_label(
        {"high": price > median * factor, "low": price < median / factor}
    )
    joined_df = join_dimension(
        unit_prices_df, materialize(baseline_df, "usual_prices"), "flavour_id", "inner"
    )
    return joined_df.withColumn("direction", direction).filter("direction IS NOT NULL")


def _grouping_id(group_cols: tuple[str, ...]) -> int:
    """Return Spark's ``grouping_id`` for a grain: a bitmask with a bit set for each rolled-up column."""
    rollup_cols = ROLLUP_GRAINS["country_quarter"]
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(rollup_cols))
        if name not in group_cols
    )
