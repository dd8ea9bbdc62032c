"""Row-level sales validation and quarantine of invalid records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from staranise.functions.logic import any_of, is_true, matching_labels
from staranise.operators.lookup import (
    fits_broadcast,
    join_dimensions,
    build_membership_dimension,
)
from staranise.parallel import run_concurrently
from staranise.plans.marts import get_current_flavours
from staranise.plans.model import open_tables
from staranise.plans.rules import (
    AMOUNT_NOT_NEGATIVE,
    IN_CALENDAR,
    QUANTITY_NOT_NEGATIVE,
)
from staranise.storage.scratch import materialize
from staranise.storage.warehouse import Warehouse


def split_sales(
    sales: DataFrame, customers: DataFrame, flavours: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split sales into valid and invalid rows. Invalid rows list their failed rules in ``reasons``.

    Zero and null amounts and quantities are allowed. All rows with a duplicate ID are flagged, since there is
    no way to determine which one is correct.

    Sales are joined only to the invalid keys, which are far fewer than the dimension members, so the sales
    usually need no shuffle. If a shuffle is required, the join is materialized once and reused for both outputs.
    """
    id_counts = sales.groupBy("transaction_id").count()
    invalid_keys = {
        "transaction_id": id_counts.filter("count > 1").selectExpr(
            "transaction_id", "true AS repeated_id"
        ),
        "customer_id": build_membership_dimension(
            sales, "customer_id", "no_customer"
        ).join(customers, "customer_id", "left_anti"),
        "flavour_id": build_membership_dimension(
            sales, "flavour_id", "no_flavour"
        ).join(flavours, "flavour_id", "left_anti"),
    }
    materialized_keys = run_concurrently(
        sales.sparkSession,
        [partial(materialize, df, "offenders") for df in invalid_keys.values()],
    )
    flagged_sales = join_dimensions(sales, dict(zip(invalid_keys, materialized_keys)))
    if not all(map(fits_broadcast, materialized_keys)):
        flagged_sales = materialize(flagged_sales, "marked_sales")

    failure_conditions = {
        "null_id": isnull("transaction_id"),
        "repeated_id": col("repeated_id"),
        "unknown_customer": isnull("customer_id") | col("no_customer"),
        "unknown_flavour": isnull("flavour_id") | col("no_flavour"),
        "date_not_in_calendar": ~is_true(IN_CALENDAR.kept()),
        "negative_amount": AMOUNT_NOT_NEGATIVE.broken(),
        "negative_quantity": QUANTITY_NOT_NEGATIVE.broken(),
    }
    is_invalid = is_true(any_of(failure_conditions.values()))
    invalid_sales = flagged_sales.filter(is_invalid).select(
        *sales.columns, matching_labels(failure_conditions).alias("reasons")
    )
    return flagged_sales.filter(~is_invalid).select(*sales.columns), invalid_sales


def sales_quarantine(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Split sales into validated and quarantine tables, and return the quarantined rows with failure reasons."""
    warehouse = into or Warehouse.fresh(spark, "sales_quarantine")
    tables = open_tables(spark, data_dir)
    valid_sales, invalid_sales = split_sales(
        tables("stg_sales_transactions"),
        tables("dim_customers"),
        get_current_flavours(tables("dim_flavours")),
    )
    validated_table = warehouse.table("validated", "sales")
    quarantine_table = warehouse.table("quarantine", "sales")
    run_concurrently(
        spark,
        [
            partial(validated_table.replace, valid_sales),
            partial(quarantine_table.replace, invalid_sales),
        ],
    )
    return quarantine_table.read().select(
        "transaction_id",
        "customer_id",
        "flavour_id",
        "transaction_date",
        "quantity_liters",
        "amount_dollars",
        "batch_number",
        "reasons",
    )
