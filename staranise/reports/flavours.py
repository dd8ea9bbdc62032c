"""Flavour version history and point-in-time reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from staranise.operators.history import full_history, join_as_of
from staranise.plans.model import open_tables
from staranise.plans.rules import FLAVOUR_HISTORY


def flavour_description_history(
    spark: SparkSession, data_dir: str, flavour_id: int = 1
) -> DataFrame:
    """List one flavour's versions in the flavour dimension, numbered chronologically."""
    versions = open_tables(spark, data_dir)("dim_flavours").filter(
        col("flavour_id") == flavour_id
    )
    version_window = Window.partitionBy("flavour_id").orderBy(
        asc_nulls_last("valid_from"), "is_current"
    )
    return versions.select(
        row_number().over(version_window).alias("version_number"),
        "flavour_name",
        "flavour_description",
        "valid_from",
        "valid_to",
        "is_current",
    )


def sales_flavour_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the flavour version valid on its transaction date, using the full snapshot history."""
    tables = open_tables(spark, data_dir)
    history = full_history(tables("stg_flavours"), FLAVOUR_HISTORY)
    sales = tables("fct_sales_transactions")
    salt_columns = ("transaction_id", "transaction_date", "amount_dollars")
    return join_as_of(
        sales, history, FLAVOUR_HISTORY, "transaction_date", spread_by=salt_columns
    ).select(
        "transaction_id",
        "transaction_date",
        "flavour_id",
        "amount_dollars",
        "flavour_scd_key",
        "source_batch_number",
        "flavour_description",
        "is_current",
    )
