"""Marts layer: the dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, quarter, try_divide, year

from staranise.functions.dates import year_quarter
from staranise.functions.numbers import round_half_away
from staranise.operators.calendar import calendar
from staranise.operators.history import SOURCE_BATCH
from staranise.operators.lookup import join_dimension
from staranise.operators.snapshots import EXPORT_ORDER
from staranise.plans.intermediate import COMPONENT_COLUMNS
from staranise.plans.rules import CALENDAR_END, CALENDAR_START, COMPONENTS

SALES_PARTITION = "transaction_year_quarter"


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per customer."""
    return customers.select(
        "customer_id", "customer_name", "customer_city", "customer_country"
    )


def provider_dimension(providers: DataFrame) -> DataFrame:
    """Build the provider dimension, with one row per provider."""
    return providers.select(
        "provider_id", "provider_name", "provider_city", "provider_country"
    )


def raw_material_dimension(staged: DataFrame) -> DataFrame:
    """Build the raw material dimension. It is not deduplicated, so duplicate ids fail the primary key check."""
    return staged.select("raw_material_id", "raw_material_name")


def ingredient_dimension(staged: DataFrame) -> DataFrame:
    """Return every ingredient row with its stock value and provider id, even if the provider is unknown."""
    stock_value = round_half_away(col("weight_in_grams") * col("cost_per_gram"), 2)
    return staged.select(
        "ingredient_id",
        "ingredient_name",
        "chemical_formula",
        "weight_in_grams",
        "cost_per_gram",
        stock_value.alias("total_ingredient_value"),
        "provider_id",
    )


def flavour_dimension(versions: DataFrame) -> DataFrame:
    """Return one row per flavour version. Facts use the natural key, so join them to :func:`get_current_flavours`."""
    return versions.drop(SOURCE_BATCH)


def get_current_flavours(dimension_df: DataFrame) -> DataFrame:
    """Return the current version of each flavour, so that facts can be joined without fan-out."""
    return dimension_df.filter("is_current").drop(
        "valid_from", "valid_to", "is_current"
    )


def recipe_dimension(recipes: DataFrame) -> DataFrame:
    """Build the recipe dimension from the header attributes of every recipe row."""
    return recipes.select(
        "recipe_key", "recipe_id", "heat_process", "yield_percentage", "batch_number"
    )


def date_dimension(spark: SparkSession) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting calendar."""
    return calendar(spark, CALENDAR_START, CALENDAR_END)


def sales_fact(staged: DataFrame) -> DataFrame:
    """Return every sales row with its transaction year and quarter."""
    return staged.drop(*EXPORT_ORDER).withColumns(
        {
            "transaction_year": year("transaction_date"),
            "transaction_quarter": quarter("transaction_date"),
            SALES_PARTITION: year_quarter("transaction_date"),
        }
    )


def inventory_fact(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Left join ingredients to providers. All provider columns, including the id, are null for unmatched rows."""
    providers_df = provider_dimension(providers).withColumn(
        "known_id", col("provider_id")
    )
    joined_df = join_dimension(
        ingredient_dimension(staged), providers_df, "provider_id"
    )
    return joined_df.withColumn("provider_id", col("known_id")).drop("known_id")


def composition_fact(recipes: DataFrame) -> DataFrame:
    """Return every recipe row with each component's fraction of the total, rounded to four decimal places."""
    share_columns = [
        round_half_away(try_divide(f"{component}_ratio", "total_ratio"), 4).alias(
            f"{component}_pct"
        )
        for component in COMPONENTS
    ]
    return recipes.select(
        "recipe_key",
        "recipe_id",
        *COMPONENT_COLUMNS,
        "total_ratio",
        *share_columns,
        "heat_process",
        "yield_percentage",
        "batch_number",
    )
