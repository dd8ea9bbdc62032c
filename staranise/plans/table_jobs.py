"""Jobs that overwrite a single warehouse table and return its persisted rows.

Each job takes a Spark session, a data directory and an optional target warehouse. Downstream layers of that
warehouse are considered stale afterwards, so a resumed build refreshes them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staranise.plans.build import write_tables
from staranise.plans.model import derive, get_model_table, open_tables
from staranise.storage.warehouse import Warehouse


def refresh_table(
    spark: SparkSession, data_dir: str, table_name: str, into: Warehouse | None = None
) -> DataFrame:
    """Rebuild and overwrite the given table without persisting intermediate upstream tables."""
    warehouse = into or Warehouse.fresh(spark, table_name)
    write_tables(
        warehouse,
        [table_name],
        partial(derive, spark, tables=open_tables(spark, data_dir)),
    )
    return get_model_table(warehouse, table_name).read()


def stg_customers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage customer snapshots: trim values, rename columns and keep all rows from all batches."""
    return refresh_table(spark, data_dir, "stg_customers", into)


def stg_providers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage provider snapshots: trim values, rename columns and keep all rows from all batches."""
    return refresh_table(spark, data_dir, "stg_providers", into)


def stg_raw_materials(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage the raw material catalogue."""
    return refresh_table(spark, data_dir, "stg_raw_materials", into)


def stg_ingredients(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage ingredients, parsing mixed-format export dates."""
    return refresh_table(spark, data_dir, "stg_ingredients", into)


def stg_flavours(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage flavour snapshots: trim values, rename columns and keep all rows from all batches."""
    return refresh_table(spark, data_dir, "stg_flavours", into)


def stg_recipes(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage recipes, converting blank heat processes to null."""
    return refresh_table(spark, data_dir, "stg_recipes", into)


def stg_sales_transactions(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Stage sales, trimming location fields and uppercasing the country."""
    return refresh_table(spark, data_dir, "stg_sales_transactions", into)


def int_customers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Deduplicate customers, keeping the latest record by batch number, then export date."""
    return refresh_table(spark, data_dir, "int_customers", into)


def int_providers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Deduplicate providers, keeping the latest record by batch number, then export date."""
    return refresh_table(spark, data_dir, "int_providers", into)


def int_flavours_scd2(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build SCD Type 2 versions from flavour batches 1 and 2, each tagged with its source batch."""
    return refresh_table(spark, data_dir, "int_flavours_scd2", into)


def int_recipes(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Add a surrogate key and the sum of the ratios to each recipe row."""
    return refresh_table(spark, data_dir, "int_recipes", into)


def dim_customers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension from each customer's latest exported row."""
    return refresh_table(spark, data_dir, "dim_customers", into)


def dim_providers(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the provider dimension from each provider's latest exported row."""
    return refresh_table(spark, data_dir, "dim_providers", into)


def dim_raw_materials(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the raw material dimension."""
    return refresh_table(spark, data_dir, "dim_raw_materials", into)


def dim_ingredients(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the ingredient dimension, including each ingredient's stock value."""
    return refresh_table(spark, data_dir, "dim_ingredients", into)


def dim_flavours(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 flavour dimension, tracking description changes from batch 1 to batch 2."""
    return refresh_table(spark, data_dir, "dim_flavours", into)


def dim_recipes(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the recipe header dimension, keyed by recipe and batch."""
    return refresh_table(spark, data_dir, "dim_recipes", into)


def dim_date(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension, with one row per day of the reporting calendar."""
    return refresh_table(spark, data_dir, "dim_date", into)


def fct_sales_transactions(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the sales fact table, partitioned by quarter."""
    return refresh_table(spark, data_dir, "fct_sales_transactions", into)


def fct_provider_inventory(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the inventory fact table, enriching stock values with the latest provider attributes."""
    return refresh_table(spark, data_dir, "fct_provider_inventory", into)


def fct_recipe_composition(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the composition fact table, with the component proportions of each recipe row."""
    return refresh_table(spark, data_dir, "fct_recipe_composition", into)
