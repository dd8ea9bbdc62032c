"""The table dependency graph, and helpers for accessing tables by name."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from staranise.operators.snapshots import BATCH
from staranise.plans import intermediate, marts, staging
from staranise.sources.exports import ExportFolder
from staranise.sources.registry import SOURCES
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse, is_warehouse

RAW, STAGING, INTERMEDIATE, MARTS = LAYERS = ("raw", "staging", "intermediate", "marts")


@dataclass(frozen=True)
class Derivation:
    """Definition of a derived table. ``transform`` takes the input tables, or the SparkSession if there are none."""

    layer: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]


DERIVATIONS = {
    "stg_customers": Derivation(STAGING, staging.stage_customers, ("customers",)),
    "stg_providers": Derivation(STAGING, staging.stage_providers, ("providers",)),
    "stg_raw_materials": Derivation(
        STAGING, staging.stage_raw_materials, ("raw_materials",)
    ),
    "stg_ingredients": Derivation(STAGING, staging.stage_ingredients, ("ingredients",)),
    "stg_flavours": Derivation(STAGING, staging.stage_flavours, ("flavours",)),
    "stg_recipes": Derivation(STAGING, staging.stage_recipes, ("recipes",)),
    "stg_sales_transactions": Derivation(
        STAGING, staging.stage_sales, ("sales_transactions",)
    ),
    "int_customers": Derivation(
        INTERMEDIATE, intermediate.latest_customers, ("stg_customers",)
    ),
    "int_providers": Derivation(
        INTERMEDIATE, intermediate.latest_providers, ("stg_providers",)
    ),
    "int_flavours_scd2": Derivation(
        INTERMEDIATE, intermediate.flavour_versions, ("stg_flavours",)
    ),
    "int_recipes": Derivation(
        INTERMEDIATE, intermediate.keyed_recipes, ("stg_recipes",)
    ),
    "dim_customers": Derivation(MARTS, marts.customer_dimension, ("int_customers",)),
    "dim_providers": Derivation(MARTS, marts.provider_dimension, ("int_providers",)),
    "dim_raw_materials": Derivation(
        MARTS, marts.raw_material_dimension, ("stg_raw_materials",)
    ),
    "dim_ingredients": Derivation(
        MARTS, marts.ingredient_dimension, ("stg_ingredients",)
    ),
    "dim_flavours": Derivation(MARTS, marts.flavour_dimension, ("int_flavours_scd2",)),
    "dim_recipes": Derivation(MARTS, marts.recipe_dimension, ("int_recipes",)),
    "dim_date": Derivation(MARTS, marts.date_dimension, ()),
    "fct_sales_transactions": Derivation(
        MARTS, marts.sales_fact, ("stg_sales_transactions",)
    ),
    "fct_provider_inventory": Derivation(
        MARTS, marts.inventory_fact, ("stg_ingredients", "int_providers")
    ),
    "fct_recipe_composition": Derivation(
        MARTS, marts.composition_fact, ("int_recipes",)
    ),
}

LAYER_BY_TABLE = {
    **dict.fromkeys(SOURCES, RAW),
    **{name: derivation.layer for name, derivation in DERIVATIONS.items()},
}

# Sales partitions are written without a shuffle. Batches are chronological, so a task that reads one batch writes
# most of its rows to a single quarter, and output file sizes track the input split sizes.
PARTITION_COLUMNS = {
    "sales_transactions": (BATCH,),
    "stg_sales_transactions": (BATCH,),
    "fct_sales_transactions": (marts.SALES_PARTITION,),
}

PRIMARY_KEYS = {
    "dim_customers": "customer_id",
    "dim_providers": "provider_id",
    "dim_raw_materials": "raw_material_id",
    "dim_ingredients": "ingredient_id",
    "dim_flavours": "flavour_scd_key",
    "dim_recipes": "recipe_key",
    "dim_date": "date_key",
    "fct_sales_transactions": "transaction_id",
    "fct_provider_inventory": "ingredient_id",
    "fct_recipe_composition": "recipe_key",
}

# Returns the DataFrame for a warehouse table name.
TableReader = Callable[[str], DataFrame]


def list_layer_tables(layer: str) -> list[str]:
    """Return the names of the tables in a layer."""
    return [
        name for name, table_layer in LAYER_BY_TABLE.items() if table_layer == layer
    ]


def resolve_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named tables and their transitive dependencies in topological order."""
    required_tables = set(names)
    for name in reversed(DERIVATIONS):
        if name in required_tables:
            required_tables.update(DERIVATIONS[name].inputs)
    return [name for name in LAYER_BY_TABLE if name in required_tables]


def get_model_table(warehouse: Warehouse, name: str) -> Table:
    """Return a handle to the named table in its layer's namespace."""
    return warehouse.table(LAYER_BY_TABLE[name], name)


def derive(spark: SparkSession, name: str, tables: TableReader) -> DataFrame:
    """Compute a table from its direct inputs."""
    derivation = DERIVATIONS[name]
    return (
        derivation.transform(*map(tables, derivation.inputs))
        if derivation.inputs
        else derivation.transform(spark)
    )


def open_stored_tables(warehouse: Warehouse) -> TableReader:
    """The tables as a build has stored them, without any undeclared columns that the raw ones keep."""

    def read_table(name: str) -> DataFrame:
        df = get_model_table(warehouse, name).read()
        return df.select(*SOURCES[name].columns) if name in SOURCES else df

    return read_table


def open_derived_tables(
    spark: SparkSession, read_raw_table: TableReader
) -> TableReader:
    """Return a reader of lazy views over the raw tables. Nothing is persisted, and unused columns are pruned."""

    @cache
    def get_view(name: str) -> DataFrame:
        return (
            read_raw_table(name) if name in SOURCES else derive(spark, name, get_view)
        )

    return get_view


def open_tables(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for ``data_dir``: stored tables if it is a warehouse, otherwise views over its exports."""
    if is_warehouse(spark, data_dir):
        return open_stored_tables(Warehouse(spark, data_dir))
    exports = ExportFolder(spark, data_dir)
    return open_derived_tables(spark, lambda name: exports.read(SOURCES[name]))
