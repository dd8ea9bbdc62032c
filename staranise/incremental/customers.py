"""Incremental maintenance of the customer dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from staranise.incremental.histories import update_history
from staranise.ingest.loading import take_delivery
from staranise.ingest.records import LINEAGE_COLUMNS
from staranise.operators.buckets import PARTITION, Buckets
from staranise.operators.frames import union_all
from staranise.operators.merge import (
    read_merged,
    upsert_latest,
    read_with_merge_actions,
)
from staranise.operators.snapshots import BATCH, EXPORT_ORDER
from staranise.parallel import run_concurrently
from staranise.plans.model import open_tables
from staranise.plans.rules import CUSTOMER_ATTRIBUTES, CUSTOMER_HISTORY
from staranise.plans.staging import stage_customers
from staranise.sources.lines import read_landing_lines
from staranise.sources.registry import CUSTOMERS
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

PLACEHOLDER = "Unknown"


def upsert_customers(dimension: Table, staged: DataFrame) -> DataFrame:
    """Upsert staged rows into the dimension. Only name or location changes count as updates."""
    valid_rows = staged.dropna(subset=["customer_id", BATCH])
    return upsert_latest(
        dimension, valid_rows, "customer_id", EXPORT_ORDER, compared=CUSTOMER_ATTRIBUTES
    )


def add_placeholders(dimension: Table, sales: DataFrame) -> None:
    """Insert an inferred member for each customer referenced in ``sales`` but missing from the dimension.

    Inferred members have a null batch number, so the real customer record replaces them whenever it arrives.
    """
    existing = dimension.read()
    missing_ids = (
        sales.select("customer_id")
        .dropna()
        .distinct()
        .join(existing, "customer_id", "left_anti")
    )
    partition_expr = Buckets(dimension, "customer_id").placement()
    inferred = missing_ids.withColumns(
        {
            **dict.fromkeys(CUSTOMER_ATTRIBUTES, lit(PLACEHOLDER)),
            PARTITION: partition_expr,
        }
    )
    dimension.append(
        union_all([existing.limit(0), inferred]).hint("rebalance", PARTITION)
    )


def landed_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    into: Warehouse | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert customer landing files into the dimension and return each row with its merge action.

    The first run initializes the dimension from the snapshots. Rows are never deleted, and an older row never
    overwrites a newer one. Landing files are read from ``delivery_dir``, which defaults to ``data_dir``.
    """
    warehouse = into or Warehouse.fresh(spark, "customer_upsert")
    dimension = _customer_dimension_table(warehouse)

    def initialize_dimension() -> None:
        if not dimension.exists():
            upsert_customers(dimension, open_tables(spark, data_dir)("stg_customers"))

    parse_delivery = partial(
        take_delivery,
        warehouse,
        read_landing_lines(spark, delivery_dir or data_dir),
        CUSTOMERS,
    )
    incoming, _ = run_concurrently(spark, [parse_delivery, initialize_dimension])
    actions = upsert_customers(
        dimension, stage_customers(incoming.drop(*LINEAGE_COLUMNS))
    )
    return read_with_merge_actions(dimension, actions, untouched="unchanged")


def inferred_customer_members(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Add inferred members for late-arriving customers so that reports do not drop their sales."""
    tables = open_tables(spark, data_dir)
    sales = tables("stg_sales_transactions")
    dimension = _customer_dimension_table(
        into or Warehouse.fresh(spark, "inferred_members")
    )
    first_sales = sales.groupBy("customer_id").agg(
        F.min(BATCH).alias("first_sales_batch")
    )
    first_sales, _ = run_concurrently(
        spark,
        [
            partial(materialize, first_sales, "first_sales"),
            partial(upsert_customers, dimension, tables("stg_customers")),
        ],
    )
    add_placeholders(dimension, first_sales)
    members = read_merged(dimension).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, isnull(BATCH).alias("is_inferred")
    )
    return members.join(first_sales, "customer_id", "left")


def customer_history(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of customer names and locations, which the dimension itself overwrites."""
    table = (into or Warehouse.fresh(spark, "customer_history")).table(
        "incremental", "customer_history"
    )
    update_history(
        table, open_tables(spark, data_dir)("stg_customers"), CUSTOMER_HISTORY
    )
    return read_merged(table)


def _customer_dimension_table(warehouse: Warehouse) -> Table:
    return warehouse.table("incremental", "dim_customers")
