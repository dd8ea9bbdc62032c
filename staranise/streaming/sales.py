"""Streaming feeds for sales transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, year
from pyspark.sql.streaming import DataStreamWriter

from staranise.operators.buckets import PARTITION, Buckets
from staranise.operators.lookup import join_dimension, build_membership_dimension
from staranise.operators.merge import append_unseen, apply_changes, read_merged
from staranise.operators.snapshots import EXPORT_ORDER
from staranise.parallel import run_concurrently
from staranise.plans.marts import SALES_PARTITION, sales_fact
from staranise.plans.model import open_tables
from staranise.plans.staging import stage_sales
from staranise.reports.measures import country, liters, revenue, sales_rows
from staranise.sources.registry import SALES
from staranise.storage.scratch import materialize
from staranise.storage.warehouse import Warehouse
from staranise.streaming.feeds import (
    MICRO_BATCH,
    NAMESPACE,
    Inbox,
    append_once,
    for_each_micro_batch,
)
from staranise.streaming.replay import replay

SALES_FACT = "fct_sales_transactions"
DISTINCT_SALES = "distinct_sales"
SALES_WITHOUT_ID = "sales_without_id"
DAILY_TOTALS = "daily_country_revenue"


def sales_fact_feed(
    warehouse: Warehouse, inbox: Inbox, customers: DataFrame
) -> DataStreamWriter:
    """Append each incoming sale to the live sales fact table, flagging whether its customer is known.

    The customer lookup is a snapshot taken when the feed starts.
    """
    table = warehouse.table(NAMESPACE, SALES_FACT)
    lookup_df = materialize(
        build_membership_dimension(customers, "customer_id", "customer_known"),
        "known_customers",
    )

    def write_batch(batch_df: DataFrame, micro_batch: int) -> None:
        flagged_df = join_dimension(batch_df, lookup_df, "customer_id").fillna(
            False, ["customer_known"]
        )
        append_once(table, flagged_df, micro_batch, [SALES_PARTITION])

    fact_df = sales_fact(stage_sales(inbox.read(warehouse.spark, SALES)))
    return for_each_micro_batch(warehouse, SALES_FACT, fact_df, write_batch)


def distinct_sales_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    """Deduplicate incoming sales. Corrections have different values and are kept as separate rows.

    Duplicates may arrive years apart, so streaming state could never be evicted. Rows are checked against the target
    table instead: duplicates share a transaction ID, so only the buckets for the micro-batch's IDs are compared.
    Rows without a transaction ID are quarantined.
    """
    buckets = Buckets(warehouse.table(NAMESPACE, DISTINCT_SALES), "transaction_id")
    quarantine_table = warehouse.table(NAMESPACE, SALES_WITHOUT_ID)

    def write_batch(batch_df: DataFrame, micro_batch: int) -> None:
        has_id = isnotnull("transaction_id")
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    append_unseen, buckets, batch_df.filter(has_id).drop(*EXPORT_ORDER)
                ),
                partial(
                    append_once, quarantine_table, batch_df.filter(~has_id), micro_batch
                ),
            ],
        )

    return for_each_micro_batch(
        warehouse, DISTINCT_SALES, inbox.read(warehouse.spark, SALES), write_batch
    )


def daily_totals_feed(warehouse: Warehouse, inbox: Inbox) -> DataStreamWriter:
    """Maintain sales totals per day and country, including arbitrarily late sales.

    Running totals are held in streaming state, one small row per day and country. Updated totals are
    upserted, so retrying a micro-batch is idempotent. The number of state partitions is fixed by the shuffle
    partition count of the feed's first run; a few are enough.
    """
    table = warehouse.table(NAMESPACE, DAILY_TOTALS)

    def write_batch(updates_df: DataFrame, _micro_batch: int) -> None:
        with_partition_df = updates_df.withColumn(PARTITION, year("transaction_date"))
        apply_changes(table, with_partition_df, ["transaction_date", "country"])

    sales_df = stage_sales(inbox.read(warehouse.spark, SALES)).dropna(
        subset=["transaction_date"]
    )
    totals_df = sales_df.groupBy("transaction_date", country()).agg(
        sales_rows(), liters(), revenue()
    )
    return for_each_micro_batch(
        warehouse, DAILY_TOTALS, totals_df, write_batch
    ).outputMode("update")


def stream_sales_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales into a new live fact table, across a restart, flagging those with unknown customers."""
    warehouse = Warehouse.fresh(spark, "live_sales")
    tables = open_tables(spark, data_dir)
    replay(
        tables(SALES.name),
        partial(sales_fact_feed, warehouse, customers=tables("dim_customers")),
    )
    return warehouse.table(NAMESPACE, SALES_FACT).read().drop(MICRO_BATCH)


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales, across a restart, dropping duplicates and keeping corrections."""
    warehouse = Warehouse.fresh(spark, "distinct_sales")
    replay(
        open_tables(spark, data_dir)(SALES.name),
        partial(distinct_sales_feed, warehouse),
    )
    return read_merged(warehouse.table(NAMESPACE, DISTINCT_SALES))


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales, across a restart, and aggregate them by day and country."""
    warehouse = Warehouse.fresh(spark, "daily_totals")
    replay(
        open_tables(spark, data_dir)(SALES.name), partial(daily_totals_feed, warehouse)
    )
    return read_merged(warehouse.table(NAMESPACE, DAILY_TOTALS))
