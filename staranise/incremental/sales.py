"""Incremental loading of sales batches into warehouse tables."""

from collections import Counter, defaultdict
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from staranise.functions.dates import parse_quarter_label, quarter_index, quarter_label
from staranise.functions.logic import is_true
from staranise.functions.numbers import sum_or_zero, to_cents, to_dollars
from staranise.incremental.progress import IncompleteSourceError, BatchProgress
from staranise.operators.frames import union_all
from staranise.operators.merge import upsert_latest, read_with_merge_actions
from staranise.operators.partitions import limit_partitions_per_task
from staranise.operators.snapshots import BATCH, EXPORT_ORDER
from staranise.parallel import run_concurrently
from staranise.plans.marts import SALES_PARTITION, sales_fact
from staranise.plans.model import get_model_table, open_tables
from staranise.storage.scratch import materialize
from staranise.storage.table import Table
from staranise.storage.warehouse import Warehouse

# Quarter indexes as returned by ``quarter_index``; None represents sales with a null date.
Quarters = Collection[int | None]


def merge_sales(table: Table, staged: DataFrame) -> DataFrame:
    """Upsert staged sales by transaction id, applying corrections and deduplicating re-sent rows.

    A transaction stays in the partition of its original batch. Corrections mostly affect recent sales, so a merge
    typically rewrites only a few recent partitions. Rows with a null id are ignored.
    """
    valid_df = staged.dropna(subset=["transaction_id"])
    return upsert_latest(
        table, valid_df, "transaction_id", EXPORT_ORDER, placement=col(BATCH)
    )


def sales_fact_merge(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Merge pending batches into the sales table and return each row with its merge action.

    Pending batches are the latest batch and any that arrived late or gained rows. The first run backfills earlier
    batches. Rows with a null transaction id cannot be matched and are quarantined, partitioned by batch.
    """
    warehouse = into or Warehouse.fresh(spark, "sales_merge")
    table = warehouse.table("incremental", "sales_transactions")
    quarantine = warehouse.table("quarantine", "sales_without_id")
    progress = BatchProgress(
        table, open_tables(spark, data_dir)("stg_sales_transactions")
    )

    def merge_batches(batches: list[int]) -> DataFrame:
        staged_df = progress.rows(batches)
        null_id_df = staged_df.filter("transaction_id IS NULL").hint("rebalance", BATCH)
        write_quarantine = partial(quarantine.replace_partitions, null_id_df, [BATCH])
        actions_df, _ = run_concurrently(
            spark, [partial(merge_sales, table, staged_df), write_quarantine]
        )
        progress.record(batches)
        return actions_df

    if not table.exists():
        merge_batches(progress.earlier)
    return read_with_merge_actions(
        table, merge_batches(progress.pending), untouched="kept"
    )


def sales_quarter_refresh(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Load pending batches into the sales fact table and report row counts and revenue per quarter.

    Pending batches are the latest batch and any that arrived late or gained rows. The first run backfills earlier
    batches.
    """
    fact_table = get_model_table(
        into or Warehouse.fresh(spark, "quarter_refresh"), "fct_sales_transactions"
    )
    progress = BatchProgress(
        fact_table, open_tables(spark, data_dir)("stg_sales_transactions")
    )
    if not fact_table.exists():
        backfill_df = progress.rows(progress.earlier)
        fact_table.replace(
            limit_partitions_per_task(sales_fact(backfill_df), SALES_PARTITION),
            [SALES_PARTITION],
        )
        progress.record(progress.earlier, _count_staged_rows_by_quarter(backfill_df))

    before_df = materialize(
        fact_table.read().groupBy(SALES_PARTITION).count(), "rows_before"
    )
    rewritten_quarters = refresh_quarters(fact_table, progress)
    after_df = fact_table.read().select(
        SALES_PARTITION, "amount_dollars", lit(True).alias("stored")
    )
    return (
        union_all([before_df, after_df])
        .groupBy(SALES_PARTITION)
        .agg(
            sum_or_zero("count").alias("rows_before"),
            count("stored").alias("rows_after"),
            to_dollars(sum_or_zero(to_cents("amount_dollars"))).alias("revenue"),
        )
        .withColumn("rewritten", is_true(_in_quarters(rewritten_quarters)))
    )


def refresh_quarters(fact_table: Table, progress: BatchProgress) -> Quarters:
    """Overwrite the quarter partitions affected by pending batches and return those quarters.

    Each partition is rebuilt from only the source batches with sales in that quarter, so the refresh is
    idempotent.

    Raises:
        IncompleteSourceError: If the source is missing sales already stored for these quarters. Nothing is written.
    """
    stored_counts = _count_stored_rows_by_quarter(fact_table)
    recorded_counts = {
        batch: Counter(dict(entry.partitions))
        for batch, entry in progress.taken.items()
    }
    if sum(recorded_counts.values(), Counter()) == stored_counts:
        staged_counts = _count_staged_rows_by_quarter(progress.rows(progress.pending))
        affected_quarters = set().union(*staged_counts.values())
    else:
        staged_counts = _count_staged_rows_by_quarter(progress.rows(progress.offered))
        affected_quarters = _find_stale_quarters(
            fact_table, progress, stored_counts, staged_counts
        )

    required_batches = [
        batch
        for batch, counts in (recorded_counts | staged_counts).items()
        if affected_quarters.intersection(counts)
    ]
    progress.require(batch for batch in required_batches if batch in progress.taken)
    rebuilt_df = sales_fact(progress.rows(required_batches)).filter(
        _in_quarters(affected_quarters)
    )
    fact_table.replace_partitions(
        limit_partitions_per_task(rebuilt_df, SALES_PARTITION), [SALES_PARTITION]
    )
    progress.record(staged_counts, staged_counts)
    return affected_quarters


def _find_stale_quarters(
    fact_table: Table,
    progress: BatchProgress,
    stored_counts: Counter,
    staged_counts: dict[int, Counter],
) -> set[int | None]:
    """Find the quarters to rewrite when the fact table and batch progress disagree, e.g. after a full build.

    A quarter is stale if it appears in the latest batch or its row count differs from the source. As a one-off
    check against data loss, the stored rows of these quarters are compared with the source rows.
    """
    source_counts = sum(staged_counts.values(), Counter())
    stale_quarters = {
        quarter
        for quarter, row_count in source_counts.items()
        if row_count != stored_counts[quarter]
    }
    stale_quarters.update(staged_counts.get(progress.highest, ()))

    fact_dfs = (fact_table.read(), sales_fact(progress.rows(progress.offered)))
    stored_hashes_df, source_hashes_df = (
        df.filter(_in_quarters(stale_quarters)).select(xxhash64("*")) for df in fact_dfs
    )
    if (
        stored_counts.keys() - source_counts.keys()
        or not stored_hashes_df.exceptAll(source_hashes_df).isEmpty()
    ):
        raise IncompleteSourceError(
            f"refreshing {fact_table.name} from these sales would lose stored rows"
        )
    return stale_quarters


def _count_stored_rows_by_quarter(fact_table: Table) -> Counter:
    """Count stored sales per quarter. Counts come from the Parquet footers, so no column data is scanned."""
    counts_df = fact_table.read().groupBy(SALES_PARTITION).count()
    return Counter(
        dict(counts_df.select(parse_quarter_label(SALES_PARTITION), "count").collect())
    )


def _count_staged_rows_by_quarter(staged: DataFrame) -> dict[int, Counter]:
    """Count staged sales per batch and quarter."""
    counts_by_batch = defaultdict(Counter)
    for batch, quarter, row_count in (
        staged.groupBy(BATCH, quarter_index("transaction_date")).count().collect()
    ):
        counts_by_batch[batch][quarter] = row_count
    return counts_by_batch


def _in_quarters(quarters: Quarters) -> Column:
    matches_quarter = col(SALES_PARTITION).isin(
        [quarter_label(lit(index)) for index in quarters if index is not None]
    )
    return (
        matches_quarter | isnull(SALES_PARTITION)
        if None in quarters
        else matches_quarter
    )
