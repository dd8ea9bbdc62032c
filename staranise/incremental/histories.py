"""Incremental SCD Type 2 updates that produce the same result as a full rebuild."""

from pyspark.sql import DataFrame

from staranise.incremental.progress import BatchProgress
from staranise.operators.history import HistorySpec
from staranise.operators.merge import create_history, merge_history
from staranise.storage.table import Table


def update_history(table: Table, snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge pending snapshots into the history table and return the merge actions.

    The first run initializes the table from all but the latest snapshot. Merging a new batch requires only the
    stored history. If a batch arrives late or gains rows, the history is replayed from that batch, so the source
    must also contain all subsequent batches.

    Raises:
        IncompleteSourceError: If the source is missing rows needed for the replay. Nothing is written.
    """
    progress = BatchProgress(table, snapshots)
    if not table.exists():
        create_history(table, progress.rows(progress.earlier), spec)
        progress.record(progress.earlier)

    start_batch = min(progress.pending, default=None)
    replay_batches = [
        batch
        for batch in {*progress.offered, *progress.taken}
        if start_batch is not None and batch >= start_batch
    ]
    progress.require(batch for batch in replay_batches if batch in progress.taken)
    actions = merge_history(table, progress.rows(replay_batches), spec, start_batch)
    progress.record(replay_batches)
    return actions
