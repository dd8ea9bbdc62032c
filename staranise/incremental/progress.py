"""Track which export batches have been loaded into a table, and their row counts."""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staranise.operators.snapshots import BATCH
from staranise.storage import files
from staranise.storage.table import Table


class IncompleteSourceError(ValueError):
    """Raised when the source is missing previously loaded rows, so an update would lose data."""


class ProcessedBatch(NamedTuple):
    """Metadata for a processed batch: its total row count and optional per-partition row counts."""

    rows: int
    partitions: Sequence[tuple[int | None, int]] = ()


class BatchProgress:
    """Track which source batches have been loaded into a table and which are pending.

    The batch log is stored in the table's directory, so replacing the table resets it. A missing log does not
    imply an empty table; it means that all batches are pending.

    Attributes:
        offered: Source row counts, keyed by batch number.
        taken: Metadata for processed batches, keyed by batch number.
        highest: The latest batch number in the source, or None if the source is empty.

    Raises:
        IncompleteSourceError: If a source batch has fewer rows than when it was last processed.
    """

    def __init__(self, table: Table, source: DataFrame) -> None:
        self._table, self._source = table, source
        self.offered: dict[int, int] = dict(
            source.dropna(subset=[BATCH]).groupBy(BATCH).count().collect()
        )
        self.highest = max(self.offered, default=None)
        self.taken: dict[int, ProcessedBatch] = {}
        if table.exists() and (
            log_files := files.list_names(table.spark, self._folder)
        ):
            latest_log = json.loads(
                files.read_text(table.spark, f"{self._folder}/{log_files[-1]}")
            )
            self.taken = {
                int(batch): ProcessedBatch(*entry)
                for batch, entry in latest_log.items()
            }
        self.require(batch for batch in self.taken if batch in self.offered)

    @property
    def earlier(self) -> list[int]:
        """All source batch numbers except the latest, in ascending order."""
        return sorted(self.offered)[:-1]

    @property
    def pending(self) -> list[int]:
        """Batches that are new or have gained rows, including late arrivals. Always includes the latest batch."""
        unchanged = {
            batch
            for batch, processed in self.taken.items()
            if processed.rows == self.offered.get(batch)
        }
        return sorted(
            batch
            for batch in self.offered
            if batch not in unchanged or batch == self.highest
        )

    def rows(self, batches: Collection[int]) -> DataFrame:
        """Return the source rows for the given batches."""
        return self._source.filter(col(BATCH).isin(list(batches)))

    def require(self, batches: Iterable[int]) -> None:
        """Validate that the source still has at least the recorded row count for each given processed batch."""
        if incomplete := sorted(
            batch
            for batch in batches
            if self.offered.get(batch, 0) < self.taken[batch].rows
        ):
            raise IncompleteSourceError(
                f"updating {self._table.name} would lose stored rows: the source lacks all or part of batches {incomplete}"
            )

    def record(
        self,
        batches: Iterable[int],
        partition_counts: Mapping[int, Mapping[int | None, int]] | None = None,
    ) -> None:
        """Record the given batches as processed in the batch log, with their current source row counts."""
        for batch in batches:
            self.taken[batch] = ProcessedBatch(
                self.offered[batch],
                list(partition_counts[batch].items()) if partition_counts else (),
            )
        version = len(files.list_names(self._table.spark, self._folder))
        files.create_text_file(
            self._table.spark,
            f"{self._folder}/{version:08d}.json",
            json.dumps(self.taken),
        )

    @property
    def _folder(self) -> str:
        return f"{self._table.path}/_batches"
