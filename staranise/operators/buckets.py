"""Hash-partitioned tables, where accessing a few keys touches only a few buckets regardless of table size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from staranise.functions.keys import hash_bucket
from staranise.storage.table import Table

PARTITION = "storage_partition"

ROWS_PER_BUCKET_SETTING = "spark.staranise.merge.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 2_000_000

# Above this average number of files per bucket, rebucketing uses a shuffle to compact them.
_MAX_FILES_PER_BUCKET = 32


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing for a table. The bucket count is stored with the table, so locating a key needs no scan."""

    table: Table
    key: str

    def create(self, df: DataFrame, approx_row_count: int) -> None:
        """Overwrite the table with ``df``, deriving the bucket count from ``approx_row_count``."""
        num_buckets = approx_row_count // self._rows_per_bucket + 1
        bucketed = df.withColumn(PARTITION, hash_bucket(num_buckets, self.key))
        self.table.replace(
            bucketed.hint("rebalance", PARTITION), [PARTITION], buckets=num_buckets
        )

    def placement(self) -> Column:
        """Return an expression that computes the bucket id from a row's key."""
        return hash_bucket(self.table.info().buckets, self.key).alias(PARTITION)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket ids for the keys in ``df``."""
        return distinct_partitions(df.select(self.placement()))

    def append(self, df: DataFrame, affected_buckets: Sequence[int]) -> None:
        """Append rows, all of which must belong to ``affected_buckets``."""
        self.table.append(
            df.withColumn(PARTITION, self.placement()).hint("rebalance", PARTITION),
            affected_buckets,
        )

    def grow_if_full(self, affected_buckets: Sequence[int]) -> None:
        """Rebucket above twice the target size. A full count runs only if the affected buckets are oversized."""
        max_rows_per_bucket = 2 * self._rows_per_bucket
        if self.table.read_partitions(
            affected_buckets
        ).count() > max_rows_per_bucket * len(affected_buckets):
            df = self.table.read()
            if (
                row_count := df.count()
            ) > max_rows_per_bucket * self.table.info().buckets:
                self._grow(df, row_count)

    def _grow(self, df: DataFrame, row_count: int) -> None:
        """Increase the bucket count. Using a multiple of the current count splits each bucket without a shuffle."""
        current_num_buckets = self.table.info().buckets
        if len(df.inputFiles()) > _MAX_FILES_PER_BUCKET * current_num_buckets:
            self.create(df, row_count)
            return
        num_buckets = current_num_buckets * math.ceil(
            row_count / self._rows_per_bucket / current_num_buckets
        )
        self.table.replace(
            df.withColumn(PARTITION, hash_bucket(num_buckets, self.key)),
            [PARTITION],
            buckets=num_buckets,
        )

    @property
    def _rows_per_bucket(self) -> int:
        return int(
            self.table.spark.conf.get(
                ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET)
            )
        )


def distinct_partitions(df: DataFrame) -> list[int]:
    """Return the distinct storage partition ids in ``df``."""
    return [row[PARTITION] for row in df.select(PARTITION).distinct().collect()]
