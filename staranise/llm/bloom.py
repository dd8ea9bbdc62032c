"""Find candidate duplicate digests with two Bloom filters, without false negatives.

One filter tracks bits set at least once, the other bits set at least twice. Filter pairs merge in any order as
``twice = twice_a | twice_b | (once_a & once_b)``, so each task builds its own. The filters are sharded and merged
in parallel, and only the final twice-seen filter is broadcast. That filter is sparse, so it can be folded
(its two halves ORed together) several times before the false positive rate rises significantly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from staranise.llm.blocks import block_udf, flat_bytes, coalesce_batches, ship_package

SHARD_BYTES = 1 << 18
_SHARD_BITS = 8 * SHARD_BYTES

# These settings give a false positive rate of about 1%.
_BITS_PER_DIGEST = 12
_PROBES = 3

# The false positive rate is 4% for a shard folded to 1/8 of its size, and 28% at this minimum size.
_MIN_FOLDED_BYTES = SHARD_BYTES // 32

# Digests per partial filter. Large enough that each shuffled row carries many bits, even with thousands of shards.
_DIGEST_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class _Layout:
    """A layout of ``shards`` shards. Only the first ``built`` are built, each folded to ``folded_bytes`` bytes."""

    shards: int
    built: int
    folded_bytes: int

    @classmethod
    def fitting(cls, digests: int, max_bytes: int) -> "_Layout":
        """Size the filter for the given number of digests, folding only as much as needed to fit ``max_bytes``."""
        num_shards = math.ceil(digests * _BITS_PER_DIGEST / _SHARD_BITS)
        folded_bytes = SHARD_BYTES
        while (
            num_shards * folded_bytes > max_bytes and folded_bytes > _MIN_FOLDED_BYTES
        ):
            folded_bytes //= 2
        return cls(num_shards, min(num_shards, max_bytes // folded_bytes), folded_bytes)

    def positions(self, digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the digests that map to a built shard, and a row of bit positions for each of those."""
        hashes = (
            flat_bytes(digests)[0]
            .view(">u4")
            .reshape(len(digests), -1)[:, : 1 + _PROBES]
            .astype(np.int64)
        )
        shard_ids = hashes[:, :1] % self.shards
        is_covered = shard_ids[:, 0] < self.built
        return (
            is_covered,
            (shard_ids * _SHARD_BITS + hashes[:, 1:] % _SHARD_BITS)[is_covered],
        )


def find_duplicate_candidates(
    df: DataFrame, digest_column: str, max_filter_bytes: int
) -> DataFrame:
    """Return all rows with a duplicate digest, plus some false positives. The input rows are not shuffled.

    Args:
        df: The input, which should be materialized because it is scanned three times.
        digest_column: A binary column of uniformly distributed values with a fixed length, a multiple of 16 bytes.
        max_filter_bytes: Maximum broadcast size. The filter uses 1.5 bytes per row and can be folded down to 1/32
            of that. If it still does not fit, it covers only some digests and the rest are all treated as candidates.
    """
    layout = _Layout.fitting(df.count(), max_filter_bytes)
    if not layout.built:
        return df

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "shard": pa.array(key, pa.int32()),
                "twice": [_merge_filters(layout, batches)],
            }
        )

    ship_package(df.sparkSession)
    partial_filters = df.select(digest_column).mapInArrow(
        partial(_build_partial_filters, layout), "shard int, once binary, twice binary"
    )
    merged_filters = partial_filters.groupBy("shard").applyInArrow(
        merge_shard, "shard int, twice binary"
    )
    twice_seen = np.zeros((layout.built, layout.folded_bytes), np.uint8)
    for shard_id, bitmap in merged_filters.collect():
        twice_seen[shard_id] = np.frombuffer(bitmap, np.uint8)

    filter_bc = df.sparkSession.sparkContext.broadcast(twice_seen)
    return df.filter(
        block_udf(partial(_probe_filter, layout, filter_bc), "suspected boolean")(
            digest_column
        )["suspected"]
    )


def _build_partial_filters(
    layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build both filters per shard for one partition. They are sparse, so they are serialized as set-bit positions."""
    for (digests,) in coalesce_batches(batches, _DIGEST_BATCH_SIZE):
        positions, counts = np.unique(layout.positions(digests)[1], return_counts=True)
        shard_ids, starts = np.unique(positions // _SHARD_BITS, return_index=True)
        once = np.split((positions % _SHARD_BITS).astype(np.uint32), starts)[1:]
        twice = [
            bits[is_repeated]
            for bits, is_repeated in zip(once, np.split(counts > 1, starts)[1:])
        ]
        yield pa.record_batch(
            {
                "shard": pa.array(shard_ids, pa.int32()),
                "once": pa.array([bits.tobytes() for bits in once], pa.binary()),
                "twice": pa.array([bits.tobytes() for bits in twice], pa.binary()),
            }
        )


def _merge_filters(layout: _Layout, batches: Iterator[pa.RecordBatch]) -> bytes:
    """Merge one shard's partial filters and return its folded twice-seen filter."""
    once_seen, twice_seen = np.zeros((2, _SHARD_BITS), bool)
    for batch in batches:
        for once, twice in zip(batch["once"].to_pylist(), batch["twice"].to_pylist()):
            bits = np.frombuffer(once, np.uint32)
            twice_seen[bits[once_seen[bits]]] = True
            twice_seen[np.frombuffer(twice, np.uint32)] = True
            once_seen[bits] = True
    segments = np.packbits(twice_seen, bitorder="little").reshape(
        -1, layout.folded_bytes
    )
    return np.bitwise_or.reduce(segments).tobytes()


def _probe_filter(
    layout: _Layout, twice_seen: Broadcast, digests: pa.Array
) -> list[np.ndarray]:
    is_covered, positions = layout.positions(digests)
    probed_bytes = twice_seen.value[
        positions // _SHARD_BITS, (positions >> 3) % layout.folded_bytes
    ]
    is_candidate = ~is_covered
    is_candidate[is_covered] = ((probed_bytes >> (positions & 7)) & 1).all(axis=1)
    return [is_candidate]
