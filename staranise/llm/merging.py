"""BPE pair merging: merge the lowest-ranked adjacent pair, leftmost first, until no mergeable pairs remain."""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from staranise.llm.blocks import flat_bytes

# Pieces up to this length are merged in vectorized batches and cached. A full cache uses about 35 MB per worker.
_SHORT_PIECE_BYTES = 40
_CACHED_PIECES = 250_000

# Sentinel that terminates each row of parts and serves as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """Encodes pieces as token ids and caches the results for reuse. A token's rank is its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), np.int64)
        self._union_ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int32)
        # A piece in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        self._whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self._cache = dict(self._whole)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece, packed as 32-bit integers."""
        if len(self._cache) > len(self._whole) + _CACHED_PIECES:
            self._cache = dict(self._whole)
        cached_ids = list(map(self._cache.get, pieces))
        misses = [
            piece
            for piece, ids in zip(pieces, cached_ids)
            if ids is None and len(piece) <= _SHORT_PIECE_BYTES
        ]
        merged = dict(
            zip(misses, self._merge_side_by_side(pa.array(misses, pa.binary())))
        )
        self._cache.update(merged)
        return [
            ids or merged.get(piece) or self._merge_by_heap(piece)
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _merge_side_by_side(self, pieces: pa.Array) -> np.ndarray:
        """Vectorize merging by stacking pieces with equal part counts in a matrix that loses one column per merge."""
        data, offsets = flat_bytes(pieces)
        lengths = np.diff(offsets)
        results = np.empty(len(pieces), object)
        max_width = lengths.max(initial=0)
        indices = np.empty(0, int)
        parts = np.empty((0, max_width + 1), np.int32)
        pair_ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = np.full((len(new_indices), width + 1), _NO_RANK, np.int32)
            new_parts[:, :-1] = self._byte_ids[
                data[offsets[new_indices, None] + np.arange(width)]
            ]
            indices = np.concatenate((indices, new_indices))
            parts = np.concatenate((parts, new_parts))
            pair_ranks = np.concatenate(
                (pair_ranks, self._union_rank(new_parts[:, :-1], new_parts[:, 1:]))
            )

            merge_pos = pair_ranks.argmin(axis=1)
            min_rank = pair_ranks[np.arange(len(pair_ranks)), merge_pos]
            can_merge = min_rank != _NO_RANK
            results[indices[~can_merge]] = (
                parts[~can_merge, :-1].ravel().view(f"V{4 * width}").tolist()
            )
            indices = indices[can_merge]
            merge_pos = merge_pos[can_merge]
            min_rank = min_rank[can_merge]

            keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
            parts = parts[can_merge][keep_mask].reshape(len(indices), width)
            pair_ranks = pair_ranks[can_merge][keep_mask[:, :-1]].reshape(
                len(indices), width - 1
            )
            rows = np.arange(len(indices))
            parts[rows, merge_pos] = min_rank
            pair_ranks[rows, merge_pos] = self._union_rank(
                min_rank, parts[rows, merge_pos + 1]
            )
            # At position 0 the index wraps around to the sentinel, which never merges.
            pair_ranks[rows, merge_pos - 1] = self._union_rank(
                parts[rows, merge_pos - 1], min_rank
            )
        return results

    def _union_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._union_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Merge a single piece of any length in O(n log n) time."""
        ranks, size = self._ranks, len(piece)
        # Parts form a linked list indexed by start offset. A merged-away part gets end 0, invalidating its heap entries.
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        pairs = (
            (ranks.get(piece[start : start + 2]), start, start + 1, start + 2)
            for start in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := ranks.get(piece[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], start, end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return np.array(
            [ranks[piece[start:end]] for start, end in enumerate(ends) if end], np.int32
        ).tobytes()
