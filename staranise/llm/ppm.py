"""Byte-level prediction by partial matching (PPM), using escape method C with exclusion and a static model.

See Moffat, "Implementing the PPM data compression scheme" (1990). A byte string is packed into one integer: a
sentinel 1 bit followed by the bytes. An n-gram is a context plus the next byte, so ``gram >> 8`` is its context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staranise.llm.blocks import BLOCK_BYTES, flat_bytes

# The highest order whose n-grams, including the sentinel bit, fit in a signed 64-bit integer.
MAX_SUPPORTED_ORDER = 6


@dataclass(frozen=True)
class ContextTree:
    """PPM context tree for one language, stored level by level from order 0 to ``max_order``.

    Attributes:
        max_order: Maximum context length in bytes.
        grams: Observed n-grams, sorted in ascending order.
        gram_bits: Cost in bits of encoding each n-gram's last byte in its context.
        contexts: Tree nodes, sorted in ascending order. Dropping a node's oldest byte gives its parent.
        escape_bits: Cost in bits of escaping to the parent, minus the bits saved by excluding this node's symbols.
    """

    max_order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, longest_grams: np.ndarray, counts: np.ndarray, max_order: int
    ) -> "ContextTree":
        """Build the tree from counts of the ``gram_windows`` n-grams, summing them to get lower-order counts."""
        levels = []
        parent_grams, parent_probs = None, None
        for length in range(1, max_order + 2):
            long_enough = longest_grams >= 1 << 8 * length
            grams, gram_idx = np.unique(
                _last_bytes(longest_grams[long_enough], length), return_inverse=True
            )
            gram_counts = np.bincount(gram_idx, counts[long_enough])
            contexts, context_idx, escapes = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, gram_counts) + escapes
            if parent_grams is None:
                excluded_mass = escapes / 256
            else:
                parent_idx = np.searchsorted(
                    parent_grams, _last_bytes(grams, length - 1)
                )
                excluded_mass = np.bincount(context_idx, parent_probs[parent_idx])
            probs = gram_counts / totals[context_idx]
            levels.append(
                (
                    grams,
                    -np.log2(probs),
                    contexts,
                    np.log2(totals / escapes * (1 - excluded_mass)),
                )
            )
            parent_grams, parent_probs = grams, probs
        return cls(max_order, *map(np.concatenate, zip(*levels)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, including any escapes to shorter contexts."""
        bits = np.zeros(len(grams))
        uncoded = np.ones(len(grams), bool)
        for length in range(self.max_order + 1, 0, -1):
            pending = np.flatnonzero(uncoded & (grams >= 1 << 8 * length))
            suffixes = _last_bytes(grams[pending], length)
            coded, positions = _find_in_sorted(self.grams, suffixes)
            bits[pending[coded]] += self.gram_bits[positions]
            uncoded[pending[coded]] = False
            escaped, positions = _find_in_sorted(self.contexts, suffixes[~coded] >> 8)
            bits[pending[~coded][escaped]] += self.escape_bits[positions]
        return bits + 8 * uncoded


def gram_windows(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the longest n-gram ending at each byte, in bounded windows, with window-relative text offsets."""
    data, offsets = flat_bytes(texts)
    padded = np.concatenate((np.zeros(7, np.uint8), data))
    for start in range(0, len(data), 2 * BLOCK_BYTES):
        end = min(start + 2 * BLOCK_BYTES, len(data))
        packed_bytes = np.ndarray(
            end - start, ">i8", padded, offset=start, strides=1
        ).astype(np.int64)
        grams = _last_bytes(packed_bytes, max_order + 1)
        for length in range(1, max_order + 1):
            prefix_idx = offsets[:-1] + length - 1
            prefix_idx = (
                prefix_idx[
                    (prefix_idx < offsets[1:])
                    & (prefix_idx >= start)
                    & (prefix_idx < end)
                ]
                - start
            )
            grams[prefix_idx] = _last_bytes(grams[prefix_idx], length)
        yield grams, np.clip(offsets, start, end) - start


def code_lengths(trees: Sequence[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return each text's code length in bits under each tree, scoring each distinct n-gram once per window."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, offsets in gram_windows(texts, trees[0].max_order):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        gram_idx = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct_grams)
        non_empty = np.flatnonzero(np.diff(offsets))
        gram_bits = np.empty(len(distinct_grams))
        for tree_idx, tree in enumerate(trees):
            gram_bits[sort_order] = tree.bits(distinct_grams[sort_order])
            bits[non_empty, tree_idx] += np.add.reduceat(
                gram_bits.take(gram_idx), offsets[non_empty]
            )
    return bits


def _last_bytes(packed: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return (packed & (sentinel - 1)) | sentinel


def _find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the targets found in ``sorted_values`` and the positions of the matches."""
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    found = sorted_values[positions] == targets
    return found, positions[found]
