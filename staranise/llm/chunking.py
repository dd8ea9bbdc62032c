"""Content-defined chunking of texts with a gear rolling hash.

A chunk boundary is placed before the word with the minimum hash in each sliding window of ``max_words`` words.
Boundaries depend only on local content, so an insertion affects only nearby ones. Splitting at local minima, rather
than wherever the hash matches a mask, bounds chunk length without forced boundaries, which would shift after edits.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from staranise.llm.blocks import flat_bytes

# One pseudo-random number per byte value. The hash is 16 bits wide, so a byte is shifted out after 16 steps.
GEAR = np.array(
    [xxhash.xxh64_intdigest(bytes([value])) & 0xFFFF for value in range(256)], np.uint16
)
GEAR_WINDOW = 16

# UTF-8 lead byte range for kana and Chinese characters. They are written without spaces, so each counts as a word.
_FIRST_IDEOGRAPH_BYTE = 0xE3
_LAST_IDEOGRAPH_BYTE = 0xE9


class Chunks(NamedTuple):
    """Ordered chunks for a batch of texts. The chunks of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: list[bytes]


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks.

    Attributes:
        min_words: Minimum chunk length. Shorter chunks extend into a neighbour, since short phrases repeat by chance.
        max_words: Maximum chunk length. The average distance between boundaries is half of this.
    """

    min_words: int = 16
    max_words: int = 21

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError("chunk sizes must satisfy 1 <= min_words <= max_words")

    @property
    def sure_words(self) -> int:
        """The passage length, in words, that guarantees two occurrences share a chunk regardless of context."""
        return GEAR_WINDOW // 2 + 2 * self.max_words

    def chunks(self, texts: pa.Array) -> Chunks:
        """Return each chunk's byte span and 128-bit digest. Texts shorter than ``min_words`` produce no chunks."""
        data, offsets = flat_bytes(texts)
        word_starts = _word_starts(data, offsets)
        word_bounds = np.searchsorted(word_starts, offsets)
        word_text_ids = np.repeat(np.arange(len(texts)), np.diff(word_bounds))

        is_boundary = np.diff(word_text_ids, prepend=-1) > 0
        is_boundary[
            _window_minima(
                gear_hashes(data, word_starts, offsets[word_text_ids]),
                word_text_ids,
                self.max_words,
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_text_ids = word_text_ids[boundaries]

        next_boundaries = np.append(boundaries[1:], len(word_starts))
        end_words = np.minimum(
            np.maximum(next_boundaries, boundaries + self.min_words),
            word_bounds[chunk_text_ids + 1],
        )
        start_words = np.minimum(boundaries, end_words - self.min_words)
        # Short chunks at the end of a text extend backwards to the same span, so deduplicate them.
        is_distinct = (np.diff(start_words, prepend=-1) != 0) | (
            np.diff(end_words, prepend=-1) != 0
        )
        keep_mask = is_distinct & (start_words >= word_bounds[chunk_text_ids])
        chunk_text_ids = chunk_text_ids[keep_mask]
        starts = word_starts[start_words[keep_mask]]
        ends = np.minimum(
            np.append(word_starts, len(data))[end_words[keep_mask]],
            offsets[chunk_text_ids + 1],
        )

        content = data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        digests = [
            xxhash.xxh3_128_digest(content[start:end].rstrip()) for start, end in spans
        ]
        bounds = np.searchsorted(chunk_text_ids, np.arange(len(texts) + 1))
        return Chunks(
            bounds,
            starts - offsets[chunk_text_ids],
            ends - offsets[chunk_text_ids],
            digests,
        )


def gear_hashes(
    data: np.ndarray, positions: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + GEAR[byte]`` from the start of a text up to each position."""
    hashes = np.zeros(len(data) + 1, np.uint16)
    hashes[1:] = GEAR[data]
    stride = 1
    while stride < GEAR_WINDOW:
        hashes[stride:] += hashes[:-stride] << stride
        stride *= 2
    from_previous_text = hashes[text_starts].astype(np.int64) << np.minimum(
        positions - text_starts, GEAR_WINDOW
    )
    return hashes[positions] - from_previous_text.astype(np.uint16)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_separator = np.concatenate(([True], is_space))
    follows_separator[offsets] = True
    is_ideograph = (data >= _FIRST_IDEOGRAPH_BYTE) & (data <= _LAST_IDEOGRAPH_BYTE)
    return np.flatnonzero((follows_separator[:-1] & ~is_space) | is_ideograph)


def _window_minima(
    hashes: np.ndarray, text_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window that lies within a single text."""
    if len(hashes) < window_size:
        return np.empty(0, np.int64)
    minima = (hashes.astype(np.int64) << 32) | np.arange(len(hashes))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima[text_ids[: len(minima)] == text_ids[window_size - 1 :]] & 0xFFFFFFFF
