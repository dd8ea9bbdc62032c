"""Near-duplicate document detection using SimHash fingerprints."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, min_by, to_json
from xxhash import xxh64_intdigest

from staranise.llm.anchors import HammingCode, find_close_pairs
from staranise.llm.blocks import BLOCK_BYTES, block_udf, to_utf8_bytes
from staranise.llm.classes import with_component_minimum
from staranise.llm.rows import document_key, pack_rows, unpack_rows
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

# Matches the seed of Spark's built-in xxhash64, so that fingerprints can be reproduced in SQL.
HASH_SEED = 42

_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return block_udf(partial(_fingerprints, shingle_words), "fingerprint bigint")(
        to_utf8_bytes(text)
    )["fingerprint"]


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    code: HammingCode | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons. Null and empty texts
    share fingerprint 0, which is matched like any other. Every row gets a result, and duplicate rows get the same
    one. Null ids sort last. Sharing an id is not enough to link two rows.

    Returns:
        The id column; ``fingerprint`` as 16 hex digits; ``component_id``, the lowest id in the component; ``kept``,
        whether this is the component's first document; and ``document_key``. Other columns are not read.
    """
    key = document_key(id_column, text_column).alias("document_key")
    hashed = materialize(
        docs.select(key, fingerprint(text_column, shingle_words).alias("fingerprint")),
        "simhashes",
    )
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("document_key").alias("holder")),
        "fingerprints",
    )
    components = with_component_minimum(
        nodes,
        find_close_pairs(nodes, max_distance, code),
        "fingerprint",
        "holder",
        "first",
    )
    return join_dimension(
        hashed, materialize(components.drop("holder"), "classes"), "fingerprint"
    ).select(
        col("document_key.id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.id").alias("component_id"),
        (col("document_key") == col("first")).alias("kept"),
        "document_key",
    )


def keep_first_per_class(
    docs: DataFrame,
    classes: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for the first document of each ``near_duplicate_classes`` component.

    The lookup tables hold only documents that have duplicates, so no text is shuffled as long as they stay small.
    """
    rows_per_document = classes.groupBy("document_key", "kept").count()
    duplicate_keys = materialize(
        rows_per_document.filter("NOT kept OR count > 1").drop("count"), "duplicates"
    )
    kept_duplicate_keys = materialize(duplicate_keys.filter("kept"), "repeated_firsts")

    packed = pack_rows(docs, document_key=document_key(id_column, text_column))
    unique_rows = join_dimension(packed, duplicate_keys, "document_key", "left_anti")
    duplicate_rows = join_dimension(
        packed, kept_duplicate_keys, "document_key", "left_semi"
    )
    deduped = duplicate_rows.groupBy("document_key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduped))


def _fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for text_votes, text in zip(bit_votes, texts.to_pylist()):
        for shingles in _shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return [np.packbits(bit_votes > 0, bitorder="little").view("<i8")]


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in batches, processing about ``BLOCK_BYTES`` at a time."""
    words: list[bytes] = []
    start, has_shingle = 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + BLOCK_BYTES)
        stop = separator.end() if separator else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[shift:] for shift in range(shingle_words)])
            )
            words, has_shingle = words[len(words) - shingle_words + 1 :], True
        start = stop
    if words and not has_shingle:
        yield iter([b" ".join(words)])
