"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and notices."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import repeat

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from staranise.llm.blocks import block_udf, to_utf8_bytes
from staranise.llm.bloom import find_duplicate_candidates
from staranise.llm.rows import (
    explode_digests,
    document_key,
    pack_rows,
    unpack_rows,
    with_fields,
)
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

_RESULT_COLUMNS = {
    "deduped_text": "string",
    "n_lines": "bigint",
    "n_dropped": "bigint",
    "n_first": "bigint",
}


@dataclass(frozen=True)
class LineRule:
    """Line deduplication settings. A line's key is its text with ASCII whitespace trimmed and A-Z lowercased.

    Attributes:
        min_documents: Minimum number of documents a key must appear in to be a duplicate. Must be at least 2.
        keep_first: Whether to keep the first occurrence of a duplicate key, in the document with the lowest id.
        min_length: Minimum key length to deduplicate, in code points. The default preserves blank lines.
    """

    min_documents: int = 2
    keep_first: bool = True
    min_length: int = 1

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("min_documents must be 2 or more")

    def digests(self, lines: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Map the SHA-256 digest of each key that meets ``min_length`` to its line numbers."""
        line_numbers = defaultdict(list)
        for line_number, line in enumerate(lines):
            key = line.strip().lower()
            if len(key) >= 4 * self.min_length or len(key.decode()) >= self.min_length:
                line_numbers[sha256(key).digest()].append(line_number)
        return line_numbers


def dedup_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = 128 << 20,
    max_broadcast_keys: int = 200_000,
) -> DataFrame:
    """Split each text on line feeds and drop lines that are duplicated across documents.

    Bloom filters select candidate duplicate keys. Only the candidates are shuffled, to get exact document counts
    and find the first document for each key.

    Null or empty text is treated as one empty line. Rows with the same id and text count as one document and get
    the same result. Null ids sort last.

    Args:
        docs: Input documents.
        rule: Criteria for dropping a line.
        id_column: Document id column, used to determine the first occurrence.
        text_column: Column containing the text.
        max_filter_bytes: Size limit of the broadcast Bloom filter. Hitting it shuffles more keys, with the same result.
        max_broadcast_keys: Maximum number of duplicate keys to broadcast, which avoids shuffling the text. Above
            this threshold the keys are joined to their documents, with the same result.

    Returns:
        All input rows, with these columns added or replaced: ``deduped_text``, ``n_lines`` before deduplication,
        ``n_dropped``, and ``n_first``, the number of duplicate keys that first occur in this document.
    """
    doc_key = document_key(id_column, text_column)
    candidates = _find_candidate_lines(
        docs, doc_key, to_utf8_bytes(text_column), rule, max_filter_bytes
    )
    doc_counts = (
        candidates.distinct()
        .groupBy("digest")
        .agg(count("*").alias("documents"), F.min("key").alias("first"))
    )
    duplicates = doc_counts.filter(col("documents") >= rule.min_documents).select(
        "digest", "first"
    )
    duplicates = materialize(duplicates, "repeated_lines")

    rows = pack_rows(docs, key=doc_key)
    text = to_utf8_bytes(col("row")[text_column])
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_COLUMNS.items())
    if duplicates.count() <= max_broadcast_keys:
        first_doc_by_digest = {
            bytes(digest): tuple(first_doc)
            for digest, first_doc in duplicates.collect()
        }
        broadcast_lookup = docs.sparkSession.sparkContext.broadcast(first_doc_by_digest)
        deduped = block_udf(
            partial(_drop_duplicate_lines_broadcast, rule, broadcast_lookup), schema
        )(text, "key")
    else:
        matches = join_dimension(candidates, duplicates, "digest", "inner").distinct()
        duplicates_by_doc = matches.groupBy("key").agg(
            collect_list(struct("digest", "first")).alias("repeats")
        )
        rows = join_dimension(rows, materialize(duplicates_by_doc, "line_marks"), "key")
        deduped = block_udf(partial(_drop_duplicate_lines_joined, rule), schema)(
            text, "key", "repeats"
        )
    return unpack_rows(
        with_fields(rows, deduped), **{name: col(name) for name in _RESULT_COLUMNS}
    )


def _find_candidate_lines(
    docs: DataFrame,
    doc_key: Column,
    text: Column,
    rule: LineRule,
    max_filter_bytes: int,
) -> DataFrame:
    """Return the document ``key`` and line ``digest`` of each line that may also appear in another document."""

    def hash_distinct_lines(texts: pa.Array) -> list[list]:
        return [
            [list(rule.digests(content.split(b"\n"))) for content in texts.to_pylist()]
        ]

    digests = block_udf(hash_distinct_lines, "digests array<binary>")(text)["digests"]
    return materialize(
        find_duplicate_candidates(
            explode_digests(docs, doc_key, digests), "digest", max_filter_bytes
        ),
        "suspects",
    )


def _drop_duplicate_lines_broadcast(
    rule: LineRule, firsts: Broadcast, texts: pa.Array, keys: pa.Array
) -> list[tuple]:
    return _drop_duplicate_lines(rule, texts, keys, repeat(firsts.value))


def _drop_duplicate_lines_joined(
    rule: LineRule, texts: pa.Array, keys: pa.Array, repeats: pa.Array
) -> list[tuple]:
    lookups = (
        {line["digest"]: tuple(line["first"].values()) for line in duplicates or ()}
        for duplicates in repeats.to_pylist()
    )
    return _drop_duplicate_lines(rule, texts, keys, lookups)


def _drop_duplicate_lines(
    rule: LineRule,
    texts: pa.Array,
    keys: pa.Array,
    firsts: Iterable[Mapping[bytes, tuple]],
) -> list[tuple]:
    """Compute the result columns. For each text, ``firsts`` maps duplicate digests to their first document's key."""
    results = []
    for text, key, first_doc_by_digest in zip(
        texts.to_pylist(), keys.to_pylist(), firsts
    ):
        lines, doc_key = text.split(b"\n"), tuple(key.values())
        dropped, n_first = set(), 0
        for digest, line_numbers in rule.digests(
            lines if first_doc_by_digest else ()
        ).items():
            if digest in first_doc_by_digest:
                is_first = first_doc_by_digest[digest] == doc_key
                n_first += is_first
                dropped.update(
                    line_numbers[1:] if is_first and rule.keep_first else line_numbers
                )
        deduped_text = (
            b"\n".join(line for i, line in enumerate(lines) if i not in dropped)
            if dropped
            else text
        )
        results.append((deduped_text, len(lines), len(dropped), n_first))
    return list(zip(*results))
