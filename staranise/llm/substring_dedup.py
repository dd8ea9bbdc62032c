"""Substring deduplication using content-defined chunking."""

from collections.abc import Iterable
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    when,
)

from staranise.llm.blocks import block_udf, to_utf8_bytes
from staranise.llm.chunking import Chunker
from staranise.llm.rows import (
    explode_digests,
    document_key,
    pack_rows,
    unpack_rows,
    with_fields,
)
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

Span = tuple[int, int]

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def dedup_substrings(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by id and then by position.

    The default chunker detects every repeated passage of 50 words or more and ignores repeats of fewer than 16
    words. Only whole chunks are removed, so a few words may remain at either end of a passage.

    Null, empty and short texts are returned unchanged, and long texts are chunked without truncation. Null ids sort
    last. Rows with the same id are not deduplicated against each other, so duplicate rows get the same result.

    Returns:
        All input rows, with these columns added or replaced: ``deduped_text``; ``repeated_spans``, the text that
        occurs more than once in the corpus; and ``removed_spans``, the subset removed from this row. Spans are
        end-exclusive UTF-8 byte offsets.
    """
    key = document_key(id_column, text_column)
    digests = block_udf(partial(_chunk_digests, chunker), "digests array<binary>")(
        to_utf8_bytes(text_column)
    )["digests"]
    chunks = explode_digests(docs, key, digests)

    occurrences = chunks.groupBy("digest").agg(
        count("*").alias("times"), F.min("key.id").alias("first_id")
    )
    duplicate_chunks = materialize(
        occurrences.filter("times > 1").drop("times"), "repeated_chunks"
    )
    is_first = col("key.id").eqNullSafe(col("first_id"))
    duplicates_by_doc = (
        join_dimension(chunks, duplicate_chunks, "digest", "inner")
        .groupBy("key")
        .agg(
            collect_set(when(is_first, col("digest"))).alias("owned"),
            collect_set(when(~is_first, col("digest"))).alias("copied"),
        )
    )

    joined = join_dimension(
        pack_rows(docs, key=key), materialize(duplicates_by_doc, "chunk_marks"), "key"
    )
    text = col("row")[text_column]
    dedup_udf = block_udf(
        partial(_remove_duplicate_chunks, chunker),
        f"rest string, repeated {_SPANS_SCHEMA}, removed {_SPANS_SCHEMA}",
    )
    # Re-chunk only the texts that contain duplicates. This keeps chunk spans out of the shuffles above.
    deduped = with_fields(
        joined,
        dedup_udf(
            to_utf8_bytes(when(col("owned").isNotNull(), text)), "owned", "copied"
        ),
    )
    return unpack_rows(
        deduped,
        deduped_text=coalesce("rest", text),
        repeated_spans=col("repeated"),
        removed_spans=col("removed"),
    )


def span_bytes(spans: Column | str) -> Column:
    """Return the total byte length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _chunk_digests(chunker: Chunker, texts: pa.Array) -> list[pa.Array]:
    chunks = chunker.chunks(texts)
    return [
        pa.ListArray.from_arrays(chunks.bounds, pa.array(chunks.digests, pa.binary()))
    ]


def _remove_duplicate_chunks(
    chunker: Chunker, texts: pa.Array, owned: pa.Array, copied: pa.Array
) -> list[list]:
    """Return the deduplicated text (null if unchanged), repeated spans and removed spans for each text."""
    chunks = chunker.chunks(texts)
    spans = list(zip(chunks.starts.tolist(), chunks.ends.tolist()))
    deduped_texts = []
    all_repeated = []
    all_removed = []
    for text, owned_digests, copied_digests, (start, stop) in zip(
        texts, owned.to_pylist(), copied.to_pylist(), pairwise(chunks.bounds)
    ):
        seen = set(copied_digests or ())
        duplicate_digests = seen.union(owned_digests or ())
        repeated, removed = [], []
        for digest, span in zip(chunks.digests[start:stop], spans[start:stop]):
            if digest in duplicate_digests:
                repeated.append(span)
                if digest in seen:
                    removed.append(span)
                seen.add(digest)
        removed = _merge_spans(removed)
        deduped_texts.append(_remove_spans(text.as_py(), removed) if removed else None)
        all_repeated.append(_merge_spans(repeated))
        all_removed.append(removed)
    return [deduped_texts, all_repeated, all_removed]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[Span]) -> str:
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    return b"".join(text[end:start] for (_, end), (start, _) in gaps).decode()
