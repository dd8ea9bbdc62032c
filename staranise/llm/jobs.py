"""Jobs that run each operator with production settings on a full table in a data directory."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    transform,
)

from staranise.llm import settings
from staranise.llm.blocks import block_udf
from staranise.llm.embedding_dedup import near_duplicate_vectors
from staranise.llm.hamming_search import nearest_codes, sign_code
from staranise.llm.language_id import identify_language, train_language_model
from staranise.llm.line_dedup import LineRule, dedup_lines
from staranise.llm.mixing import cyclic_weights, mix_sources, word_count
from staranise.llm.pii import find_personal_data
from staranise.llm.simhash import near_duplicate_classes
from staranise.llm.substring_dedup import dedup_substrings, span_bytes
from staranise.llm.url_filter import filter_captures
from staranise.storage.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report each document's duplicate spans."""
    return dedup_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (size("repeated_spans") > 0).alias("has_repeats"),
        span_bytes("repeated_spans").alias("repeated_bytes"),
        span_bytes("removed_spans").alias("removed_bytes"),
        "repeated_spans",
        "removed_spans",
        "deduped_text",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and the SHA-256 of its text with those lines removed."""
    rule = LineRule(settings.BOILERPLATE_DOCUMENTS, keep_first=False)
    deduped = dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), rule
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2("deduped_text", 256).alias("kept_sha256"),
        "n_first",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with the configured source weights."""
    sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    weighting = cyclic_weights(settings.SOURCE_WEIGHTS)
    mixed = mix_sources(
        materialize(sizes, "sizes"),
        weighting,
        col("size"),
        max_copies=settings.MAX_COPIES,
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 25% ``held_out`` split from model training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs = read_documents(spark, data_dir)
    return near_duplicate_classes(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    ).drop("document_key")


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Return each vector's near-duplicate count and cluster, comparing only vectors with the same label."""
    clusters = near_duplicate_vectors(
        read_embeddings(spark, data_dir), min_cosine, within="label"
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours by sign code for each vector whose id is divisible by ``query_every``."""
    vectors = read_embeddings(spark, data_dir)
    codes = vectors.select("vec_id", sign_code("embedding").alias("code"))
    return nearest_codes(
        codes.filter(col("vec_id") % query_every == 0), codes, k, id_column="vec_id"
    )


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of ``captures`` with its verdict, using the ``url_lists`` entries in effect at fetch time."""
    captures, entries = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("captures", "url_lists")
    )
    return filter_captures(captures, entries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the base-rule spans, plus all spans and their scores."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(F.filter("pii_spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("pii_spans")).alias("spans"),
        col("pii_spans.score").alias("scores"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = settings.corpus_tokenizer(spark, tokenizer_dir)
    digest_udf = block_udf(
        _token_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    round_trip = digest_udf(tokenizer.decode(tokenizer.encode("text")))
    return read_documents(spark, data_dir).select("doc_id", inline(array(round_trip)))


def _token_digests(round_trips: pa.StructArray) -> list:
    ids, decoded = round_trips.flatten()
    offsets = ids.offsets.to_numpy()
    flat_ids = ids.values.to_numpy().astype("<u4")
    return [
        np.diff(offsets),
        [sha256(flat_ids[start:stop]).hexdigest() for start, stop in pairwise(offsets)],
        [sha256(content).hexdigest() for content in decoded.to_pylist()],
    ]
