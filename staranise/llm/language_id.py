"""Compression-based language identification: pick the language whose PPM context tree compresses the text best."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    log2,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from staranise.llm.blocks import block_udf, ship_package, to_utf8_bytes
from staranise.llm.ppm import (
    MAX_SUPPORTED_ORDER,
    ContextTree,
    code_lengths,
    gram_windows,
)
from staranise.llm.rows import with_fields
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

UNDETERMINED = "und"

# Documents are hashed into log-scale sampling tiers. The expected tier size halves over this many tiers.
_TIERS_PER_HALVING = 8


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]


def train_language_model(
    labelled_docs: DataFrame,
    max_order: int = 3,
    sample_bytes: int = 4 << 20,
    max_grams: int = 5_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language identification model on a size-limited random sample of whole documents.

    Rows with no language or text are ignored, and sampled texts are deduplicated per language. If no rows remain,
    the model is empty.

    Args:
        labelled_docs: Training documents.
        max_order: Maximum context length, in bytes.
        sample_bytes: Maximum sample size per language. Exceeded only if the first tier alone is larger.
        max_grams: Maximum n-gram count of the model, which is broadcast. Larger models are rejected, never pruned.
        id_column: Document id column, used only in the sampling hash.
        text_column: Column containing the text.
        language_column: Column containing the language label.
    """
    if not 0 <= max_order <= MAX_SUPPORTED_ORDER:
        raise ValueError(f"max_order must be between 0 and {MAX_SUPPORTED_ORDER}")
    ship_package(labelled_docs.sparkSession)
    sampling_hash = shiftrightunsigned(xxhash64(id_column, text_column), 1) + 1.0
    valid_docs = labelled_docs.filter(
        col(language_column).isNotNull() & (col(text_column) != "")
    ).select(
        col(language_column).cast("string").alias("language"),
        col(text_column).alias("text"),
        floor(log2(sampling_hash) * _TIERS_PER_HALVING).alias("tier"),
    )
    sample = (
        _sample_lowest_tiers(valid_docs, sample_bytes)
        .select("language", to_utf8_bytes("text").alias("text"))
        .distinct()
    )
    partial_counts = sample.mapInArrow(
        partial(_count_grams, max_order), "language string, gram bigint, times bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("times").alias("times")),
        "grams",
    )
    if (gram_count := counts.count()) > max_grams:
        raise ValueError(
            f"the model would have {gram_count} grams; lower sample_bytes or max_order, or raise max_grams"
        )

    table = counts.toArrow()
    languages = sorted(table["language"].unique().to_pylist())
    groups = [table.filter(pc.field("language") == language) for language in languages]
    trees = [
        ContextTree.from_counts(
            group["gram"].to_numpy(), group["times"].to_numpy(), max_order
        )
        for group in groups
    ]
    return LanguageModel(tuple(languages), tuple(trees))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict each document's language using only its full text, without a shuffle.

    Text that is null or contains no letters is labelled ``und`` with a score of 0, as is all text if the model is
    empty. Ties go to the language whose name sorts first. Duplicate rows get the same result.

    Returns:
        All input rows, with these columns added or replaced: ``lang_pred``; ``score``, its probability assuming the
        text is in a known language; and ``bits_per_byte``, which is high for unknown languages (null for ``und``).
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = block_udf(
        partial(_predict, broadcast_model),
        "lang_pred string, score double, bits_per_byte double",
    )
    text = col(text_column)
    return with_fields(
        docs, predict_udf(to_utf8_bytes(when(text.rlike(r"\p{L}"), text)))
    )


def _sample_lowest_tiers(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Keep each language's lowest tiers (at least one) that fit in ``sample_bytes``, out of at most about 500."""
    tiers = docs.groupBy("language", "tier").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    cumulative = tiers.withColumn(
        "so_far", F.sum("bytes").over(Window.partitionBy("language").orderBy("tier"))
    )
    within_budget = cumulative.filter(
        (col("so_far") <= sample_bytes) | (col("so_far") == col("bytes"))
    )
    last_tiers = materialize(
        within_budget.groupBy("language").agg(F.max("tier").alias("last_tier")), "tiers"
    )
    return join_dimension(
        docs, last_tiers, "language", "left_semi", col("tier") <= col("last_tier")
    )


def _count_grams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for grams, _ in gram_windows(
                batch["text"].filter(pc.equal(batch["language"], language)), max_order
            ):
                unique_grams, counts = pc.value_counts(pa.array(grams)).flatten()
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(counts)),
                        "gram": unique_grams,
                        "times": counts,
                    }
                )


def _predict(shared: Broadcast, texts: pa.Array) -> list:
    model: LanguageModel = shared.value
    if not model.languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)]
    bits = code_lengths(model.trees, texts)
    min_bits = bits.min(axis=1)
    byte_lengths = pc.binary_length(texts).to_numpy()
    is_empty = byte_lengths == 0
    return [
        np.where(
            is_empty,
            UNDETERMINED,
            np.array(model.languages, object)[bits.argmin(axis=1)],
        ),
        np.where(is_empty, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
        pa.array(min_bits / np.maximum(byte_lengths, 1), mask=is_empty),
    ]
