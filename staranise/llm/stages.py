"""Pipeline stages from raw corpus to tokens. Every stage before tokenization preserves the input schema.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, all nullable. Duplicate rows are allowed,
extra columns of any name are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, when

from staranise.llm import settings
from staranise.llm.bpe import Tokenizer
from staranise.llm.language_id import identify_language, train_language_model
from staranise.llm.line_dedup import LineRule, dedup_lines
from staranise.llm.mixing import cyclic_weights, mix_sources, repeat_copies, word_count
from staranise.llm.rows import pack_rows, unpack_rows, with_fields
from staranise.llm.simhash import near_duplicate_classes, keep_first_per_class


def keep_known_languages(
    docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    A text is dropped if it is null, has no letters, is ambiguous between languages, or is not compressed by any
    language's model. A null ``lang`` is filled with the prediction. If there are no labels, all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    scored = identify_language(pack_rows(docs, text=col("text")), model)
    known = scored.filter(
        (col("score") >= min_score) & (col("bits_per_byte") < max_bits_per_byte)
    )
    return unpack_rows(
        known.select(
            col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
        )
    )


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove each boilerplate line from all but the first document containing it, and recompute ``n_chars``.

    Documents left with no words are dropped. Those with no lines removed are kept unchanged, even if null or empty.
    """
    rule = LineRule(settings.BOILERPLATE_DOCUMENTS, keep_first=True)
    deduped = dedup_lines(pack_rows(docs, doc_id=col("doc_id"), text=col("text")), rule)
    is_unchanged = col("n_dropped") == 0
    new_text = col("deduped_text")
    length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
    row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", new_text).withField("n_chars", length)
    )
    return unpack_rows(
        deduped.filter(is_unchanged | new_text.rlike(r"\S")).select(row.alias("row"))
    )


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates. Texts without words form one group."""
    return keep_first_per_class(
        docs,
        near_duplicate_classes(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE),
    )


def mix_to_weights(docs: DataFrame) -> DataFrame:
    """Downsample or upsample documents so each source's share of words matches its weight. Copies keep their id."""
    packed = pack_rows(docs, doc_id=col("doc_id"), source=col("source"))
    weighting = cyclic_weights(settings.SOURCE_WEIGHTS)
    return unpack_rows(
        repeat_copies(
            mix_sources(
                packed,
                weighting,
                word_count("row.text"),
                max_copies=settings.MAX_COPIES,
            )
        )
    )


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each text with its token ids and flag whether they round-trip. A null text has no tokens.

    This final stage keeps only ``doc_id``, ``lang`` and ``source`` from the input columns.
    """
    docs = docs.select("doc_id", "lang", "source", "text")
    return with_fields(docs, tokenizer.decode(tokenizer.encode("text"))).select(
        "doc_id",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )
