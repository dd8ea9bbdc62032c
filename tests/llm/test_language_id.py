import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staranise.llm.jobs import document_languages, read_documents
from staranise.llm.language_id import identify_language, train_language_model
from staranise.llm.ppm import ContextTree, code_lengths, gram_windows
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
BYTES_STRATEGY = st.text("ab\0é", max_size=30).map(str.encode)


def make_context_tree(texts: list[bytes], order: int) -> ContextTree:
    ngrams = np.concatenate(
        [ngrams for ngrams, _ in gram_windows(pa.array(texts), order)]
    )
    return ContextTree.from_counts(*np.unique(ngrams, return_counts=True), order)


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for position, byte in enumerate(training_text):
            for length in range(min(order, position) + 1):
                counts_by_context[training_text[position - length : position]][
                    byte
                ] += 1
    bits = 0.0
    for position, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, position), -1, -1):
            if counts := counts_by_context.get(text[position - length : position]):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(
    st.lists(BYTES_STRATEGY.filter(bool), min_size=1, max_size=4),
    st.lists(BYTES_STRATEGY, min_size=1, max_size=4),
    st.integers(0, 6),
)
def test_code_lengths_match_bytewise_reference(training_texts, texts, order):
    actual = code_lengths(
        [make_context_tree(training_texts, order)], pa.array(texts, pa.binary())
    )[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


def test_next_byte_probabilities_sum_to_one():
    tree = make_context_tree([generate_text(random.Random(1), 300).encode()], 3)
    for context in (b"", b"k", b" ka", b"zzz"):
        ngrams = np.array(
            [
                int.from_bytes(b"\1" + context + bytes([byte]), "big")
                for byte in range(256)
            ]
        )
        assert np.exp2(-tree.bits(ngrams)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 80, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, None, "dd"), (70, "", "dd"), (71, "no label", None), rows[0]],
    )


def test_handles_edge_cases_and_scores_long_documents_without_truncation(
    spark, labelled
):
    rng = random.Random(3)
    model = train_language_model(with_clashing_columns(labelled, "language", "tier"))
    mostly_cc_text = (
        f"{generate_text(rng, 100_000, 'aa')} {generate_text(rng, 500_000, 'cc')}"
    )
    short_text = generate_text(rng, 5, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, short_text),
        (4, short_text),
        (None, mostly_cc_text),
        (6, "漢"),
    ]
    actual = identify_language(
        with_clashing_columns(table(spark, TEXT_SCHEMA, rows), "Score"), model
    ).collect()
    by_id = {row.doc_id: row for row in actual}

    assert model.languages == ("aa", "bb", "cc") and len(actual) == len(rows)
    assert all(
        (by_id[n].lang_pred, by_id[n].score, by_id[n].bits_per_byte) == ("und", 0, None)
        for n in (1, 2, 3)
    )
    assert (by_id[4].lang_pred, by_id[None].lang_pred) == ("bb", "cc")
    assert (
        by_id[6].lang_pred in model.languages
        and by_id[6].score < 0.9
        and by_id[6].bits_per_byte > 8
    )
    assert_clashing_columns_preserved(actual[0].asDict())


def test_language_ties_are_broken_alphabetically(spark):
    docs = table(
        spark, LABELLED_SCHEMA, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    actual = identify_language(docs, train_language_model(docs)).first()
    assert (actual.lang_pred, actual.score) == ("yy", 0.5)


def test_training_sample_is_bounded_and_covers_all_languages(spark, labelled):
    small_model = train_language_model(labelled, sample_bytes=1)
    full_model = train_language_model(labelled)
    assert small_model.languages == full_model.languages
    assert all(
        len(small_tree.grams) < len(full_tree.grams)
        for small_tree, full_tree in zip(small_model.trees, full_model.trees)
    )
    with pytest.raises(ValueError, match="max_grams"):
        train_language_model(labelled, max_grams=10)


def test_empty_input(spark, labelled):
    model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert {row.lang_pred for row in identify_language(labelled, model).collect()} == {
        "und"
    }
    assert identify_language(table(spark, TEXT_SCHEMA, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
