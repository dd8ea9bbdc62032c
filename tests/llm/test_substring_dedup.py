import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staranise.llm.chunking import GEAR, Chunker, gear_hashes
from staranise.llm.jobs import read_documents, repeated_passages
from staranise.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)

WORD_STRATEGY = st.text("abé漢", min_size=1, max_size=3)


def get_chunk_digests(*texts: str) -> list[list[bytes]]:
    chunks = Chunker().chunks(pa.array([text.encode() for text in texts], pa.binary()))
    return [
        chunks.digests[start:stop]
        for start, stop in zip(chunks.bounds, chunks.bounds[1:])
    ]


def test_gear_hashes_match_recurrence_and_reset_per_text():
    data = np.frombuffer(random.Random(1).randbytes(100), np.uint8)
    expected, rolling_hash = [], 0
    for position, byte in enumerate(data):
        rolling_hash = 0 if position == 60 else rolling_hash
        expected.append(rolling_hash)
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
    assert (
        gear_hashes(data, np.arange(100), np.repeat([0, 60], [60, 40])).tolist()
        == expected
    )


def test_chunks_span_allowed_lengths_and_cover_text():
    text = generate_text(random.Random(2), 3000).encode()
    chunks = Chunker().chunks(pa.array([text]))
    lengths = {
        len(text[start:end].split()) for start, end in zip(chunks.starts, chunks.ends)
    }
    assert lengths == set(range(Chunker().min_words, Chunker().max_words + 1))
    assert (chunks.starts[0], chunks.ends[-1]) == (0, len(text))
    assert (chunks.starts[1:] <= chunks.ends[:-1]).all()


def test_insertion_changes_only_adjacent_chunks():
    rng = random.Random(3)
    head = generate_text(rng, 500)
    tail = generate_text(rng, 500)
    before, after = get_chunk_digests(
        f"{head} {tail}", f"{head} one more phrase {tail}"
    )
    assert len(before) > 60 and len(set(before) - set(after)) <= 5


@settings(deadline=None)
@given(
    st.lists(WORD_STRATEGY, min_size=50, max_size=50),
    st.lists(st.lists(WORD_STRATEGY, max_size=30), min_size=4, max_size=4),
)
def test_fifty_word_passage_yields_shared_chunk_in_any_context(passage, contexts):
    assert Chunker().sure_words == len(passage)
    digests_a, digests_b = get_chunk_digests(
        " ".join(contexts[0] + passage + contexts[1]),
        " ".join(contexts[2] + passage + contexts[3]),
    )
    assert set(digests_a) & set(digests_b)


@settings(deadline=None)
@given(st.lists(st.text("ab \n漢", max_size=150), min_size=1, max_size=5))
def test_chunks_are_independent_of_other_texts_in_batch(texts):
    assert get_chunk_digests(*texts) == [get_chunk_digests(text)[0] for text in texts]


@pytest.mark.usefixtures("without_broadcasts")
def test_duplicate_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 40 + n)} {passage} {generate_text(rng, 50)}"
        for n in range(30)
    ]
    texts += [generate_text(rng, 200) for _ in range(30)]
    result = {
        row.doc_id: row
        for row in dedup_substrings(
            table(spark, TEXT_SCHEMA, enumerate(texts))
        ).collect()
    }

    assert result[0].deduped_text == texts[0] and result[0].repeated_spans
    for row in (result[n] for n in range(1, 30)):
        ((start, end),) = row.removed_spans
        assert row.deduped_text == row.text[:start] + row.text[end:]
        assert 80 <= len(row.text[start:end].split()) <= 122
        assert " ".join(row.text[start:end].split()[1:-1]) in passage
    assert all(
        result[n].deduped_text == texts[n] and not result[n].repeated_spans
        for n in range(30, 60)
    )


def test_dedup_handles_edge_case_documents(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 400_000)
    duplicate_text = generate_text(rng, 60)
    shared_text = generate_text(rng, 60, "cc")
    passage = generate_text(rng, 100)
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "too short"),
        (5, long_text),
        (6, long_text[-2000:]),
    ]
    rows += [
        (7, duplicate_text),
        (7, duplicate_text),
        (None, shared_text),
        (9, shared_text),
        (10, f"{passage}\n{passage}"),
    ]
    result = dedup_substrings(
        with_clashing_columns(table(spark, TEXT_SCHEMA, rows), "DEDUPED_TEXT", "owned")
    ).collect()
    deduped_by_id = {row.doc_id: row.deduped_text for row in result}

    assert len(result) == len(rows)
    assert [deduped_by_id[n] for n in (1, 2, 3, 4, 5, 7, 9)] == [
        None,
        "",
        "too short",
        "too short",
        long_text,
        duplicate_text,
        shared_text,
    ]
    assert deduped_by_id[None] == "" and len(deduped_by_id[6]) < 200
    assert (
        deduped_by_id[10].startswith(passage) and len(deduped_by_id[10].split()) < 150
    )
    assert_clashing_columns_preserved(result[0].asDict())


def test_dedup_handles_empty_input(spark):
    assert dedup_substrings(table(spark, TEXT_SCHEMA, [])).collect() == []


def test_exact_duplicates_in_sample_keep_text_only_in_first_occurrence(
    spark, sample_dir
):
    result = {row.doc_id: row for row in repeated_passages(spark, sample_dir).collect()}
    seen, duplicate_count = set(), 0
    for doc_id, text in sorted(
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        assert len(text.encode()) - result[doc_id].removed_bytes == len(
            result[doc_id].deduped_text.encode()
        )
        if text in seen and len(text.split()) >= 50:
            assert not result[doc_id].deduped_text.strip()
            duplicate_count += 1
        seen.add(text)
    assert duplicate_count
