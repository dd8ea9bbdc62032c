import base64
import os
import random
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staranise.llm.blocks import flat_bytes
from staranise.llm.bpe import Vocabulary, decode_documents, encode_documents
from staranise.llm.jobs import read_documents, token_round_trip
from staranise.llm.pretokenizer import piece_starts, split_pieces
from staranise.llm.settings import RANK_FILE, corpus_tokenizer
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "library",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary(ranks) -> Vocabulary:
    return Vocabulary(ranks)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def test_pretokenizer_matches_regex_on_all_short_sequences():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n1!'asrle", repeat=length)
    ]
    data, offsets = flat_bytes(to_binary_array(texts))
    finditer = regex.compile(PRETOKENIZER_PATTERN).finditer
    expected = [
        start + match.start()
        for text, start in zip(texts, offsets.tolist())
        for match in finditer(text)
    ]
    assert piece_starts(data, offsets).tolist() == expected


@settings(deadline=None)
@given(
    texts=st.lists(st.text(" \n'relsé😀1", max_size=40), min_size=1, max_size=4),
    window=st.integers(1, 12),
)
def test_split_pieces_is_independent_of_window_size(texts, window):
    pieces = [
        piece.as_py().decode()
        for chunk in split_pieces(*flat_bytes(to_binary_array(texts)), window)
        for piece in chunk
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_cache_overflow_does_not_change_tokens(ranks, library, monkeypatch):
    monkeypatch.setattr("staranise.llm.merging._CACHED_PIECES", 10)
    vocabulary = Vocabulary(ranks)
    rng = random.Random(2)
    for text in (generate_text(rng, 200, "bb") for _ in range(3)):
        assert vocabulary.encode(to_binary_array([text]))[0].to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_character_classes_match_tiktoken_for_all_code_points():
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([value]): value for value in range(256)}
    for prefix, pattern in [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]:
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        data, offsets = flat_bytes(
            to_binary_array([prefix + character for character in characters])
        )
        in_prefix_piece = ~np.isin(offsets[:-1] + 1, piece_starts(data, offsets))
        class_chars = "".join(
            characters[index] for index in np.flatnonzero(in_prefix_piece)
        )
        assert class_chars.encode() == bytes(
            matcher.encode_ordinary("".join(characters))
        )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" \n \x1c'stmdrvelS1é😀."), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, texts):
    ids, offsets = vocabulary.encode(to_binary_array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).equals(to_binary_array(texts))
    for token_ids, token_offsets in zip(ids.to_pylist(), offsets.to_pylist()):
        assert (
            token_offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(token_ids)))][:-1]
        )


@pytest.mark.parametrize("ids", [[None], [-1], [10**6]])
def test_decode_rejects_out_of_vocabulary_ids(vocabulary, ids):
    with pytest.raises((ValueError, IndexError)):
        vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_documents_round_trip(spark, library):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_000,
        generate_text(rng, 4000).replace(" ", ""),
        generate_text(rng, 250_000, "cc"),
    ]
    docs = with_clashing_columns(
        table(spark, TEXT_SCHEMA, [*enumerate(texts), (None, "it's"), (None, "it's")]),
        "TOKEN_IDS",
    )
    tokenizer = corpus_tokenizer(spark, Path(os.environ["TOKENIZER_DIR"]).as_uri())
    actual = decode_documents(encode_documents(docs, tokenizer), tokenizer).collect()
    assert len(actual) == 9
    for row in actual:
        assert (
            row.token_ids == library.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
    assert_clashing_columns_preserved(actual[0].asDict())


def test_empty_input_and_null_token_ids(spark):
    tokenizer = corpus_tokenizer(spark)
    assert encode_documents(table(spark, TEXT_SCHEMA, []), tokenizer).collect() == []
    assert (
        decode_documents(table(spark, "token_ids array<int>", [(None,)]), tokenizer)
        .first()
        .decoded
        == b""
    )


def test_sample_data_matches_tiktoken_in_single_pass(spark, sample_dir, library):
    digests_df = token_round_trip(spark, sample_dir)
    assert get_physical_plan(digests_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(digests_df)
    for row in digests_df.join(read_documents(spark, sample_dir), "doc_id").collect():
        ids = np.array(library.encode_ordinary(row.text), "<u4")
        assert row[1:4] == (
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        )
