"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic or published test values."""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staranise.llm.jobs import personal_data, read_documents
from staranise.llm.pii import Detector, find_personal_data
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        2 * d - 9 * (d > 4) if index % 2 else d
        for index, d in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_matches(text: str) -> list[tuple]:
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in Detector().find(text)
    ]


FRAGMENTS = [
    *"a@._+- ()07😀",
    "@b.c",
    "1.2.",
    "0255",
    "256",
    "4111 1111",
    "11111111",
    "+49",
    "000000",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_rules(text):
    assert [
        finding[:3] for finding in Detector().find(text) if finding.base
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "BE68 5390 0754 7034", "BE68539007547035"),
        ("es_dni", "12345678Z", "12345678A"),
        ("fr_nir", "1 11 11 11 111 111 20", "1 11 11 11 111 111 21"),
        ("ipv6", "2001:db8::1", "12:30:45"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_candidates(kind, valid, invalid):
    assert (kind, valid) in detect_pii_matches(f"é {valid} BIC")
    assert kind not in dict(detect_pii_matches(f"é {invalid} BIC"))


def test_context_words_adjust_score_without_removing_base_spans():
    texts = [
        "Client: 192.0.2.1",
        "see 192.0.2.1",
        "192.0.2.1 is the version",
        "client" + " " * 50 + "192.0.2.1",
    ]
    assert [Detector().find(text)[0].score for text in texts] == [0.85, 0.6, 0.35, 0.6]
    assert detect_pii_matches("Téléphone (202) 555-0143") == [
        ("local_phone", "(202) 555-0143")
    ]
    assert detect_pii_matches("call +1 (202) 555-0143") == [
        ("phone", "+1 (202) 555-0143")
    ]
    assert detect_pii_matches("SSN 123-45-6789") == [("us_ssn", "123-45-6789")]
    assert detect_pii_matches("(202) 555-0143, 123-45-6789, invoice 12345678Z") == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "0.", "a@", "@a.", "+1(", "A1", "1:", "a@b.c "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    Detector().find(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_redacts_edge_case_documents(spark):
    padding = "word " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "nothing"),
        (None, "😀 +4111111111119 or a@b.example"),
        (5, f"{padding}x@y.example"),
    ]
    actual = find_personal_data(
        with_clashing_columns(table(spark, TEXT_SCHEMA, rows * 2), "PII_SPANS")
    ).collect()
    assert len(actual) == 10
    assert {
        row.doc_id: (row.redacted_text, [span[:3] for span in row.pii_spans])
        for row in actual
    } == {
        1: (None, []),
        2: ("", []),
        3: ("nothing", []),
        None: (
            "😀 <PHONE> or <EMAIL>",
            [("phone", 2, 16), ("card", 3, 16), ("email", 20, 31)],
        ),
        5: (f"{padding}<EMAIL>", [("email", 2_500_000, 2_500_011)]),
    }
    assert_clashing_columns_preserved(actual[0].asDict())


def test_empty_input(spark):
    assert find_personal_data(table(spark, TEXT_SCHEMA, [])).collect() == []


def test_sample_data_matches_reference_rules(spark, sample_dir):
    for row in (
        personal_data(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    ):
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
