"""Detect and redact PII using pattern matching, checksum validation and context-word scoring."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from staranise.llm.blocks import block_udf, flat_bytes, to_utf8_bytes
from staranise.llm.pii_rules import NEGATIVE_CONTEXT_WORDS, RULES, Rule
from staranise.llm.rows import pack_rows, unpack_rows, with_fields

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
)
_WORD = re.compile(r"[^\W\d_]+")


class Finding(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Detector:
    """Rule-based PII detector.

    Attributes:
        rules: Detection rules. Every match must contain an ASCII digit or "@"; texts with neither are skipped.
        min_score: Minimum score for a span to be reported. Does not apply to base rules.
        context_length: Size of the context window on each side of a span, in code points.
        context_weight: Amount added to the score for positive context words and subtracted for negative ones.
    """

    rules: Sequence[Rule] = RULES
    min_score: float = 0.5
    context_length: int = 40
    context_weight: float = 0.25

    def find(self, text: str) -> list[Finding]:
        """Return base spans, plus others that meet ``min_score`` and are not fully covered, sorted by start, then rule."""
        findings, covered = [], bytearray(len(text))
        for rule in sorted(self.rules, key=lambda rule: not rule.base):
            for finding in self._confirmed(rule, text):
                if rule.base or (
                    finding.score >= self.min_score
                    and 0 in covered[finding.start : finding.end]
                ):
                    findings.append(finding)
                    covered[finding.start : finding.end] = b"\1" * (
                        finding.end - finding.start
                    )
        return sorted(findings, key=lambda finding: finding.start)

    def _confirmed(self, rule: Rule, text: str) -> Iterator[Finding]:
        for start, end in rule.propose(text):
            if rule.confirm(text[start:end]):
                context = f"{text[max(start - self.context_length, 0) : start]} {text[end : end + self.context_length]}"
                context_words = set(_WORD.findall(context.lower()))
                context_signal = bool(context_words & rule.context) - bool(
                    context_words & NEGATIVE_CONTEXT_WORDS
                )
                score = min(
                    max(rule.score + context_signal * self.context_weight, 0.0), 1.0
                )
                yield Finding(rule.kind, start, end, round(score, 6), rule.base)


def find_personal_data(
    docs: DataFrame, detector: Detector = Detector(), text_column: str = "text"
) -> DataFrame:
    """Detect and redact PII in each document's full text, in linear time and without a shuffle.

    Null or empty text has no spans and is returned unchanged. Spans of different kinds may overlap; they are
    redacted together using the first span's placeholder. Duplicate rows get the same result.

    Returns:
        All input rows, with these columns added or replaced: ``pii_spans``, an array of ``Finding``, and
        ``redacted_text``, with a placeholder such as ``<EMAIL>`` for each span.
    """
    detect_udf = block_udf(
        partial(_detect_and_redact, detector), f"spans {_SPANS_SCHEMA}, redacted string"
    )
    text = col("row")[text_column]
    annotated = with_fields(pack_rows(docs), detect_udf(to_utf8_bytes(text)))
    return unpack_rows(
        annotated, pii_spans=col("spans"), redacted_text=coalesce("redacted", text)
    )


def _detect_and_redact(detector: Detector, texts: pa.Array) -> list[list]:
    data, offsets = flat_bytes(texts)
    trigger_positions = np.flatnonzero(
        ((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@"))
    )
    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for index in np.flatnonzero(np.diff(np.searchsorted(trigger_positions, offsets))):
        text = texts[index].as_py().decode()
        if findings := detector.find(text):
            spans[index], redacted[index] = findings, _redact(text, findings)
    return [spans, redacted]


def _redact(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"<{finding.kind.upper()}>"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
