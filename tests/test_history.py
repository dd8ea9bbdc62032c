from datetime import date

import pytest

from staranise.operators.history import (
    HistorySpec,
    full_history,
    join_as_of,
    two_batch_history,
)
from staranise.quality.timeline import audit_timeline
from tests.support import create_df, collect_sorted

SPEC = HistorySpec(key="id", version_key="version", tracked=("text",), fixed=("name",))
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
ABSENT = object()


def make_snapshots(spark, texts, days=(JAN, FEB, MAR, APR)):
    """Build snapshots of a single key, one batch per text, with a different name in each batch."""
    rows = [
        (1, f"name {batch}", text, day, batch)
        for batch, (text, day) in enumerate(zip(texts, days), start=1)
        if text is not ABSENT
    ]
    return create_df(
        spark,
        "id int, name string, text string, generation_date date, batch_number int",
        rows,
    )


def collect_validity_periods(history_df):
    return [
        (row.text, row.valid_from, row.valid_to, row.is_current)
        for row in sorted(history_df.collect(), key=lambda row: row.source_batch_number)
    ]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["a", "A"], [("a", JAN, FEB, False), ("A", FEB, None, True)]),
        (["a", "a", "later batches do not count"], [("a", JAN, None, True)]),
        (["a", None], [("a", JAN, None, True)]),
        ([None, "b"], [(None, JAN, None, True)]),
        (["a", ABSENT], []),
        ([ABSENT, "b"], []),
    ],
)
def test_two_batch_history_adds_version_only_when_non_null_values_differ(
    spark, texts, expected
):
    assert (
        collect_validity_periods(
            two_batch_history(make_snapshots(spark, texts), SPEC, 1, 2)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (
            ["a", "b", "a"],
            [("a", JAN, FEB, False), ("b", FEB, MAR, False), ("a", MAR, None, True)],
        ),
        (
            ["a", None, None, "b"],
            [("a", JAN, FEB, False), (None, FEB, APR, False), ("b", APR, None, True)],
        ),
        ([ABSENT, "a", ABSENT, "a"], [("a", FEB, None, True)]),
        ([None], [(None, JAN, None, True)]),
    ],
)
def test_full_history_is_null_safe_and_ignores_missing_snapshots(
    spark, texts, expected
):
    assert (
        collect_validity_periods(full_history(make_snapshots(spark, texts), SPEC))
        == expected
    )


def test_versions_keep_initial_fixed_attributes_and_have_unique_keys(spark):
    versions = full_history(
        make_snapshots(spark, "abc", days=(JAN, JAN, None)), SPEC
    ).collect()
    assert {row.name for row in versions} == {"name 1"}
    assert len({row.version for row in versions}) == 3
    assert [row.text for row in versions if row.version is None] == ["c"]


def test_as_of_join_matches_version_valid_on_fact_date(spark):
    days = [None, date(2023, 12, 31), date(2024, 1, 31), FEB, FEB]
    facts_df = create_df(spark, "id int, day date", [(1, day) for day in days])
    joined_df = join_as_of(
        facts_df, full_history(make_snapshots(spark, "ab"), SPEC), SPEC, "day"
    )
    assert collect_sorted(joined_df.select("day", "text")) == list(
        zip(days, [None, None, "a", "b", "b"])
    )


def test_overlapping_versions_do_not_duplicate_facts(spark):
    history_df = full_history(make_snapshots(spark, "abc", days=(JAN, APR, FEB)), SPEC)
    facts_df = create_df(spark, "id int, day date", [(1, JAN), (1, MAR), (1, APR)])
    joined_df = join_as_of(facts_df, history_df, SPEC, "day")
    assert collect_sorted(joined_df.select("day", "text")) == [
        (JAN, "a"),
        (MAR, "c"),
        (APR, "c"),
    ]


def test_audit_timeline_reports_each_violation_type(spark):
    history_df = create_df(
        spark,
        "id string, valid_from date, valid_to date, is_current boolean",
        [
            *[
                (key, MAR, None, True)
                for key in (
                    "sound",
                    "gap",
                    "overlap",
                    "unclosed",
                    "doubled",
                    "two",
                    "two",
                )
            ],
            ("sound", JAN, MAR, False),
            ("gap", JAN, FEB, False),
            ("overlap", JAN, APR, False),
            ("unclosed", JAN, None, False),
            ("ended", JAN, FEB, False),
            *[("doubled", JAN, MAR, False)] * 3,
        ],
    )
    violations_df = audit_timeline(history_df, "id")
    assert violations_df.columns == [
        "id",
        "versions",
        "current_rows",
        "unclosed_rows",
        "gap_rows",
        "overlap_rows",
    ]
    assert collect_sorted(violations_df) == [
        ("doubled", 4, 1, 0, 0, 2),
        ("ended", 1, 0, 0, 0, 0),
        ("gap", 2, 1, 0, 1, 0),
        ("overlap", 2, 1, 0, 0, 1),
        ("two", 2, 2, 0, 0, 0),
        ("unclosed", 2, 1, 1, 0, 0),
    ]
