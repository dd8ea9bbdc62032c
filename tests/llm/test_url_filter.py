"""Tests for URL filtering. All sites and lists are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from staranise.llm.url_filter import filter_captures, validity_intervals
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted

ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_on date"
CAPTURE_SCHEMA = "n int, url string, fetched_at timestamp_ntz"


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def reference_verdict(
    entries: list[tuple], host: str, path: str, fetched_on: date
) -> str:
    """Replay list entries up to the fetch date and return the action of the most specific active match."""
    latest_actions = {}
    sorted_entries = sorted(
        entries,
        key=lambda entry: (entry[3], ["remove", "allow", "block"].index(entry[2])),
    )
    for list_name, pattern, action, listed_on in sorted_entries:
        if listed_on <= fetched_on:
            latest_actions[list_name, pattern] = action
    matches = []
    for (_, pattern), action in latest_actions.items():
        domain, slash, prefix = pattern.partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            matches.append((len(domain), len(prefix), action))
    return max(matches)[2] if matches else "unlisted"


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("x", "A.example.", "block", day(1)),
        ("x", "https://a.example/", "BLOCK", day(3)),
        ("x", "a.example", "remove", day(5)),
        ("x", "a.example", "remove", day(7)),
        ("x", "a.example", "allow", day(7)),
        ("x", "a.example", "block", day(9)),
        (None, "a.example/b/", "block", None),
        (None, "a.example/b", "remove", day(2)),
        ("y", "never.example", "remove", day(1)),
        ("y", None, "block", day(1)),
        ("y", "", "block", day(1)),
        ("y", "a.example", None, day(1)),
    ]
    assert collect_sorted(
        validity_intervals(
            with_clashing_columns(table(spark, ENTRY_SCHEMA, entries * 2))
        )
    ) == [
        (None, "a.example/b", "block", None, day(2)),
        ("x", "a.example", "allow", day(7), day(9)),
        ("x", "a.example", "block", day(1), day(5)),
        ("x", "a.example", "block", day(9), None),
    ]


def test_filter_handles_edge_case_captures(spark):
    entries = [
        ("x", "bad.example", "block", day(10)),
        ("x", "bad.example", "remove", day(20)),
        ("x", "bad.example/fine", "allow", day(1)),
        ("x", "shop.example/a b", "block", day(1)),
        ("x", "192.0.2.1", "block", day(1)),
        ("x", "[2001:db8::1]", "block", day(1)),
        ("x", "2.7", "block", day(1)),
    ]
    listed_at = datetime(2024, 1, 10)
    removed_at = datetime(2024, 1, 20)
    epsilon = timedelta(microseconds=1)
    cases = [
        ("http://bad.example", listed_at - epsilon, "unlisted"),
        ("http://bad.example", listed_at, "block"),
        ("http://bad.example", removed_at - epsilon, "block"),
        ("http://bad.example", removed_at, "unlisted"),
        ("http://bad.example", None, "unlisted"),
        (" HTTPS://someone@WWW.Bad.Example.:8080?q=/fine ", listed_at, "block"),
        ("bad.example:80/finer", listed_at, "block"),
        ("//bad.example//fine/page#top", listed_at, "allow"),
        ("http://notbad.example/bad.example", listed_at, "unlisted"),
        ("http://bad.example@good.example/", listed_at, "unlisted"),
        ("http://shop.example/a%20b/c", None, "block"),
        ("http://shop.example/100%", listed_at, "unlisted"),
        ("http://192.0.2.1/", listed_at, "block"),
        ("http://192.0.2.7/", listed_at, "unlisted"),
        ("http://[2001:DB8::1]:80/", listed_at, "block"),
        ("http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, listed_at, "block"),
        *[
            (url, listed_at, "malformed")
            for url in (None, "", "http://", "not a url", "/relative")
        ],
    ]
    rows = [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)] * 2
    captures_df = with_clashing_columns(
        table(spark, CAPTURE_SCHEMA, rows), "Pattern", "day"
    )
    result = filter_captures(captures_df, table(spark, ENTRY_SCHEMA, entries)).collect()
    expected = [
        (n, verdict, verdict in ("allow", "unlisted"))
        for n, (_, _, verdict) in enumerate(cases)
    ] * 2
    assert_same_rows([(row.n, row.verdict, row.kept) for row in result], expected)
    assert_clashing_columns_preserved(result[0].asDict())


@pytest.mark.usefixtures("without_broadcasts")
def test_filter_matches_reference_on_random_histories(spark):
    rng = random.Random(1)
    hosts = [
        f"{subdomain}s{site}.example"
        for site in range(6)
        for subdomain in ("", "www.", "a.www.")
    ] + ["s0.example"] * 9
    paths = ["", "/a", "/a/b", "/ab"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            day(rng.randint(1, 20)),
        )
        for action in ["block", "allow", "remove", "remove"] * 40
    ]
    captures = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            datetime(2024, 1, rng.randint(1, 22), 13),
        )
        for _ in range(900)
    ]
    rows = [
        (n, f"https://{host}{path}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]
    captures_df = table(spark, CAPTURE_SCHEMA, rows)
    expected = [
        reference_verdict(entries, host, path, fetched_at.date())
        for host, path, fetched_at in captures
    ]
    assert len(set(expected)) == 3
    result_df = filter_captures(
        captures_df, table(spark, ENTRY_SCHEMA, entries)
    ).select("n", "verdict")
    assert_same_rows(result_df.collect(), enumerate(expected))


def test_filter_handles_empty_captures_and_entries(spark):
    entries_df = table(spark, ENTRY_SCHEMA, [])
    assert filter_captures(table(spark, CAPTURE_SCHEMA, []), entries_df).collect() == []
    assert (
        filter_captures(
            table(spark, CAPTURE_SCHEMA, [(1, "a.example", None)]), entries_df
        )
        .first()
        .verdict
        == "unlisted"
    )
