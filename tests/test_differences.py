from collections import Counter, defaultdict

from staranise.plans.model import PRIMARY_KEYS
from staranise.quality.differences import compare_rows, newest_batch_impact
from staranise.sources.registry import SOURCES
from tests.support import query_duckdb, create_df, write_exports


def test_rows_are_compared_as_multisets_per_key(spark):
    unchanged = [("reordered", 1, 2), ("reordered", 3, 4), (None, None, None)]
    old = [*unchanged, ("removed", 1, 1), ("moved", 1, None), *[("copied", 1, 1)] * 2]
    new = [*reversed(unchanged), ("moved", None, 1), *[("copied", 1, 1)] * 4]
    counts_df = compare_rows(
        *(create_df(spark, "id string, a int, b int", rows) for rows in (old, new)),
        "id",
    )
    assert counts_df.first().asDict() == {
        "added_keys": 0,
        "removed_keys": 1,
        "changed_keys": 2,
        "unchanged_keys": 2,
    }


def test_batch_impact_matches_full_row_comparison(spark, either_dir, tmp_path):
    previous_exports = {
        name: query_duckdb(
            either_dir,
            f"SELECT * FROM {name} QUALIFY batch_number < max(batch_number) OVER ()",
        )
        for name in SOURCES
    }
    previous_dir = write_exports(tmp_path, **previous_exports)

    def group_rows_by_key(data_dir, table):
        row_counts_by_key = defaultdict(Counter)
        for row in query_duckdb(
            data_dir, f"SELECT {PRIMARY_KEYS[table]}, * FROM {table}"
        ):
            row_counts_by_key[row[0]][row] += 1
        return row_counts_by_key

    expected = []
    for table in PRIMARY_KEYS:
        old, new = group_rows_by_key(previous_dir, table), group_rows_by_key(
            either_dir, table
        )
        match_counts = Counter(old[key] == new[key] for key in old.keys() & new.keys())
        expected.append(
            (
                table,
                len(new.keys() - old),
                len(old.keys() - new),
                match_counts[False],
                match_counts[True],
            )
        )
    assert sorted(newest_batch_impact(spark, either_dir).collect()) == sorted(expected)
