import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, count_if, md5, unhex

from staranise.crosscheck import crosscheck_sql
from staranise.llm.bloom import SHARD_BYTES, find_duplicate_candidates
from staranise.llm.jobs import boilerplate_lines
from staranise.llm.line_dedup import LineRule, dedup_lines
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan

RESULT_COLUMNS = ["doc_id", "deduped_text", "n_lines", "n_dropped"]


def brute_force_dedup(rows: list[tuple], rule: LineRule) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return "".join(
            char.lower() if char.isascii() else char for char in line.strip(" \t\v\f\r")
        )

    docs_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        for key in {normalize_line(line) for line in (row[1] or "").split("\n")}:
            docs_by_key[key].append(row)

    results = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        retained_lines = []
        seen = set()
        for line, key in zip(lines, map(normalize_line, lines)):
            is_duplicate = (
                len(key) >= rule.min_length
                and len(docs_by_key[key]) >= rule.min_documents
            )
            if not is_duplicate or (
                rule.keep_first and docs_by_key[key][0] == row and key not in seen
            ):
                retained_lines.append(line)
            seen.add(key)
        results.append(
            (
                row[0],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    common_lines = [
        "Menu",
        " menu\t\r",
        "MENU",
        "É",
        "é",
        "",
        " ",
        " menu",
        *[generate_text(rng, 3) for _ in range(40)],
    ]
    rows = [
        (
            n,
            "\n".join(
                [*rng.choices(common_lines, k=4), generate_text(rng, 8), "footer"]
            ),
        )
        for n in range(60)
    ]
    long_text = "\n".join(
        [*(generate_text(rng, 12) for _ in range(20_000)), "footer", "footer"]
    )
    rows += [(60, None), (61, ""), (62, "\n"), (63, "own\nown"), (63, "own\nown")]
    return [*rows, (None, "footer"), (64, long_text)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("rule", "limits"),
    [
        (LineRule(), {}),
        (LineRule(), {"max_filter_bytes": 0, "max_broadcast_keys": 0}),
        (LineRule(min_documents=5, keep_first=False), {}),
        (LineRule(min_documents=3, min_length=2), {"max_broadcast_keys": 0}),
    ],
)
def test_matches_brute_force_below_and_above_broadcast_limits(spark, rule, limits):
    rows = make_edge_case_rows()
    actual = dedup_lines(
        with_clashing_columns(table(spark, TEXT_SCHEMA, rows), "N_LINES"),
        rule,
        **limits,
    ).collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual],
        brute_force_dedup(rows, rule),
    )
    assert_clashing_columns_preserved(actual[0].asDict())


@pytest.mark.parametrize(
    ("filter_bytes", "fewest", "most"),
    [
        (9 * SHARD_BYTES, 0, 0.02),
        (SHARD_BYTES, 0, 0.02),
        (SHARD_BYTES // 8, 0, 0.15),
        (SHARD_BYTES // 32, 0.6, 0.75),
    ],
    ids=["whole", "folded", "folded to the utmost", "a third covered"],
)
def test_bloom_filters_have_no_false_negatives_and_bounded_false_positives(
    spark, filter_bytes, fewest, most
):
    ids_df = spark.range(0, 400_000, 1, 4).union(spark.range(1000))
    digests_df = ids_df.withColumn("digest", unhex(md5(col("id").cast("string"))))
    candidates_df = find_duplicate_candidates(digests_df, "digest", filter_bytes)
    true_positives, false_positives = candidates_df.select(
        count_if(col("id") < 1000), count_if(col("id") >= 1000)
    ).first()
    assert true_positives == 2000 and fewest < false_positives / 400_000 < most
    assert "Exchange" not in get_physical_plan(candidates_df)


def test_empty_input(spark):
    assert dedup_lines(table(spark, TEXT_SCHEMA, [])).collect() == []


def test_sample_data_matches_reference_sql_without_shuffling_text(spark, sample_dir):
    result_df = boilerplate_lines(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            result_df.collect(),
            connection.sql(crosscheck_sql("boilerplate_lines")).fetchall(),
        )
