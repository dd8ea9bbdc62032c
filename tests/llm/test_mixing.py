import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from staranise.llm.jobs import source_mix
from staranise.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    repeat_copies,
    word_count,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        expected_sample_size = sum(row.inclusion * row.size for row in source_rows)
        assert expected_sample_size == pytest.approx(
            source_rows[0].target % (sizes[source] or 1), abs=1e-3
        )


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_sources_meet_redistributed_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "Z": 200,
        "é": 3,
        "\U0001f600": 50,
        "￮": 95,
        "": 20,
        None: 100,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, rng.randint(0, 500)) for n, source in enumerate(sources)]
    rows += [
        (None, "hot", 7),
        (None, "hot", 7),
        (-1, "hot", None),
        (-2, "blank", 0),
        (-3, "Z", 30_000),
    ]

    def run_mixing(num_partitions: int) -> list:
        docs = with_clashing_columns(
            table(spark, DOCUMENT_SIZE_SCHEMA, rows, num_partitions), "TARGET", "draw"
        )
        return mix_sources(docs, cyclic_weights([1, 2, 3]), col("words")).collect()

    actual = run_mixing(2)
    assert len(actual) == len(rows) and Counter(actual) == Counter(run_mixing(7))
    assert_meets_targets(actual)
    assert_clashing_columns_preserved(actual[0].asDict(), "size")


@pytest.mark.usefixtures("without_broadcasts", "many_tasks")
def test_rows_with_tied_sampling_keys_are_split_at_sample_cutoff(spark):
    rows = [(7, "repeated", 10, "same")] * 900 + [
        (None, "unnamed", 10, f"text {n}") for n in range(600)
    ]
    rows += [(n, "plain", 10, "own") for n in range(100, 1600)]

    def run_mixing(num_partitions: int) -> list:
        docs = with_clashing_columns(
            table(spark, f"{DOCUMENT_SIZE_SCHEMA}, text string", rows, num_partitions),
            "drawn",
            "number",
        )
        return mix_sources(docs, cyclic_weights([1, 2, 3]), col("words")).collect()

    actual = run_mixing(2)
    assert len(actual) == len(rows) and Counter(actual) == Counter(run_mixing(7))
    assert_meets_targets(actual)
    assert_clashing_columns_preserved(actual[0].asDict(), "size")


def test_weighted_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    columns = [
        "id AS doc_id",
        "if(id < 20000, 'a', 'b') AS source",
        "1 + id % 2 * 2 AS grade",
    ]
    docs = spark.range(30_000).selectExpr(*columns)
    mixed_df = mix_sources(
        docs,
        named_weights({"a": 1}),
        lit(1),
        share=0.9,
        preference=lambda _: col("grade"),
    )
    sample_counts = Counter(
        collect_sorted(repeat_copies(mixed_df).select("source", "grade"))
    )
    assert sum(sample_counts.values()) == 27_000
    assert sample_counts == pytest.approx({("a", 1): 11_750, ("a", 3): 15_250}, abs=120)


def test_inclusion_probability_is_capped_at_one_and_excess_is_redistributed(spark):
    grade_expr = "element_at(array(1, 2, 20, 400), int(id % 4) + 1) AS grade"
    docs = spark.range(8000).selectExpr("id AS doc_id", "'a' AS source", grade_expr)
    mixed_df = mix_sources(
        docs,
        named_weights({"a": 1}),
        lit(1),
        share=0.8,
        preference=lambda _: col("grade"),
    )
    _, probabilities, sample_counts = zip(
        *collect_sorted(
            mixed_df.groupBy("grade").agg(avg("inclusion"), F.sum("copies"))
        )
    )
    assert probabilities == pytest.approx((0.4, 0.8, 1, 1))
    assert (
        sum(sample_counts) == 6400
        and sample_counts[2:] == (2000, 2000)
        and sample_counts[:2] == pytest.approx((800, 1600), abs=45)
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = table(
        spark,
        TEXT_SCHEMA,
        enumerate([None, "", " \t\v", "a b c\x1cd", " a\r\nb\fc ", "a " * 500_000]),
    )
    assert [
        count for _, count in collect_sorted(docs.select("doc_id", word_count("text")))
    ] == [0, 0, 0, 2, 3, 500_000]


def test_empty_input(spark):
    assert (
        mix_sources(
            table(spark, DOCUMENT_SIZE_SCHEMA, []), cyclic_weights([1]), col("words")
        ).collect()
        == []
    )


def test_sample_data_meets_targets_without_python_udfs(spark, sample_dir):
    mixed_df = source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(mixed_df)
    assert_meets_targets(mixed_df.collect())
