import heapq
import math
import random

import pytest

from staranise.llm.hamming_search import nearest_codes, sign_code
from staranise.llm.jobs import nearest_embeddings, read_embeddings
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted

CODE_SCHEMA = "item bigint, code bigint"


def brute_force_search(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    queries, rows = (
        {row for row in dataset if None not in row} for dataset in (queries, rows)
    )
    results = []
    for query_id, query_code in queries:
        nearest = heapq.nsmallest(
            k,
            [
                (((query_code ^ code) % 2**64).bit_count(), item_id)
                for item_id, code in rows
            ],
        )
        results += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    return results


@pytest.mark.usefixtures("without_broadcasts")
def test_random_clustered_and_duplicate_codes_match_brute_force(spark):
    rng = random.Random(1)
    codes = (
        [rng.getrandbits(64) - 2**63 for _ in range(1500)]
        + [-1] * 700
        + [0, -(2**63), 2**63 - 1]
    )
    codes += [sum(1 << bit for bit in rng.sample(range(63), 2)) for _ in range(800)]
    rows = [*enumerate(codes), (None, 5), (5000, None), (0, codes[0]), (50, 77)]
    queries = [row for row in rows if not (row[0] or 0) % 50] + [(9000, 12345)]
    input_dfs = [
        with_clashing_columns(table(spark, CODE_SCHEMA, dataset), "query", "bucket")
        for dataset in (queries, rows)
    ]
    assert_same_rows(
        nearest_codes(*input_dfs, k=7, id_column="item").collect(),
        brute_force_search(queries, rows, 7),
    )


@pytest.mark.parametrize(
    ("queries", "rows"), [([(1, 0)], [(1, 0), (2, -1)]), ([(1, 0)], []), ([], [(1, 0)])]
)
def test_fewer_than_k_rows_and_empty_inputs(spark, queries, rows):
    result_df = nearest_codes(
        table(spark, CODE_SCHEMA, queries),
        table(spark, CODE_SCHEMA, rows),
        id_column="item",
    )
    assert_same_rows(result_df.collect(), brute_force_search(queries, rows, 10))


def test_sign_code_uses_all_dimensions(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0],
        [1.0] * 64,
        [1.0] * 64 + [-3.0],
        None,
        [],
        [1.0, None],
        [math.nan],
    ]
    codes_df = table(spark, "n int, vector array<double>", enumerate(vectors)).select(
        "n", sign_code("vector")
    )
    assert [code for _, code in collect_sorted(codes_df)] == [
        0b1001,
        -1,
        -2,
        None,
        None,
        None,
        None,
    ]


def test_full_recall_on_sample_data(spark, sample_dir):
    vectors = read_embeddings(spark, sample_dir).collect()
    rows = [
        (
            row.vec_id,
            sum(1 << bit for bit, value in enumerate(row.embedding) if value > 0),
        )
        for row in vectors
    ]
    expected = brute_force_search([row for row in rows if row[0] % 50 == 0], rows, 10)
    assert_same_rows(nearest_embeddings(spark, sample_dir).collect(), expected)
