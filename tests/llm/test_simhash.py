import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from staranise.llm.anchors import HammingCode, find_close_pairs
from staranise.llm.classes import with_component_minimum
from staranise.llm.jobs import near_duplicate_documents, read_documents
from staranise.llm.simhash import near_duplicate_classes, keep_first_per_class
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_clashing_columns_preserved,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.llm.graphs import compute_component_ids
from tests.support import assert_same_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(
        zip(
            ids,
            [f"{value:016x}" for value in fingerprints],
            compute_component_ids(ids, edges),
        )
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("parity_bits", "distance"), [(5, 2), (6, 2), (3, 2), (5, 3), (5, 1)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, parity_bits, distance
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for c in centres
        for _ in range(40)
    }
    signed_df = table(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    pairs = find_close_pairs(signed_df, distance, HammingCode(parity_bits)).collect()
    actual = [sorted(value % 2**64 for value in pair) for pair in pairs]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_xor_masks_yield_exactly_the_codewords_within_radius(spark):
    code = HammingCode(3)
    syndrome = code.syndrome(col("id"))
    rows = (
        spark.range(128)
        .select("id", syndrome, code.steps_to_anchors(syndrome, 3))
        .collect()
    )
    codewords = {word for word, word_syndrome, _ in rows if word_syndrome == 0}
    for word, _, masks in rows:
        assert {word ^ mask for mask in masks} == {
            codeword for codeword in codewords if (codeword ^ word).bit_count() <= 3
        }
        assert sum((codeword ^ word).bit_count() <= 1 for codeword in codewords) == 1


def test_cost_per_fingerprint_stays_bounded_as_corpus_grows():
    sizes = [0, 10**6, 10**9, 3 * 10**10, 10**12]
    codes = [HammingCode.fitting(size, 2) for size in sizes]
    costs = [code.cost(size, 2) for code, size in zip(codes, sizes)]
    assert [code.length for code in codes] == [31, 31, 31, 63, 63]
    assert max(costs) < 5 * min(costs)


@pytest.mark.usefixtures("many_tasks")
def test_chain_across_partitions_forms_one_connected_component(spark):
    nodes_df = spark.range(301).selectExpr("id AS node", "1000 - id AS value")
    components_df = with_component_minimum(
        nodes_df, spark.range(299).selectExpr("id", "id + 1"), "node", "value", "least"
    )
    assert collect_sorted(components_df.groupBy("least").count()) == [
        (700, 1),
        (701, 300),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_on_edge_cases_and_keeps_one_document_per_component(spark):
    rng = random.Random(2)
    original = generate_text(rng, 600)
    texts = [f"{original} {generate_text(rng, n % 5)}" for n in range(40)] + [
        generate_text(rng, 50) for _ in range(10)
    ]
    texts += [
        None,
        "",
        " \t",
        "One",
        "oNE\n",
        "É b",
        "é b",
        "a b c d",
        generate_text(rng, 200_000),
        "a a a a a b",
    ]
    rows = [
        *enumerate(texts),
        (41, texts[41]),
        (42, "another text under the same id"),
        (None, original),
        (None, "own"),
    ]
    docs = with_clashing_columns(
        table(spark, TEXT_SCHEMA, rows), "fingerprint", "document_key"
    )
    components_df = near_duplicate_classes(docs)
    expected = brute_force_dedup(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 0
            }
        )
        > 3
    )
    assert_same_rows(
        components_df.select("doc_id", "fingerprint", "component_id").collect(),
        expected,
    )

    deduped = keep_first_per_class(docs, components_df).collect()
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert_same_rows([row[:2] for row in deduped], representatives)
    assert_clashing_columns_preserved(deduped[0].asDict())


def test_empty_input(spark):
    assert near_duplicate_classes(table(spark, TEXT_SCHEMA, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    result_df = near_duplicate_documents(spark, sample_dir).drop("kept")
    assert_same_rows(
        result_df.collect(),
        brute_force_dedup(read_documents(spark, sample_dir).collect()),
    )
