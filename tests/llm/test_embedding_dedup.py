import math

import numpy as np
import pytest

from staranise.llm.cells import split_into_cells
from staranise.llm.cover_tree import LEAF_LEVEL, CoverTree, build_tree
from staranise.llm.embedding_dedup import near_duplicate_vectors
from staranise.llm.jobs import near_duplicate_embeddings, read_embeddings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    table,
    with_clashing_columns,
)
from tests.llm.graphs import compute_component_ids
from tests.support import assert_same_rows, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered unit vectors, with noise ranging from rounding error to well beyond the dedup threshold."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points = centres + rng.normal(size=centres.shape) * rng.choice(
        [1e-9, 0.01, 0.1, 0.15, 1], size=(count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_cover_tree(points: np.ndarray) -> CoverTree:
    order, top_levels = build_tree(points)
    return CoverTree(points[order], top_levels)


def brute_force_dedup(rows: list[tuple], min_cosine: float) -> list[tuple]:
    valid_vectors = {}
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            valid_vectors[index] = (label, len(vector)), np.array(
                vector
            ) / np.linalg.norm(vector)
    edges = [
        (a, b)
        for a, (group_a, vector_a) in valid_vectors.items()
        for b, (group_b, vector_b) in valid_vectors.items()
        if a != b and group_a == group_b and vector_a @ vector_b >= min_cosine
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, compute_component_ids(ids, edges)
        )
    ]


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = generate_clustered_vectors(1, 400, 5)
    order, top_levels = build_tree(points)
    points = points[order]
    assert sorted(order) == list(range(400))
    for level in range(1, LEAF_LEVEL):
        centres = np.flatnonzero(top_levels <= level)
        assigned_centres = centres[np.cumsum(top_levels <= level) - 1]
        assert (
            np.linalg.norm(points - points[assigned_centres], axis=1).max()
            <= 2 ** (1 - level) + 1e-9
        )
        parents = np.cumsum(top_levels < level)[centres]
        distances = np.linalg.norm(points[centres, None] - points[centres], axis=2)
        assert (
            distances[np.triu(parents[:, None] == parents, 1)] > 2 ** (1 - level) - 1e-9
        ).all()


@pytest.mark.parametrize("dimensions", [1, 2, 8, 64])
@pytest.mark.parametrize("min_cosine", [0.9999, 0.98, 0.3, -0.5])
def test_dual_tree_traversal_matches_brute_force(dimensions, min_cosine):
    points = generate_clustered_vectors(2, 500, dimensions)
    left = make_cover_tree(points[:300])
    right = make_cover_tree(points[300:])
    singleton = make_cover_tree(points[:1])
    for a, b in [
        (left, right),
        (left, left),
        (singleton, right),
        (singleton, singleton),
    ]:
        assert np.array_equal(
            a.links(b, min_cosine), a.points @ b.points.T >= min_cosine
        )


def test_cell_sizes_are_bounded_and_distant_pairs_are_pruned(spark):
    angles = np.linspace(0, 2 * math.pi, 2000, endpoint=False).tolist()
    circle = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    members_df, pairs_df = split_into_cells(
        table(spark, "point bigint, vector array<double>, `group` int", circle),
        0.01,
        50,
    )
    sizes = [size for _, size in collect_sorted(members_df.groupBy("node").count())]
    assert sum(sizes) == 2000 and max(sizes) <= 50
    assert pairs_df.count() < 4 * len(sizes)


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_vectors_match_brute_force_across_cells(spark):
    vectors = generate_clustered_vectors(3, 500, 8).astype(np.float32).tolist()
    first = vectors[0]
    rows = [(n, vector, n % 5 // 4) for n, vector in enumerate(vectors)]
    rows += [(500 + n, first, 0) for n in range(100)] + [
        (600 + n, [2.0**n * x for x in first], 0) for n in range(50)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [None] * 8,
        [math.nan, *first[1:]],
        [math.inf] * 8,
        first[:7],
    ]
    for n, vector in enumerate(edge_cases * 2):
        rows.append((700 + n, vector, 0))
    rows += [
        (800, first, None),
        (801, first, None),
        (None, first, 0),
        (None, first, 7),
        rows[3],
        (3, first, 1),
    ]
    vectors_df = with_clashing_columns(
        table(spark, VECTOR_SCHEMA, rows), "links", "KEPT"
    )
    actual = near_duplicate_vectors(vectors_df, cell_size=40, within="label").collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual],
        brute_force_dedup(rows, 0.98),
    )
    assert_clashing_columns_preserved(actual[0].asDict())


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    vectors_df = table(
        spark,
        "vec_id bigint, embedding array<double>",
        enumerate([[1e300, 2e300], [1e-300, 2e-300]]),
    )
    assert collect_sorted(
        near_duplicate_vectors(vectors_df).select(RESULT_COLUMNS)
    ) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_empty_input(spark):
    assert near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).collect() == []


def test_sample_data_matches_brute_force_at_low_threshold(spark, sample_dir):
    expected = brute_force_dedup(read_embeddings(spark, sample_dir).collect(), 0.3)
    assert any(degree for _, degree, _, _ in expected)
    assert_same_rows(
        near_duplicate_embeddings(spark, sample_dir, 0.3).collect(), expected
    )
