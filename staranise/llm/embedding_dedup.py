"""Find near-duplicate embeddings with an exact cosine similarity join, using dual-tree traversal of cover trees."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from staranise.llm.blocks import ship_package
from staranise.llm.cells import split_into_cells
from staranise.llm.classes import component_roots, with_component_minimum
from staranise.llm.cover_tree import (
    PAIR_BATCH_SIZE,
    CoverTree,
    build_tree,
    cosine_to_distance,
)
from staranise.llm.rows import is_finite_vector, pack_rows, unpack_rows
from staranise.operators.frames import evaluate_once
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    cell_size: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Match exactly those vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Identical vectors are deduplicated first, then partitioned into cells with one cover tree each. A task traverses
    the trees of each candidate cell pair and emits match counts and a spanning forest rather than all matching pairs.
    Pruning depends on structure in the data: on high-dimensional noise the cost is quadratic.

    Vectors that are null, empty or zero, or have a null or non-finite component, match nothing. Vectors of
    different lengths never match. Each row counts as a separate vector, including duplicates and rows with null ids.

    Args:
        df: The input DataFrame.
        min_cosine: Cosine similarity threshold, at most 1.
        cell_size: Maximum vectors per cell. A task needs ``cell_size ** 2`` bytes; smaller cells shuffle more data.
        id_column: The id column used to label connected components.
        vector_column: A column of numeric arrays.
        within: Optional blocking key column. Vectors are compared only if their keys are equal and non-null.

    Returns:
        All input rows, with these columns added or replaced: ``n_links``, the number of other rows matched directly;
        ``component_id``, the minimum id in the row's connected component; and ``kept``, whether the row has that id.
    """
    if not -1 <= min_cosine <= 1 or cell_size < 1:
        raise ValueError("min_cosine must be between -1 and 1, and cell_size positive")
    vector = col(vector_column)
    blocking_key = col(within) if within else lit(0)
    is_valid = (
        is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
        & blocking_key.isNotNull()
    )
    dedup_key = when(
        is_valid, struct(blocking_key.alias("label"), vector.alias("vector"))
    )
    keyed = pack_rows(df, value=dedup_key, id=col(id_column))

    deduped = (
        keyed.dropna(subset="value")
        .groupBy("value")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    deduped = materialize(
        deduped.withColumn("point", monotonically_increasing_id()), "vectors"
    )
    matches = materialize(
        _traverse_cells(deduped, min_cosine, cell_size), "vector_links"
    )

    components = with_component_minimum(
        deduped, matches.select("point", "root"), "point", "id", "lowest_id"
    )
    counts = components.join(
        matches.groupBy("point").agg(F.sum("links").alias("links")), "point", "left"
    )
    degree = zeroifnull("links") + col("copies") - 1
    duplicates = materialize(
        counts.select("value", "lowest_id", degree.alias("links")).filter("links > 0"),
        "linked",
    )

    component_id = coalesce("lowest_id", "id")
    return unpack_rows(
        join_dimension(keyed, duplicates, "value"),
        n_links=zeroifnull("links"),
        component_id=component_id,
        kept=col("id").eqNullSafe(component_id),
    )


def _traverse_cells(deduped: DataFrame, min_cosine: float, cell_size: int) -> DataFrame:
    """Return, per cell pair and matched ``point``, its match count ``links`` (with duplicates) and local ``root``."""
    spark = deduped.sparkSession
    ship_package(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members, pairs = split_into_cells(
        materialize(_normalize_vectors(deduped), "units"),
        cosine_to_distance(min_cosine),
        cell_size,
    )
    members = members.join(deduped.select("point", "copies"), "point").repartition(
        num_partitions, "node"
    )
    schema = "point bigint, vector array<double>, node bigint, copies bigint, position int, top_level int"
    trees = materialize(
        members.groupBy("node").applyInArrow(_build_cell_tree, schema), "trees"
    )

    def match_cell_pair(cell_ids: tuple[pa.Scalar, ...], points: pa.Table) -> pa.Table:
        return _link_trees(cell_ids, points, min_cosine)

    pair_cells = pairs.select(
        "one", "other", explode(array_distinct(array("one", "other"))).alias("node")
    )
    pair_groups = (
        trees.join(pair_cells, "node")
        .repartition(num_partitions, "one", "other")
        .groupBy("one", "other")
    )
    return pair_groups.applyInArrow(
        match_cell_pair, "point bigint, links bigint, root bigint"
    )


def _normalize_vectors(deduped: DataFrame) -> DataFrame:
    """L2-normalize each vector, first scaling by its largest absolute component to avoid overflow and underflow."""

    def divide_vectors(df: DataFrame, divisor: Column) -> DataFrame:
        quotients = transform("vector", lambda x: x / col("divisor"))
        return (
            evaluate_once(df, {"divisor": divisor})
            .withColumn("vector", quotients)
            .drop("divisor")
        )

    group_key = struct("value.label", size("value.vector").alias("length")).alias(
        "group"
    )
    vectors = deduped.select(
        "point", group_key, col("value.vector").cast("array<double>").alias("vector")
    )
    scaled = divide_vectors(
        vectors, greatest(array_max("vector"), -array_min("vector"))
    )
    return divide_vectors(
        scaled, sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    )


def _build_cell_tree(cell: pa.Table) -> pa.Table:
    order, top_levels = build_tree(_to_matrix(cell))
    ordered = cell.take(order).append_column(
        "position", pa.array(np.arange(len(order), dtype=np.int32))
    )
    return ordered.append_column("top_level", pa.array(top_levels))


def _link_trees(
    cell_ids: tuple[pa.Scalar, ...], points: pa.Table, min_cosine: float
) -> pa.Table:
    cells = [
        points.filter(pc.equal(points["node"], cell_id)).sort_by("position")
        for cell_id in cell_ids
    ]
    left_tree, right_tree = [
        CoverTree(_to_matrix(cell), cell["top_level"].to_numpy()) for cell in cells
    ]
    adjacency = left_tree.links(right_tree, min_cosine)
    if cell_ids[0] == cell_ids[1]:
        points, adjacency, right_offset = cells[0], np.triu(adjacency, 1), 0
    else:
        points, right_offset = pa.concat_tables(cells), cells[0].num_rows

    point_ids = points["point"].to_numpy()
    copies = points["copies"].to_numpy()
    degrees = np.zeros(len(point_ids), np.int64)
    roots = np.arange(len(point_ids))
    batch_size = PAIR_BATCH_SIZE // adjacency.shape[1] + 1
    for start in range(0, len(adjacency), batch_size):
        rows, columns = np.divmod(
            np.flatnonzero(adjacency[start : start + batch_size]), adjacency.shape[1]
        )
        src, dst = rows + start, columns + right_offset
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = component_roots(len(point_ids), roots[src], roots[dst])[roots]
    return pa.table(
        {"point": point_ids, "links": degrees, "root": point_ids[roots]}
    ).filter(degrees > 0)


def _to_matrix(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["vector"]).to_numpy().reshape(points.num_rows, -1)
