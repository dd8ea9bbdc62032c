"""Partition unit vectors into cells of bounded size and find the cell pairs that may contain nearby vectors.

This runs the top levels of the embedding join's dual-tree traversal, which are too large for a single task. Each node
is a ball with a measured covering radius. A node pair is expanded only if its balls are within the distance threshold.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    col,
    collect_list,
    inline_outer,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staranise.llm.cover_tree import TOLERANCE
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

_MAX_CHILDREN = 16


def split_into_cells(
    points: DataFrame, max_distance: float, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Recursively partition each group of points into cells of at most ``cell_size`` points.

    Args:
        points: A materialized DataFrame with a unique ``point`` id, its unit ``vector`` and its ``group``.
        max_distance: Euclidean distance threshold within which points must be compared.
        cell_size: Maximum number of points per cell.

    Returns:
        The cell assignments (``point``, ``vector`` and cell id ``node``), and the cell pairs (``one``, ``other``) that
        may hold same-group points within ``max_distance``. Each pair appears once, and all self-pairs are included.
    """
    roots = materialize(
        points.groupBy("group").agg(
            F.min("point").alias("node"), F.count("*").alias("size")
        ),
        "roots",
    )
    members = join_dimension(points, roots.drop("size"), "group").select(
        "point", "vector", "node"
    )
    nodes = roots.select("node", "size")
    pairs = nodes.selectExpr("node AS one", "node AS other")
    for depth in count():
        if nodes.filter(col("size") > cell_size).isEmpty():
            return members.select("point", "vector", "node"), pairs
        members = materialize(
            _assign_to_child_nodes(
                members, nodes.select("node", "size"), depth, cell_size
            ),
            "members",
        )
        nodes = materialize(_bounding_balls(members), "balls")
        pairs = materialize(_child_pairs(pairs, nodes, max_distance), "ball_pairs")


def _assign_to_child_nodes(
    members: DataFrame, nodes: DataFrame, depth: int, cell_size: int
) -> DataFrame:
    """Assign each point to the nearest centre sampled from its node. The centre's point id becomes the child node id.

    Dense groups get centres in proportion to their size, and ties are broken pseudo-randomly, so splits make progress.
    """
    members = members.select("point", "vector", "node")
    sample_rank = row_number().over(
        Window.partitionBy("node").orderBy(xxhash64("point", lit(depth)), "point")
    )
    sampled = members.withColumn("place", sample_rank).filter(
        col("place") <= _MAX_CHILDREN
    )
    num_centres = when(
        col("size") > cell_size, ceil(1.5 * col("size") / cell_size)
    ).otherwise(1)
    centres = sampled.join(nodes, "node").filter(col("place") <= num_centres)
    centres = centres.groupBy("node").agg(
        collect_list(struct("point", "vector")).alias("centres")
    )

    def score_centre(centre: Column) -> Column:
        tie_break = xxhash64("point", centre["point"], lit(depth))
        distance = _euclidean_distance(col("vector"), centre["vector"])
        return struct(
            distance.alias("distance"),
            tie_break.alias("tie_break"),
            centre["point"].alias("node"),
        )

    joined = join_dimension(members, materialize(centres, "centres"), "node")
    nearest = array(array_min(transform("centres", score_centre)))
    return joined.select(
        "point", "vector", col("node").alias("parent"), inline_outer(nearest)
    ).drop("tie_break")


def _bounding_balls(members: DataFrame) -> DataFrame:
    node_stats = members.groupBy("parent", "node").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )
    return node_stats.join(
        members.selectExpr("point AS node", "vector AS centre"), "node"
    )


def _child_pairs(pairs: DataFrame, balls: DataFrame, max_distance: float) -> DataFrame:
    """Expand each node pair into at most 256 child pairs, pruning those whose bounding balls are too far apart."""
    left = balls.select(
        col("parent").alias("one"), struct("node", "centre", "radius").alias("a")
    )
    right = left.toDF("other", "b")
    lower_bound = (
        _euclidean_distance(col("a.centre"), col("b.centre"))
        - col("a.radius")
        - col("b.radius")
    )
    candidates = (
        pairs.join(left, "one")
        .join(right, "other")
        .filter("one != other OR a.node <= b.node")
    )
    return candidates.filter(lower_bound <= max_distance + TOLERANCE).selectExpr(
        "a.node AS one", "b.node AS other"
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    differences = zip_with(left, right, lambda a, b: a - b)
    return sqrt(aggregate(differences, lit(0.0), lambda acc, x: acc + x * x))
