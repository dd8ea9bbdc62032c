"""Connected components using iterative graph contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from staranise.operators.frames import constant_rows
from staranise.operators.lookup import join_dimension, join_dimensions
from staranise.storage.scratch import materialize

# Finish small graphs on the driver: the last iterations would each run several Spark jobs to remove a few edges.
MAX_LOCAL_LINKS = 2000


def connected_components(
    raw_edges: DataFrame, max_local_links: int = MAX_LOCAL_LINKS
) -> DataFrame:
    """Label each non-isolated node with the lowest id in its connected component.

    Each iteration merges every node into the lowest-ranked node among itself and its neighbours, then
    remaps the edges to the merged nodes. The graph never grows, and the number of iterations is logarithmic
    in its size, regardless of its diameter.

    Args:
        raw_edges: Two columns of integer node ids. Direction, duplicates and self-loops are ignored.
        max_local_links: Once an iteration leaves at most this many edges, they are merged on the driver.

    Returns:
        ``node`` and ``component`` for every node that is connected to another node.
    """
    edges = _distinct_edges(raw_edges)
    merge_history: list[DataFrame] = []
    while not merge_history or edges.count() > max_local_links:
        merges = materialize(_choose_merges(edges, len(merge_history)), "merges")
        merge_history.append(merges)
        remapped_edges = join_dimensions(
            edges,
            {
                endpoint: merges.toDF(endpoint, f"merged_{endpoint}")
                for endpoint in ("low", "high")
            },
        )
        edges = _distinct_edges(remapped_edges.select("merged_low", "merged_high"))
    merge_history.append(_label_remaining_components(edges))

    # Propagate labels from the last iteration, which has the fewest nodes, back to the first.
    labels = merge_history.pop()
    for merges in reversed(merge_history):
        propagated = join_dimension(
            merges, labels.toDF("label", "final_label"), "label"
        )
        labels = propagated.select(
            "node", coalesce("final_label", "label").alias("label")
        )
    labels = materialize(labels, "labels")

    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return join_dimension(labels, component_ids, "label").drop("label")


def cluster_by_shared_value(
    pairs: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Cluster members that are linked by shared values, directly or transitively.

    Each member is linked only to the lowest member id with the same value. This yields the same components
    as linking all pairs, but needs only one edge per row, even for very frequent values.

    Returns:
        ``member_col`` and ``cluster`` (its lowest member id) for every member that shares a value with another.
    """
    min_members = pairs.groupBy(value_col).agg(F.min(member_col).alias("_lowest"))
    edges = join_dimension(pairs, min_members, value_col, "inner").select(
        member_col, "_lowest"
    )
    return materialize(
        connected_components(edges).toDF(member_col, "cluster"), "clusters"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return materialize(normalized.filter("low < high").distinct(), "edges")


def _choose_merges(edges: DataFrame, iteration: int) -> DataFrame:
    """Set each node's ``label`` to the lowest-ranked node among itself and its neighbours.

    Even iterations rank nodes by id, which collapses stars and dense clusters immediately. Odd iterations
    rank them by a new hash, which shrinks even a path of increasing ids by a constant factor.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(iteration)) if iteration % 2 else col(node_col)

    min_endpoint = when(sort_key("low") <= sort_key("high"), col("low")).otherwise(
        col("high")
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"), min_endpoint.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", sort_key("label")).alias("label")
    )


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    """Assign one ``label`` per component of a small graph, using union-find on the driver."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for low, high in edges.collect():
        min_root, max_root = sorted((find_root(low), find_root(high)))
        parents[max_root] = min_root
    merges = [{"node": node, "label": find_root(node)} for node in parents]
    return constant_rows(edges.sparkSession, merges, "node bigint, label bigint")
