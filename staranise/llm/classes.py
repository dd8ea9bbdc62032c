"""Group nodes into connected components, first reducing the edges locally within each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from staranise.llm.blocks import coalesce_batches, ship_package
from staranise.operators.components import connected_components
from staranise.operators.lookup import join_dimension
from staranise.storage.scratch import materialize

# Number of edges a task reduces per batch.
_EDGE_BATCH_SIZE = 1 << 20


def with_component_minimum(
    nodes: DataFrame,
    edges: DataFrame,
    node_column: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the minimum of ``value_column`` over each node's connected component, including itself.

    Args:
        nodes: A materialized DataFrame with one row per node.
        edges: An edge list with two columns of node ids.
        node_column: The 64-bit integer id column that the edges reference.
        value_column: Any orderable column.
        output_column: The name of the new column.
    """
    ship_package(nodes.sparkSession)
    star_edges = (
        edges.toDF("one", "other")
        .hint("rebalance", "one")
        .mapInArrow(_to_star_edges, "one bigint, other bigint")
    )
    # A retried task may emit different edges, so materialize them before a shuffle splits them across partitions.
    components = connected_components(
        materialize(star_edges, "stars"), max_local_links=0
    )
    components = materialize(components.toDF(node_column, "_class"), "components")
    members = nodes.select(node_column, value_column).join(components, node_column)
    component_minima = members.groupBy("_class").agg(
        F.min(value_column).alias("_least")
    )
    node_minima = join_dimension(
        components, materialize(component_minima, "minima"), "_class"
    ).drop("_class")
    return (
        nodes.join(node_minima, node_column, "left")
        .withColumn(output_column, coalesce("_least", value_column))
        .drop("_least")
    )


def component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph with ids 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with one edge from each node to its component root, preserving connectivity."""
    for endpoints in coalesce_batches(batches, _EDGE_BATCH_SIZE):
        nodes, indices = np.unique(
            pa.concat_arrays(endpoints).to_numpy(), return_inverse=True
        )
        yield pa.record_batch(
            {
                "one": nodes,
                "other": nodes[component_roots(len(nodes), *indices.reshape(2, -1))],
            }
        )
