"""Cover trees over unit vectors and dual-tree traversal: the task-local part of the embedding join.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (ICML 2006). Level 0 is a single node
that covers the whole sphere, and the covering radius halves at each level. A point that is a node's centre
on one level is a centre on all deeper ones, so a tree is stored as each point's *top level*, in depth-first order.
"""

import math
from typing import NamedTuple

import numpy as np

from staranise.llm.blocks import concatenated_ranges

# At this level every point is its own leaf node, regardless of the distance to its neighbours.
LEAF_LEVEL = 16

# Slack added to distance bounds. It exceeds the rounding error of a distance computed from a dot product.
TOLERANCE = 1e-6

# Number of node pairs compared per batch, which bounds memory usage.
PAIR_BATCH_SIZE = 1 << 19


class _Level(NamedTuple):
    """The nodes of one tree level. Each node is a contiguous range of points, starting with its centre."""

    starts: np.ndarray
    stops: np.ndarray
    radii: np.ndarray


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the point indices and their top levels, both in depth-first order.

    The children of a node on level ``i`` lie more than ``2 ** -i`` apart and cover its points within that radius.
    """
    order = []
    top_levels = np.zeros(len(points), np.int32)
    stack = [(np.arange(len(points)), 0)]
    while stack:
        members, level = stack.pop()
        if len(members) == 1 or level == LEAF_LEVEL - 1:
            top_levels[members[1:]] = LEAF_LEVEL
            order.append(members)
            continue
        children = [
            members[child] for child in _greedy_cover(points[members], 2.0**-level)
        ]
        top_levels[[child[0] for child in children[1:]]] = level + 1
        stack.extend((child, level + 1) for child in reversed(children))
    order = np.concatenate(order)
    return order, top_levels[order]


class CoverTree:
    """A cover tree. Expects points and top levels in the depth-first order returned by ``build_tree``."""

    def __init__(self, points: np.ndarray, top_levels: np.ndarray) -> None:
        self.points = points
        self._levels = []
        for level in range(top_levels.max() + 1):
            starts = np.flatnonzero(top_levels <= level)
            stops = np.append(starts[1:], len(points))
            centre_distances = np.linalg.norm(
                points - points[np.repeat(starts, stops - starts)], axis=1
            )
            self._levels.append(
                _Level(starts, stops, np.maximum.reduceat(centre_distances, starts))
            )

    def links(self, other: "CoverTree", min_cosine: float) -> np.ndarray:
        """Return a boolean matrix of the (self, other) point pairs with cosine similarity of at least ``min_cosine``.

        Uses dual-tree traversal. A node pair is pruned if its centre distance exceeds the distance threshold plus
        both covering radii. If it is within the threshold minus both radii, all of its point pairs match.
        """
        adjacency = np.zeros((len(self.points), len(other.points)), bool)
        max_distance = cosine_to_distance(min_cosine)
        root = np.zeros(1, np.intp)
        stack = [(0, root, root)]
        while stack:
            level, left_ids, right_ids = stack.pop()
            if len(left_ids) > 1 and len(left_ids) * len(right_ids) > PAIR_BATCH_SIZE:
                stack.extend(
                    (level, half, right_ids) for half in np.array_split(left_ids, 2)
                )
                continue
            left = self._nodes(level, left_ids)
            right = other._nodes(level, right_ids)
            cosines = self.points[left.starts] @ other.points[right.starts].T
            # Prefilter using the largest right-side radius, which is cheaper to test and prunes most pairs.
            search_radii = max_distance + left.radii + right.radii.max() + TOLERANCE
            rows, columns = np.nonzero(cosines >= 1 - search_radii[:, None] ** 2 / 2)
            cosines = cosines[rows, columns]

            distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            margins = left.radii[rows] + right.radii[columns] + TOLERANCE
            is_leaf_pair = (left.stops - left.starts == 1)[rows] & (
                right.stops - right.starts == 1
            )[columns]
            is_match = is_leaf_pair & (cosines >= min_cosine)
            adjacency[left.starts[rows[is_match]], right.starts[columns[is_match]]] = (
                True
            )

            all_match = ~is_leaf_pair & (distances + margins <= max_distance)
            for row, neighbours in _group_by_row(rows[all_match], columns[all_match]):
                right_points = concatenated_ranges(
                    right.starts[neighbours], right.stops[neighbours]
                )
                adjacency[left.starts[row] : left.stops[row], right_points] = True

            needs_expansion = (
                ~is_leaf_pair & ~all_match & (distances - margins <= max_distance)
            )
            for row, neighbours in _group_by_row(
                rows[needs_expansion], columns[needs_expansion]
            ):
                children = self._children(level, left_ids[[row]]), other._children(
                    level, right_ids[neighbours]
                )
                stack.append((level + 1, *children))
        return adjacency

    def _level(self, level: int) -> _Level:
        return self._levels[min(level, len(self._levels) - 1)]

    def _nodes(self, level: int, node_ids: np.ndarray) -> _Level:
        return _Level(*[values[node_ids] for values in self._level(level)])

    def _children(self, level: int, node_ids: np.ndarray) -> np.ndarray:
        parents = self._level(level)
        child_starts = self._level(level + 1).starts
        lo = child_starts.searchsorted(parents.starts[node_ids])
        hi = child_starts.searchsorted(parents.stops[node_ids])
        return concatenated_ranges(lo, hi)


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Build a greedy cover by repeatedly grouping the first uncovered point with all uncovered points in ``radius``."""
    uncovered = np.ones(len(points), bool)
    groups = []
    while len(remaining := np.flatnonzero(uncovered)):
        # Many centres so far suggest many more to come, so batch more candidates into each matrix product.
        candidates = remaining[
            : min(len(groups), PAIR_BATCH_SIZE // len(remaining)) + 1
        ]
        for centre, in_radius in zip(
            candidates, points[candidates] @ points[remaining].T >= 1 - radius**2 / 2
        ):
            if uncovered[centre]:
                neighbours = remaining[in_radius]
                groups.append(neighbours[uncovered[neighbours]])
                uncovered[neighbours] = False
    return groups


def _group_by_row(rows: np.ndarray, columns: np.ndarray) -> zip:
    unique_rows, starts = np.unique(rows, return_index=True)
    return zip(unique_rows, np.split(columns, starts)[1:])
