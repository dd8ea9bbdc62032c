"""Pure-Python reference implementation of connected components."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component. Edges are pairs of row indices."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    min_ids = {}
    for start in range(len(ids)):
        if start not in min_ids:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = set().union(*[neighbours[row] for row in frontier]) - visited
            min_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[row] for row in visited if ids[row] is not None), default=None
                ),
            )
    return [min_ids[row] for row in range(len(ids))]
