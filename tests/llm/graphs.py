"""Brute-force reference implementation of connected components."""

from collections.abc import Sequence

import numpy as np


def lowest_reachable_ids(
    adjacency: np.ndarray, ids: Sequence[int | None]
) -> list[int | None]:
    """Return the lowest non-null id in each node's component, given a symmetric adjacency matrix."""
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    while not np.array_equal(
        expanded := reachable.astype(np.float32) @ reachable > 0, reachable
    ):
        reachable = expanded
    components = ({ids[index] for index in np.flatnonzero(row)} for row in reachable)
    return [min(component - {None}, default=None) for component in components]
