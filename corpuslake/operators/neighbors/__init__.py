"""Nearest neighbor search without a full distance matrix.

Points are sorted in a locality-preserving order and partitioned into equal-sized blocks.
Distances are only computed between two blocks at a time, so dense clusters can't overload a task.
Input is a bigint ``id`` with an array ``point``; output is ``id``, ``place``, ``neighbor_id``, ``distance``.
"""

from corpuslake.operators.neighbors.approximate import approximate_neighbors
from corpuslake.operators.neighbors.exact import METRICS, nearest_neighbors

__all__ = ["METRICS", "approximate_neighbors", "nearest_neighbors"]
