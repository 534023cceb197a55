"""A vantage-point tree for batched k-nearest-neighbour search over one shard of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges

# Relative tolerance that prevents floating-point error from pruning a true neighbour.
_ROUNDING_TOLERANCE = 1e-9
_NO_ID = np.iinfo(np.int64).max


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances."""
    return np.sqrt(np.square(left - right).sum(axis=1))


@dataclass(frozen=True)
class VantageTree:
    """An array-backed tree where each node is a range: its vantage point, the inner subtree, then the outer subtree.

    ``shells[start, child]`` holds the minimum and maximum distance from the vantage point at ``start`` to that subtree.
    Splitting by rank keeps the tree balanced even with duplicate points. A range of up to ``leaf_size`` is a leaf.
    """

    ids: np.ndarray
    points: np.ndarray
    shells: np.ndarray
    leaf_size: int

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> VantageTree:
        """Build the tree. Each vantage point is the farthest from its node's centroid, for the widest distance spread."""
        order = np.argsort(ids, kind="stable")
        shells = np.zeros((len(ids), 2, 2))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start <= leaf_size:
                continue
            node_points = points[order[start:end]]
            vantage_point = node_points[
                distances(node_points, node_points.mean(axis=0)).argmax()
            ]
            radii = distances(node_points, vantage_point)
            radius_order = np.argsort(radii, kind="stable")
            order[start:end], radii = (
                order[start:end][radius_order],
                radii[radius_order],
            )
            for child, (child_start, child_end) in enumerate(
                _get_child_ranges(start, end)
            ):
                shells[start, child] = (
                    radii[child_start - start],
                    radii[child_end - start - 1],
                )
                stack.append((child_start, child_end))
        return cls(ids[order], points[order], shells, leaf_size)

    def search(
        self, neighbours: NearestNeighbours, relaxation: float
    ) -> NearestNeighbours:
        """Update ``neighbours`` with this tree's points and return it. It may already hold results from other trees.

        By the triangle inequality, a query's distance to a subtree's shell is a lower bound for every point in it. The
        subtree is pruned if ``relaxation`` times that bound exceeds the current k-th distance; a factor of 1 is exact.
        """
        queries = neighbours.queries

        def compute_lower_bounds(asking: np.ndarray, start: int) -> np.ndarray:
            radii = distances(queries[asking], self.points[start])
            return np.maximum(
                self.shells[start, :, :1] - radii, radii - self.shells[start, :, 1:]
            )

        initial_leaf = np.zeros(len(queries), int)

        def search_initial_leaves(asking: np.ndarray, start: int, end: int) -> None:
            if end - start <= self.leaf_size:
                initial_leaf[asking] = start
                neighbours.offer(asking, self.ids[start:end], self.points[start:end])
            elif len(asking):
                nearest_child = compute_lower_bounds(asking, start).argmin(axis=0)
                for child, child_range in enumerate(_get_child_ranges(start, end)):
                    search_initial_leaves(asking[nearest_child == child], *child_range)

        def search_with_pruning(asking: np.ndarray, start: int, end: int) -> None:
            if end - start <= self.leaf_size:
                neighbours.offer(
                    asking[initial_leaf[asking] != start],
                    self.ids[start:end],
                    self.points[start:end],
                )
            elif len(asking):
                neighbours.offer(
                    asking, self.ids[start : start + 1], self.points[start : start + 1]
                )
                tolerance = _ROUNDING_TOLERANCE * self.shells[start, 1, 1]
                for lower_bound, child_range in zip(
                    compute_lower_bounds(asking, start), _get_child_ranges(start, end)
                ):
                    search_radius = neighbours.distances[asking, -1] * (
                        1 + _ROUNDING_TOLERANCE
                    )
                    search_with_pruning(
                        asking[relaxation * (lower_bound - tolerance) <= search_radius],
                        *child_range,
                    )

        # Greedily descend to one leaf per query first, so the full traversal starts with a tight search radius.
        search_initial_leaves(np.arange(len(queries)), 0, len(self.ids))
        search_with_pruning(np.arange(len(queries)), 0, len(self.ids))
        return neighbours


class NearestNeighbours:
    """Each query's running top-k ``ids`` and ``distances``, nearest first, and the number of points ``examined``.

    Points with the same id as the query are excluded.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids = np.full((len(queries), k), _NO_ID)
        self.distances = np.full((len(queries), k), np.inf)
        self.examined = np.zeros(len(queries), int)
        self.query_ids, self.queries = query_ids, queries
        self._squares = np.square(queries).sum(axis=1)

    def offer(self, asking: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge ``points`` into the top k of the queries indexed by ``asking``, prefiltering with a matrix product."""
        self.examined[asking] += len(ids)
        squared_norm_sums = self._squares[asking, None] + np.square(points).sum(axis=1)
        squared_lower_bounds = (1 - _ROUNDING_TOLERANCE) * squared_norm_sums - 2 * (
            self.queries[asking] @ points.T
        )
        is_candidate = (
            squared_lower_bounds <= np.square(self.distances[asking, -1:])
        ) & (self.query_ids[asking, None] != ids)
        rows, columns = np.nonzero(is_candidate)
        if not len(rows):
            return
        k = self.ids.shape[1]
        candidate_counts = is_candidate.sum(axis=1)
        affected_queries = asking[candidate_counts > 0]
        group_sizes = candidate_counts[candidate_counts > 0] + k
        query_indices = np.concatenate([np.repeat(affected_queries, k), asking[rows]])
        all_ids = np.concatenate([self.ids[affected_queries].ravel(), ids[columns]])
        candidate_distances = distances(self.queries[asking[rows]], points[columns])
        all_distances = np.concatenate(
            [self.distances[affected_queries].ravel(), candidate_distances]
        )
        top_k_positions = concat_ranges(
            np.cumsum(group_sizes) - group_sizes, np.full(len(affected_queries), k)
        )
        top_k = np.lexsort((all_ids, all_distances, query_indices))[
            top_k_positions
        ].reshape(-1, k)
        self.ids[affected_queries], self.distances[affected_queries] = (
            all_ids[top_k],
            all_distances[top_k],
        )


def _get_child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)
