"""KD-tree for batched nearest-neighbour search over the integer vectors of one shard.

Every metric is a *distance* (lower is better): squared Euclidean distance or negated inner product.
"""

import heapq
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """Functions for query-to-point distances and for the minimum distance from each query to a bounding box."""

    to_points: Callable[[np.ndarray, np.ndarray], np.ndarray]
    to_box: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


METRICS = {
    "inner_product": Metric(
        lambda queries, points: -(queries @ points.T),
        lambda queries, low, high: -np.maximum(queries * low, queries * high).sum(
            axis=1
        ),
    ),
    "euclidean": Metric(
        lambda queries, points: _squared_norms(queries)[:, None]
        - 2 * queries @ points.T
        + _squared_norms(points),
        lambda queries, low, high: _squared_norms(
            queries - np.clip(queries, low, high)
        ),
    ),
}


class _Node(NamedTuple):
    rows: slice
    low: np.ndarray
    high: np.ndarray
    first_id: int
    children: tuple["_Node", ...]


class Neighbours(NamedTuple):
    """Search results with one row per query, nearest first. Missing neighbours are padded with infinite distances."""

    distances: np.ndarray
    ids: np.ndarray
    points_compared: int


class KDTree:
    """KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, metric: Metric, leaf_size: int
    ):
        self._points = points.copy()
        self._ids = ids.copy()
        self._metric = metric
        self._leaf_size = leaf_size
        self._root = self._build(0, len(points))

    def _build(self, start: int, end: int) -> _Node:
        points = self._points[start:end]
        ids = self._ids[start:end]
        low = points.min(axis=0)
        high = points.max(axis=0)
        children = ()
        if len(points) > self._leaf_size:
            # Split identical points by id so the search can prune those that would lose the tie-break.
            split_keys = points[:, np.argmax(high - low)] if (high > low).any() else ids
            mid = len(points) // 2
            order = np.argpartition(split_keys, mid)
            points[:], ids[:] = points[order], ids[order]
            children = self._build(start, start + mid), self._build(start + mid, end)
        return _Node(slice(start, end), low, high, ids.min(), children)

    def _distances(
        self, leaf: _Node, queries: np.ndarray, query_ids: np.ndarray | None
    ) -> np.ndarray:
        distances = self._metric.to_points(queries, self._points[leaf.rows])
        if query_ids is not None:
            distances[query_ids[:, None] == self._ids[leaf.rows]] = np.inf
        return distances

    def _first_limits(
        self, node: _Node, queries: np.ndarray, query_ids: np.ndarray | None, k: int
    ) -> np.ndarray:
        """Return an initial upper bound per query: its kth smallest distance in the leaf found by greedy descent."""
        limits = np.full(len(queries), np.inf, queries.dtype)
        if node.children and len(queries):
            nearer = np.argmin(
                [
                    self._metric.to_box(queries, child.low, child.high)
                    for child in node.children
                ],
                axis=0,
            )
            for child_index, child in enumerate(node.children):
                mask = nearer == child_index
                child_query_ids = None if query_ids is None else query_ids[mask]
                limits[mask] = self._first_limits(
                    child, queries[mask], child_query_ids, k
                )
        elif not node.children and node.rows.stop - node.rows.start >= k:
            limits = np.partition(
                self._distances(node, queries, query_ids), k - 1, axis=1
            )[:, k - 1]
        return limits

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        k: int,
        limits: np.ndarray,
    ) -> Neighbours:
        """Find each query's ``k`` nearest neighbours within its distance limit, excluding self-matches by id.

        Nodes are visited best-first, ordered by the smallest lower bound among their active queries. A node is pruned
        for a query if its lower bound exceeds the current kth distance, or equals it and the node has no smaller id.
        """
        limits = np.minimum(
            limits, self._first_limits(self._root, queries, query_ids, k)
        )
        best_dists = np.full((len(queries), k), np.inf, queries.dtype)
        best_ids = np.zeros(best_dists.shape, np.int64)
        n_compared = 0
        frontier: list[tuple] = []

        def push(node: _Node, active: np.ndarray) -> None:
            lower_bounds = self._metric.to_box(queries[active], node.low, node.high)
            heapq.heappush(
                frontier,
                (lower_bounds.min(), node.rows.start, node, active, lower_bounds),
            )

        push(self._root, np.arange(len(queries)))
        while frontier:
            _, _, node, active, lower_bounds = heapq.heappop(frontier)
            loses_tie = (lower_bounds == best_dists[active, -1]) & (
                node.first_id >= best_ids[active, -1]
            )
            active = active[(lower_bounds <= limits[active]) & ~loses_tie]
            if not len(active):
                continue
            for child in node.children:
                push(child, active)
            if not node.children:
                distances = self._distances(
                    node,
                    queries[active],
                    None if query_ids is None else query_ids[active],
                )
                n_compared += distances.size
                in_range = distances <= limits[active, None]
                has_match = in_range.any(axis=1)
                active, distances = active[has_match], np.where(
                    in_range[has_match], distances[has_match], np.inf
                )
                ids = np.hstack(
                    [
                        best_ids[active],
                        np.broadcast_to(self._ids[node.rows], distances.shape),
                    ]
                )
                distances = np.hstack([best_dists[active], distances])
                top_k = np.lexsort((ids, distances))[:, :k]
                best_dists[active], best_ids[active] = (
                    np.take_along_axis(arr, top_k, 1) for arr in (distances, ids)
                )
                limits[active] = np.minimum(limits[active], best_dists[active, -1])
        return Neighbours(best_dists, best_ids, n_compared)
