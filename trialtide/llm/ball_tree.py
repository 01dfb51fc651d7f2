"""Exact maximum inner product search on one shard using branch and bound (Ram and Gray 2012)."""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

_HIGHEST_SCORE = np.iinfo(np.int64).max
_EXACT_IN_DOUBLES = 2.0**53
_ROUNDING_MARGIN = 1e-9


class BallNode(NamedTuple):
    """A tree node whose points lie within `radius` of `centre` and `reach` of the origin."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    reach: float
    children: tuple[BallNode, ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> BallNode:
        """Build a subtree by recursive median splits on the axis between two distant pivots."""
        node_points = points[rows].astype(np.float64)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = ()
        if len(rows) > leaf_size:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            halves = np.array_split(
                rows[np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")], 2
            )
            children = tuple(cls.around(points, half, leaf_size) for half in halves)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        max_norm = np.linalg.norm(node_points, axis=1).max() * (1 + _ROUNDING_MARGIN)
        return cls(rows, centre, radius, max_norm, children)

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in this node."""
        ball_bounds = queries @ self.centre + norms * self.radius
        return np.maximum(np.minimum(ball_bounds, norms * self.reach), NO_SCORE)


class Neighbours(NamedTuple):
    """Top-k rows and scores per query, by descending score. Empty slots have `NO_SCORE`."""

    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


class BallTree:
    """A reusable search index over a shard's integer points."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        self.width = points.shape[1]
        self._points = points
        self._root = BallNode.around(points, np.arange(len(points)), leaf_size)

    def search(self, queries: np.ndarray, min_scores: np.ndarray, k: int) -> Neighbours:
        """Return each query's top `k` inner products at or above its minimum score.

        Ties go to the lower row index. All queries share one best-first traversal: the node with
        the highest upper bound is expanded next, only for queries whose current k-th score it
        could still match.
        """
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), NO_SCORE)
        thresholds = min_scores.copy()
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        frontier, tiebreaker, n_scored = [], count(), 0

        def enqueue(node: BallNode, active: np.ndarray) -> None:
            bounds = node.bounds(float_queries[active], norms[active])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        enqueue(self._root, np.arange(len(queries)))
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.children:
                enqueue(child, active)
            if not node.children:
                score_bound = norms[active].max() * node.reach
                products = _inner_products(
                    queries[active], self._points[node.rows], score_bound
                )
                n_scored += products.size
                query_idx, point_idx = np.nonzero(products >= thresholds[active, None])
                _merge_top_k(
                    rows,
                    scores,
                    active[query_idx],
                    node.rows[point_idx],
                    products[query_idx, point_idx],
                )
                np.maximum(thresholds, scores[:, -1], out=thresholds)
        return Neighbours(rows, scores, n_scored)


def _inner_products(
    queries: np.ndarray, points: np.ndarray, score_bound: float
) -> np.ndarray:
    if score_bound < _EXACT_IN_DOUBLES:
        return (queries.astype(np.float64) @ points.astype(np.float64).T).astype(
            np.int64
        )
    exact = queries.astype(object) @ points.astype(object).T
    return np.clip(exact, -_HIGHEST_SCORE, _HIGHEST_SCORE).astype(np.int64)


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    query_idx: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new candidates into each query's top-k results in place."""
    k = rows.shape[1]
    affected = np.unique(query_idx)
    query_idx = np.concatenate((query_idx, np.repeat(affected, k)))
    new_rows = np.concatenate((new_rows, rows[affected].ravel()))
    new_scores = np.concatenate((new_scores, scores[affected].ravel()))
    order = np.lexsort((new_rows, ~new_scores, query_idx))
    top_k = order[np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)]
    rows[affected], scores[affected] = new_rows[top_k], new_scores[top_k]
