"""Maximum inner product search within one shard, using branch and bound on a ball tree (Ram and Gray, 2012).

For a query q, q . centre + |q| * radius is an upper bound on the score of any point in a ball. All queries in a block
traverse the tree together, best bound first. A ball is pruned for a query once its k-th best score exceeds the bound.
"""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 64
NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in floating point, so radii are padded by a margin well above the rounding error.
_ROUNDING_MARGIN = 1e-9
# Below this limit, doubles represent every partial sum of an inner product exactly.
_MAX_EXACT_DOUBLE = 2.0**52


class Ball(NamedTuple):
    """A tree node covering rows [`start`, `end`). `children` holds two node indices, or is empty for a leaf."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: tuple[int, ...]


class SearchResult(NamedTuple):
    """Each query's top `scores` in descending order and their `ids`; `scored` counts the inner products computed."""

    scores: np.ndarray
    ids: np.ndarray
    scored: int


class BallTree:
    """A balanced ball tree over integer-valued points stored as doubles."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._ids = ids.copy()
        self._points = points.copy()
        self._balls: list[Ball] = []
        self._root = self._grow(0, len(points))
        self._longest = np.linalg.norm(points, axis=1).max()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        count: int,
    ) -> SearchResult:
        """Return the top `count` points per query, excluding self-matches and breaking ties by smaller id.

        `min_scores` are known lower bounds on each query's k-th best score. If fewer than `count` points reach
        that bound, the remaining slots are padded with `NO_SCORE`.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        exact_dtype = (
            np.float64
            if query_norms.max() * self._longest < _MAX_EXACT_DOUBLE
            else np.int64
        )
        scores = np.full((len(queries), count), NO_SCORE)
        ids = np.zeros((len(queries), count), np.int64)
        kth_scores, num_scored = min_scores.copy(), 0

        frontier = [
            (
                -np.inf,
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while frontier:
            _, ball_index, active, bounds = heapq.heappop(frontier)
            ball = self._balls[ball_index]
            active = active[bounds >= kth_scores[active]]
            if not len(active):
                continue
            query_batch = queries[active]
            for child in ball.children:
                bounds = (
                    query_batch @ self._balls[child].centre
                    + query_norms[active] * self._balls[child].radius
                )
                heapq.heappush(frontier, (-bounds.max(), child, active, bounds))
            if ball.children:
                continue

            points = self._points[ball.start : ball.end]
            point_ids = self._ids[ball.start : ball.end]
            products = (
                query_batch.astype(exact_dtype, copy=False)
                @ points.astype(exact_dtype).T
            ).astype(np.int64)
            num_scored += products.size
            products[
                (products < kth_scores[active, None])
                | (point_ids == query_ids[active, None])
            ] = NO_SCORE
            has_candidates = (products > NO_SCORE).any(axis=1)
            active = active[has_candidates]
            products = products[has_candidates]
            merged = np.hstack([scores[active], products])
            merged_ids = np.hstack(
                [ids[active], np.broadcast_to(point_ids, products.shape)]
            )
            top_k = np.lexsort((merged_ids, ~merged))[:, :count]
            scores[active], ids[active] = np.take_along_axis(
                merged, top_k, 1
            ), np.take_along_axis(merged_ids, top_k, 1)
            kth_scores[active] = np.maximum(kth_scores[active], scores[active, -1])
        return SearchResult(scores, ids, num_scored)

    def _grow(self, start: int, end: int) -> int:
        """Build a subtree by median splits along the axis between two distant points, and return its root index."""
        points = self._points[start:end]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        children = ()
        if end - start > LEAF_ROWS:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            order = start + np.argsort(
                points @ (right_pivot - left_pivot), kind="stable"
            )
            self._points[start:end], self._ids[start:end] = (
                self._points[order],
                self._ids[order],
            )
            middle = (start + end) // 2
            children = (self._grow(start, middle), self._grow(middle, end))
        self._balls.append(Ball(start, end, centre, radius, children))
        return len(self._balls) - 1
