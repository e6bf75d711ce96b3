"""Branch-and-bound maximum inner product search (MIPS) over the vectors of one shard.

Scores within a node are bounded above by ``query . centre + |query| * radius`` (Ram and Gray,
"Maximum inner-product search using cone trees", 2012). Each query visits the child with the higher
bound first and prunes nodes whose bound is below its current k-th score. Queries that follow the
same path are batched, so bounds and scores are computed as matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative tolerance added to bounds so floating-point rounding never prunes a true hit.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTreeNode:
    """A ball tree node. Internal nodes have two ``children``; leaves hold indices in ``rows``."""

    centre: np.ndarray
    radius: float
    children: tuple[BallTreeNode, ...] = ()
    rows: np.ndarray | None = None

    @classmethod
    def around(
        cls, vectors: np.ndarray, rows: np.ndarray, leaf_size: int
    ) -> BallTreeNode:
        """Build a tree with at most ``leaf_size`` rows per leaf.

        Rows are split recursively at the median along the axis between two distant vectors.
        """
        points = vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_size:
            return cls(centre, radius, rows=rows)
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return cls(
            centre,
            radius,
            tuple(cls.around(vectors, half, leaf_size) for half in halves),
        )


class TopKSearch:
    """Running top-k ``scores`` and ``ids``, one row per query, sorted by descending score then ID.

    The last column is the pruning threshold. Initialising it with a query's k-th hit from other
    shards allows pruning from this shard's root. ``scored`` counts the inner products computed.
    """

    def __init__(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        excluded_ids: np.ndarray | None,
    ):
        self.scores = scores
        self.ids = ids
        self.scored = 0
        self._queries = queries
        self._barred = excluded_ids
        self._points = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._points, axis=1)

    def run(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int) -> None:
        """Search ``vectors`` and update the top-k hits in place, skipping each query's excluded ID."""

        def visit(node: BallTreeNode, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= self.scores[active, -1]]
            if not len(active):
                return
            if not node.children:
                self._scan(vectors[node.rows], ids[node.rows], active)
                return
            left, right = node.children
            left_bounds = self._bounds(left, active)
            right_bounds = self._bounds(right, active)
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        root = BallTreeNode.around(vectors, np.argsort(ids), leaf_size)
        query_indices = np.arange(len(self.ids))
        visit(root, query_indices, self._bounds(root, query_indices))

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self._points[active] @ node.centre + self._norms[active] * node.radius

    def _scan(self, vectors: np.ndarray, ids: np.ndarray, active: np.ndarray) -> None:
        # float64 matmul is much faster than integer matmul, and exact while sums stay below 2 ** 53.
        if self._norms[active].max() * np.linalg.norm(vectors) < 2**52:
            scores = (self._points[active] @ vectors.T.astype(np.float64)).astype(
                self.scores.dtype
            )
        else:
            scores = self._queries[active] @ vectors.T
        self.scored += scores.size

        kth_score = self.scores[active, -1:]
        kth_id = self.ids[active, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if self._barred is not None:
            is_better &= ids != self._barred[active, None]
        needs_update = is_better.any(axis=1)
        if needs_update.any():
            # Replace rejected candidates with the current k-th hit, which sorts after all retained hits.
            rows = active[needs_update]
            is_better = is_better[needs_update]
            merged_scores = np.hstack(
                [
                    self.scores[rows],
                    np.where(is_better, scores[needs_update], kth_score[needs_update]),
                ]
            )
            merged_ids = np.hstack(
                [self.ids[rows], np.where(is_better, ids, kth_id[needs_update])]
            )
            top_k_indices = np.lexsort((merged_ids, -merged_scores))[
                :, : self.ids.shape[1]
            ]
            self.scores[rows] = np.take_along_axis(merged_scores, top_k_indices, axis=1)
            self.ids[rows] = np.take_along_axis(merged_ids, top_k_indices, axis=1)
