"""Exact maximum inner-product search by branch and bound in a ball tree.

Uses the bound from Ram and Gray, "Maximum inner-product search using cone trees" (2012): no point
in a ball scores more than ``dot(query, centre) + norm(query) * radius``. Queries traverse the tree
in batches, so each step is a matrix product.
"""

from typing import NamedTuple

import numpy as np

from starcart.llm.arrays import positions_within_runs

# Relative padding for radii. It far exceeds any rounding error, so the bounds always hold.
_TOLERANCE = 1e-9


class BallTree(NamedTuple):
    """A ball tree with points in leaf order. Node ``n`` splits evenly into ``2n`` and ``2n + 1``."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
    """Build a ball tree by recursive median splits along the axis between two distant points."""
    num_leaves = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
    centres = np.zeros((2 * num_leaves, points.shape[1]))
    radii = np.zeros(2 * num_leaves)
    order = np.arange(len(points))

    def build_node(node: int, start: int, stop: int) -> None:
        node_points = points[order[start:stop]].astype(np.float64)
        centres[node] = node_points.mean(axis=0)
        distances = _lengths(node_points - centres[node])
        radii[node] = distances.max() + _TOLERANCE * (
            distances.max() + _lengths(centres[node])
        )
        if node < num_leaves:
            pivot = node_points[distances.argmax()]
            axis = node_points[_lengths(node_points - pivot).argmax()] - pivot
            order[start:stop] = order[start:stop][
                np.argsort(node_points @ axis, kind="stable")
            ]
            build_node(2 * node, start, (start + stop) // 2)
            build_node(2 * node + 1, (start + stop) // 2, stop)

    build_node(1, 0, len(points))
    return BallTree(ids[order], points[order], centres, radii)


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


class BallTreeSearch:
    """A top-k search of one tree for a batch of queries.

    Each query starts from a caller-supplied k-th score and id, and only higher-ranking matches are
    returned. When a node raises the k-th score, the new threshold is used to prune all later nodes.

    Attributes:
        compared: the number of query-point inner products computed.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        initial_kth: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._tree = tree
        self._queries = queries
        self._own_ids = query_ids
        self._k = k
        self._floats = queries.astype(np.float64)
        self._lengths = _lengths(queries)
        self._first_kth = [column[:, None] for column in initial_kth]
        self._scores, self._ids = (
            np.repeat(column, k, axis=1) for column in self._first_kth
        )
        # Multiplying doubles is much faster than longs, and is exact below this limit.
        self._fits_double = self._lengths.max() * _lengths(tree.points).max() < 2**52
        self.compared = 0
        self._visit(
            1, 0, len(tree.ids), np.arange(len(queries)), np.full(len(queries), np.inf)
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of up to ``k`` matches per query."""
        is_new = _ranks_higher(self._scores, self._ids, *self._first_kth)
        return np.nonzero(is_new)[0], self._ids[is_new], self._scores[is_new]

    def _visit(
        self, node: int, start: int, stop: int, active: np.ndarray, bounds: np.ndarray
    ):
        active = active[bounds >= self._scores[active, -1]]
        if not len(active):
            return
        if 2 * node >= len(self._tree.radii):
            self._scan(
                self._tree.ids[start:stop], self._tree.points[start:stop], active
            )
            return
        children = [2 * node, 2 * node + 1]
        middle = (start + stop) // 2
        left_bounds, right_bounds = self._tree.centres[children] @ self._floats[
            active
        ].T + np.outer(self._tree.radii[children], self._lengths[active])
        # Each query visits the child with the higher bound first.
        left_first = left_bounds >= right_bounds
        self._visit(
            children[0], start, middle, active[left_first], left_bounds[left_first]
        )
        self._visit(children[1], middle, stop, active, right_bounds)
        self._visit(
            children[0], start, middle, active[~left_first], left_bounds[~left_first]
        )

    def _scan(self, ids: np.ndarray, points: np.ndarray, active: np.ndarray) -> None:
        queries = self._floats if self._fits_double else self._queries
        scores = (queries[active] @ points.T.astype(queries.dtype)).astype(
            self._scores.dtype
        )
        self.compared += scores.size
        rows, columns = np.nonzero(scores >= self._scores[active, -1:])
        rows, scores, ids = active[rows], scores[rows, columns], ids[columns]
        is_better = _ranks_higher(
            scores, ids, self._scores[rows, -1], self._ids[rows, -1]
        )
        if self._own_ids is not None:
            is_better &= ids != self._own_ids[rows]

        updated_rows = np.unique(rows[is_better])
        rows = np.append(np.repeat(updated_rows, self._k), rows[is_better])
        scores = np.append(self._scores[updated_rows], scores[is_better])
        ids = np.append(self._ids[updated_rows], ids[is_better])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[positions_within_runs(rows[order]) < self._k].reshape(-1, self._k)
        self._scores[updated_rows], self._ids[updated_rows] = scores[top_k], ids[top_k]
