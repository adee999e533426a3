"""A per-shard vantage-point tree (Yianilos, 1993) with batched nearest-neighbor search.

Inner products do not satisfy the triangle inequality, so vectors are scaled into the unit ball and
augmented with a coordinate that places them on the unit sphere. There, a smaller distance to the
normalized query means a larger inner product (Bachrach et al., 2014).
"""

from typing import NamedTuple

import numpy as np

# Floating-point tolerances for distances on the sphere and inner products of unit vectors.
DISTANCE_SLACK, PRODUCT_SLACK = 1e-6, 1e-12
NO_ID = np.iinfo(np.int64).max


class VantagePointTree(NamedTuple):
    """A balanced binary tree stored implicitly in arrays.

    Node 1 covers all rows. Each internal node `n` assigns the half nearer to its vantage point to
    node `2n` and the rest to node `2n + 1`. `nodes[n]` holds the minimum and maximum distance of
    its rows from the parent's vantage point, followed by its own vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    """Build a tree from finite, non-zero `vectors`. The result is independent of row order."""
    points = vectors / np.linalg.norm(vectors, axis=1).max()
    points = np.column_stack(
        [points, np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))]
    )
    n_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
    nodes = np.zeros((2 * n_leaves, 2 + points.shape[1]))
    order = np.argsort(ids)

    def build_subtree(node: int, rows: np.ndarray) -> None:
        if node < n_leaves:
            # The last row is furthest from the parent's vantage point, so it is near the boundary.
            nodes[node, 2:] = points[rows[-1]]
            distances = _distances(points[rows], nodes[node, 2:])
            rows[:] = rows[np.argsort(distances, kind="stable")]
            distances.sort()
            for child, child_rows in _split_node(node, 0, len(rows)):
                nodes[child, :2] = distances[child_rows][[0, -1]]
                build_subtree(child, rows[child_rows])

    build_subtree(1, order)
    return VantagePointTree(ids[order], vectors[order], nodes)


class KnnSearch:
    """Search a tree for each query's top `k` `ids` and `scores`. Unfilled slots score -inf.

    A subtree is pruned if its triangle-inequality lower bound exceeds the current k-th best
    distance divided by `relaxation`. A relaxation of 1 gives an exact search.

    Low-norm vectors are far from every query regardless of direction. That offset is not relaxed:
    both squared distances are measured from the minimum possible for the subtree's largest norm.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        query_norms = np.linalg.norm(queries, axis=1)
        self._directions = np.column_stack(
            [queries / query_norms[:, None], np.zeros(len(queries))]
        )
        vector_norms = np.linalg.norm(tree.vectors, axis=1)
        self._best_possible = query_norms * vector_norms.max()
        self._offsets = 2 - 2 * vector_norms / vector_norms.max()
        self._home = np.zeros(len(queries), int)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), NO_ID)
        self.n_compared = 0
        root = 1, slice(0, len(tree.ids)), np.arange(len(queries))
        self._go_home(*root)
        self._visit(*root)

    def _go_home(self, node: int, rows: slice, query_indices: np.ndarray) -> None:
        """Initialize each query's results by greedily descending to its most promising leaf."""
        if 2 * node >= len(self._tree.nodes):
            self._home[query_indices] = node
            self._scan(rows, query_indices)
        elif len(query_indices):
            nearest_child = 2 * node + self._least_distances(
                node, query_indices
            ).argmin(axis=0)
            for child, child_rows in _split_node(node, rows.start, rows.stop):
                self._go_home(child, child_rows, query_indices[nearest_child == child])

    def _visit(self, node: int, rows: slice, query_indices: np.ndarray) -> None:
        if 2 * node >= len(self._tree.nodes):
            self._scan(rows, query_indices[self._home[query_indices] != node])
        elif len(query_indices):
            bounds = (
                np.maximum(
                    0, self._least_distances(node, query_indices) - DISTANCE_SLACK
                )
                ** 2
            )
            for child, child_rows in _split_node(node, rows.start, rows.stop):
                cosines = np.minimum(
                    1,
                    self.scores[query_indices, -1] / self._best_possible[query_indices],
                )
                excess = np.maximum(
                    0, bounds[child % 2] - self._offsets[child_rows].min()
                )
                relaxed_bounds = bounds[child % 2] + excess * (self._relaxation**2 - 1)
                self._visit(
                    child, child_rows, query_indices[relaxed_bounds <= 2 - 2 * cosines]
                )

    def _least_distances(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        """Return lower bounds on the distance from each query to the rows of each child node."""
        distances = _distances(
            self._directions[query_indices], self._tree.nodes[node, 2:]
        )
        children = self._tree.nodes[2 * node : 2 * node + 2]
        return np.maximum(children[:, :1] - distances, distances - children[:, 1:2])

    def _scan(self, rows: slice, query_indices: np.ndarray) -> None:
        """Score a leaf's rows and merge them into the top-k results of the given queries."""
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        k = self._k
        self.n_compared += len(query_indices) * len(ids)
        approx_scores = self._queries[query_indices] @ vectors.T
        is_not_self = self._query_ids[query_indices, None] != ids
        candidate_scores = np.column_stack(
            [self.scores[query_indices], np.where(is_not_self, approx_scores, -np.inf)]
        )
        threshold = (
            np.partition(candidate_scores, -k, axis=1)[:, -k]
            - PRODUCT_SLACK * self._best_possible[query_indices]
        )
        query, row = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
        # Matmul can round identical vectors differently, so rescore candidates with an ordered sum.
        query, scores = query_indices[query], np.zeros(len(query))
        for axis in range(vectors.shape[1]):
            scores += self._queries[query, axis] * vectors[row, axis]
        updated_queries = np.unique(query)
        query = np.append(np.repeat(updated_queries, k), query)
        scores = np.append(self.scores[updated_queries], scores)
        ids = np.append(self.ids[updated_queries], ids[row])
        order = np.lexsort([ids, -scores, query])
        top_k = order[
            np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _split_node(node: int, start: int, stop: int) -> tuple[tuple[int, slice], ...]:
    middle = (start + stop) // 2
    return (2 * node, slice(start, middle)), (2 * node + 1, slice(middle, stop))


def _distances(points: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ vantage_point)))
