"""Per-shard vantage-point tree (Yianilos, 1993) with batched top-k inner product search.

The inner product is not a metric, so the tree partitions the normalized vectors, whose distances satisfy the triangle
inequality. Each node also stores the range of its vectors' norms, which bounds how close a vector's direction must be
to reach a given inner product. A vector with an unusually large norm thus widens the search only along its own path.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# These exceed the rounding error of a cosine and of a distance (its square root), so that ties are never pruned.
COSINE_TOLERANCE = 1e-12
DISTANCE_TOLERANCE = 1e-6

# A search scans the query's own leaf first, then the leaves within these fractions of its search radius.
SEARCH_PASS_FRACTIONS = (0, 0.125, 1)

ROOT_NODE = 1
NUM_VANTAGE_CANDIDATES = 32
SENTINEL_ID = np.iinfo(np.int64).max
ELEMENTS_PER_BATCH = 2**20


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without squaring, which would underflow to 0 for tiny vectors and break normalization."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


@dataclass(frozen=True)
class VantageTree:
    """Array-backed tree: children ``2i`` and ``2i + 1`` each cover half of node ``i``'s ``ids`` and ``vectors``.

    The left child's unit vectors lie within ``radii[i]`` of ``vantages[i]``, and the right child's at least that far
    away. ``norm_ranges[i]`` is the node's minimum and maximum norm. Nodes at index ``len(radii)`` and above are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray
    norm_ranges: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        norms = _norms(vectors)
        unit_vectors = vectors / norms[:, None]
        first_leaf = 2 ** ((len(ids) - 1) // leaf_size).bit_length()
        vantages = np.zeros((first_leaf, vectors.shape[1]))
        radii = np.zeros(first_leaf)
        order = ids.argsort()
        ranges = {ROOT_NODE: (0, len(ids))}
        for node in range(ROOT_NODE, first_leaf):
            start, end = ranges[node]
            middle = (start + end) // 2
            points = unit_vectors[order[start:end]]
            # Pick the candidate with the highest distance variance, so that fewer queries visit both children.
            candidates = points[:: -(-len(points) // NUM_VANTAGE_CANDIDATES)]
            vantage = candidates[
                _cosine_to_euclidean(candidates @ points.T).var(axis=1).argmax()
            ]
            distances = _cosine_to_euclidean(points @ vantage)
            distance_order = distances.argsort(kind="stable")
            order[start:end] = order[start:end][distance_order]
            vantages[node], radii[node] = (
                vantage,
                distances[distance_order[middle - start]],
            )
            ranges[2 * node], ranges[2 * node + 1] = (start, middle), (middle, end)
        norms = norms[order]
        norm_ranges = np.zeros((2 * first_leaf, 2))
        for node, (start, end) in ranges.items():
            norm_ranges[node] = norms[start:end].min(), norms[start:end].max()
        return cls(ids[order], vectors[order], vantages, radii, norm_ranges)

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "VantageTree":
        return cls(**np.load(io.BytesIO(content)))


class TopKSearch:
    """Find each query's top ``k`` matches in one tree, as rows of ``ids`` and ``scores``; empty slots score ``-inf``.

    A subtree is pruned if none of its vectors could reach the current k-th best score at ``relax`` times the distance
    lower bound. ``compared`` counts the (query, stored vector) pairs that were not pruned.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relax: float,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.relax = relax
        self.ids = np.full((len(queries), k), SENTINEL_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0
        self.norms = _norms(queries)
        self.highest_score = self.norms * tree.norm_ranges[ROOT_NODE].max()
        # Scan nearby leaves first, since they tighten the search radius for the rest.
        previous_limits = np.full(len(queries), -1.0)
        for fraction in SEARCH_PASS_FRACTIONS:
            limits = np.maximum(
                previous_limits, fraction * self._reach(ROOT_NODE, slice(None))
            )
            for leaf, query_indices, lower_bounds in self._leaves(limits):
                if (
                    is_unvisited := lower_bounds > previous_limits[query_indices]
                ).any():
                    self._scan(leaf, query_indices[is_unvisited])
            previous_limits = limits

    def _reach(self, node: int, query_indices: np.ndarray | slice) -> np.ndarray:
        """Return each query's search radius: the largest distance lower bound at which it still visits the node.

        When the score threshold is negative, the vectors with the smallest norm score best.
        """
        thresholds, (min_norm, max_norm) = (
            self.scores[query_indices, -1] / self.norms[query_indices],
            self.tree.norm_ranges[node],
        )
        cosines = np.maximum(
            thresholds / np.where(thresholds < 0, min_norm, max_norm), -1
        )
        return (
            _cosine_to_euclidean(cosines) / np.where(cosines > -1, self.relax, 1)
            + DISTANCE_TOLERANCE
        )

    def _leaves(
        self, limits: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each leaf with the queries that reach it within their limits, and their distance lower bounds."""
        tree = self.tree
        stack = [
            (
                ROOT_NODE,
                0,
                len(tree.ids),
                np.arange(len(self.queries)),
                np.zeros(len(self.queries)),
            )
        ]
        while stack:
            node, start, end, query_indices, lower_bounds = stack.pop()
            should_visit = lower_bounds <= np.minimum(
                limits[query_indices], self._reach(node, query_indices)
            )
            query_indices = query_indices[should_visit]
            lower_bounds = lower_bounds[should_visit]
            if len(query_indices) == 0:
                continue
            if node >= len(tree.radii):
                yield slice(start, end), query_indices, lower_bounds
                continue
            # Avoid a matrix product: its rounding depends on row position, and every pass must get identical bounds.
            cosines = (self.queries[query_indices] * tree.vantages[node]).sum(
                axis=1
            ) / self.norms[query_indices]
            signed_distances = _cosine_to_euclidean(cosines) - tree.radii[node]
            middle = (start + end) // 2
            stack.append(
                (
                    2 * node + 1,
                    middle,
                    end,
                    query_indices,
                    np.maximum(lower_bounds, -signed_distances),
                )
            )
            stack.append(
                (
                    2 * node,
                    start,
                    middle,
                    query_indices,
                    np.maximum(lower_bounds, signed_distances),
                )
            )

    def _scan(self, leaf: slice, query_indices: np.ndarray) -> None:
        """Find candidates with a matrix product, then rescore each pair so that identical vectors tie exactly."""
        ids = self.tree.ids[leaf]
        vectors = self.tree.vectors[leaf]
        approx_scores = self.queries[query_indices] @ vectors.T
        self.compared += approx_scores.size
        is_not_self = self.query_ids[query_indices, None] != ids
        thresholds = self.scores[query_indices, -1]
        if len(ids) > self.k and (is_unfilled := np.isneginf(thresholds)).any():
            thresholds[is_unfilled] = np.partition(
                approx_scores[is_unfilled], -self.k - 1, axis=1
            )[:, -self.k - 1]
        thresholds -= COSINE_TOLERANCE * self.highest_score[query_indices]
        rows, columns = (is_not_self & (approx_scores >= thresholds[:, None])).nonzero()
        batch_size = max(ELEMENTS_PER_BATCH // vectors.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            query_rows = query_indices[rows[start : start + batch_size]]
            vector_rows = columns[start : start + batch_size]
            self._offer(
                query_rows,
                ids[vector_rows],
                (self.queries[query_rows] * vectors[vector_rows]).sum(axis=1),
            )

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates into each query's top-k results. The candidates must be sorted by query."""
        queries, first_indices, rows, counts = np.unique(
            query_indices, return_index=True, return_inverse=True, return_counts=True
        )
        padding_shape = (len(queries), counts.max())
        all_ids = np.hstack([self.ids[queries], np.full(padding_shape, SENTINEL_ID)])
        all_scores = np.hstack([self.scores[queries], np.full(padding_shape, -np.inf)])
        columns = self.k + np.arange(len(query_indices)) - first_indices[rows]
        all_ids[rows, columns], all_scores[rows, columns] = ids, scores
        top_k_indices = np.lexsort((all_ids, -all_scores))[:, : self.k]
        self.ids[queries] = np.take_along_axis(all_ids, top_k_indices, axis=1)
        self.scores[queries] = np.take_along_axis(all_scores, top_k_indices, axis=1)
