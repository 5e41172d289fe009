"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

The tree partitions the vectors by direction. On the unit sphere, the triangle inequality bounds a subtree's cosine
similarities, which together with its vector norms bounds its inner products. A vector with a large norm therefore
affects only the bounds of the subtrees that contain it.

The tree is implicit in the order of the points: each node is a contiguous range, and its children are the halves
nearer to and farther from its vantage point. Each node also has a bounding ball. That gives the root a bound too,
so a query can prune the whole tree.
"""

from typing import NamedTuple

import numpy as np

from dictdock.llm.arrays import find_run_offsets

# Tolerances for distances and inner products within the unit ball, so rounding errors never prune a true neighbour.
_DISTANCE_TOLERANCE = 1e-6
_INNER_PRODUCT_TOLERANCE = 1e-12
_PAIRS_PER_BATCH = 1 << 14
_CENTROID_ITERATIONS = 8


class VantagePointTree(NamedTuple):
    """An array-backed tree with its points in tree order. Node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``vantages`` holds each internal node's vantage point as a unit vector. ``shells`` holds the minimum and maximum
    distance of each node's points from its parent's vantage point. ``centres`` and ``radii`` define the bounding balls.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def choose_pivots(vectors: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` unit vectors using spherical k-means with farthest-first initialization."""
    points = _directions(vectors)
    seed_indices = [0]
    max_similarities = points @ points[0]
    while (
        len(seed_indices) < max_pivots
        and max_similarities.min() < 1 - _INNER_PRODUCT_TOLERANCE
    ):
        seed_indices.append(int(max_similarities.argmin()))
        max_similarities = np.maximum(
            max_similarities, points @ points[seed_indices[-1]]
        )
    pivots = points[seed_indices]
    for _ in range(_CENTROID_ITERATIONS):
        assignments = nearest_pivots(points, pivots)
        pivots = np.array(
            [
                _spherical_centroid(points[assignments == cluster])
                for cluster in np.unique(assignments)
            ]
        )
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each vector's nearest pivot index. Near-ties take the lowest, so task retries agree despite rounding."""
    cosines = _directions(vectors) @ pivots.T
    return (cosines >= cosines.max(axis=1, keepdims=True) - _DISTANCE_TOLERANCE).argmax(
        axis=1
    )


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    """Build a tree with at most ``leaf_size`` points per leaf.

    Each node is split at the median distance from its vantage point, which is the point farthest from its centroid.
    """
    points, order = _directions(vectors), np.argsort(ids, kind="stable")
    num_internal_nodes = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
    vantages = np.zeros((num_internal_nodes, points.shape[1]))
    shells = np.zeros((2 * num_internal_nodes + 1, 2))
    spans = [(0, len(ids))]
    for node in range(num_internal_nodes):
        start, end = spans[node]
        node_points = points[order[start:end]]
        half = (end - start) // 2
        vantages[node] = node_points[np.argmin(node_points @ node_points.mean(axis=0))]
        distances = _angular_distances(node_points @ vantages[node])
        distance_order = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][distance_order]
        shells[2 * node + 1 : 2 * node + 3] = distances[
            distance_order[[0, half - 1, half, -1]]
        ].reshape(2, 2)
        spans += (start, start + half), (start + half, end)
    points = points[order]
    centres = np.array([_spherical_centroid(points[start:end]) for start, end in spans])
    radii = [
        _angular_distances(points[start:end] @ centre).max()
        for (start, end), centre in zip(spans, centres)
    ]
    return VantagePointTree(
        ids[order], vectors[order], vantages, shells, centres, np.array(radii)
    )


class TopKSearch:
    """Find the top ``k`` points of a tree for each query. ``scores`` is padded with -inf if there are fewer.

    A subtree is pruned if its inner product upper bound is below the query's k-th best score. With both converted to
    distances on a sphere whose radius is the subtree's minimum norm, it is also pruned unless it is ``relax`` times
    nearer. ``min_scores`` are k-th best scores known from other trees; points below them may be omitted. ``compared``
    counts the query-point pairs that were not pruned.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relax: float,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relax = relax
        scaled = tree.vectors / (max_abs := np.abs(tree.vectors).max())
        max_norm = np.linalg.norm(scaled, axis=1).max()
        self._points = scaled / max_norm
        self._directions = _directions(queries)
        with np.errstate(all="ignore"):
            min_scores = (
                min_scores
                / (queries * self._directions).sum(axis=1)
                / max_abs
                / max_norm
            )
        self._floors = np.where(np.isfinite(min_scores), min_scores, -np.inf)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self._products, self.scores = np.full((2, len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        # A seeding pass sends each query to its own leaf, which gives it a pruning radius for the full traversal.
        active = np.flatnonzero(
            self._may_help(
                0, 0, len(tree.ids), np.arange(len(queries)), np.zeros(len(queries))
            )
        )
        self._home = np.zeros(len(queries), np.int64)
        for is_seeding in (True, False):
            self._visit(0, 0, len(tree.ids), active, is_seeding)

    def _visit(
        self, node: int, start: int, end: int, active: np.ndarray, is_seeding: bool
    ) -> None:
        if not len(active):
            return
        if node >= len(self._tree.vantages):
            if is_seeding:
                self._home[active] = node
            self._scan(
                start, end, active if is_seeding else active[self._home[active] != node]
            )
            return
        distances = _angular_distances(
            self._directions[active] @ self._tree.vantages[node]
        )
        middle = start + (end - start) // 2
        is_inside = distances <= self._tree.shells[2 * node + 1, 1]
        children = (2 * node + 1, (start, middle), is_inside), (
            2 * node + 2,
            (middle, end),
            ~is_inside,
        )
        for child, span, in_child in children:
            should_visit = self._may_help(child, *span, active, distances) & (
                in_child if is_seeding else True
            )
            self._visit(child, *span, active[should_visit], is_seeding)

    def _may_help(
        self, node: int, start: int, end: int, active: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Flag the queries that must search a subtree, given their ``distances`` from its parent's vantage point."""
        (min_distance, max_distance), norms = (
            self._tree.shells[node],
            self._lengths[start:end],
        )
        ball_distance = (
            _angular_distances(self._directions[active] @ self._tree.centres[node])
            - self._tree.radii[node]
        )
        min_angle = (
            np.maximum.reduce(
                [min_distance - distances, distances - max_distance, ball_distance]
            )
            - _DISTANCE_TOLERANCE
        )
        max_cosine = np.cos(np.maximum(min_angle, 0))
        min_norm = norms.min()
        upper_bound = max_cosine * np.where(max_cosine > 0, norms.max(), min_norm)
        kth_best = self._kth_best(active)
        # On a sphere, the squared distance is proportional to the radius minus the inner product.
        margin = (1 - self._relax**-2) * np.clip(min_norm - kth_best, 0, 2 * min_norm)
        return upper_bound + _INNER_PRODUCT_TOLERANCE >= kth_best + margin

    def _kth_best(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self._products[active, -1], self._floors[active])

    def _scan(self, start: int, end: int, active: np.ndarray) -> None:
        """Score a leaf with one matrix multiplication and merge its candidates into the top k."""
        k = self.ids.shape[1]
        self.compared += len(active) * (end - start)
        products = self._directions[active] @ self._points[start:end].T
        products[self._query_ids[active, None] == self._tree.ids[start:end]] = -np.inf
        threshold = self._kth_best(active)
        if end - start > k and np.isinf(threshold).any():
            threshold = np.maximum(threshold, np.partition(products, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(
            products > (threshold - _INNER_PRODUCT_TOLERANCE)[:, None]
        )
        for offset in range(0, len(rows), _PAIRS_PER_BATCH):
            batch_rows = rows[offset : offset + _PAIRS_PER_BATCH]
            batch_columns = columns[offset : offset + _PAIRS_PER_BATCH]
            self._offer(
                active[batch_rows],
                start + batch_columns,
                products[batch_rows, batch_columns],
            )

    def _offer(
        self, query_indices: np.ndarray, point_indices: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge pairs, sorted by query, into the top k. Scores are summed in a fixed order, so equal vectors tie."""
        k = self.ids.shape[1]
        run_offsets = find_run_offsets(query_indices)
        updated_queries = query_indices[run_offsets[:-1]]
        counts = np.diff(run_offsets)
        rows = np.repeat(np.arange(len(updated_queries)), counts)
        scores = np.cumsum(
            self._queries[query_indices] * self._tree.vectors[point_indices], axis=1
        )[:, -1]

        def append_candidates(
            top_k: np.ndarray, candidates: np.ndarray, fill_value: float
        ) -> np.ndarray:
            merged = np.full(
                (len(updated_queries), k + counts.max()), fill_value, top_k.dtype
            )
            (
                merged[:, :k],
                merged[rows, k + np.arange(len(query_indices)) - run_offsets[rows]],
            ) = (top_k[updated_queries], candidates)
            return merged

        ids = append_candidates(self.ids, self._tree.ids[point_indices], 0)
        scores = append_candidates(self.scores, scores, -np.inf)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        products = append_candidates(self._products, products, -np.inf)
        for top_k, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self._products, products),
        ):
            top_k[updated_queries] = np.take_along_axis(merged, order, axis=1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _spherical_centroid(points: np.ndarray) -> np.ndarray:
    """Return the normalized mean of the points, or the first point if they cancel out."""
    total = points.sum(axis=0)
    return (
        total / norm
        if (norm := np.linalg.norm(total)) > _DISTANCE_TOLERANCE
        else points[0]
    )


def _angular_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosines to angles, which give tighter triangle inequality bounds than Euclidean distances."""
    return np.arccos(np.clip(cosines, -1, 1))
