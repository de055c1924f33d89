"""Exact maximum inner product search over sparse vectors (Ram and Gray, 2012).

All coordinates are non-negative integers. Each node has a centroid ``c`` and a radius ``r``, so
``q.c + |q| r`` is an upper bound on the score of any point in its subtree for a query ``q``.
A sparse query uses only a few dimensions, in which the ball is much smaller, so each node also
stores a per-dimension *extent*: the maximum offset of its points above the centroid. Centroids are
rounded before distances are computed, and square roots are rounded up, so rounding can only loosen
a bound.
"""

from typing import NamedTuple

import numpy as np

from rootzone.llm.batches import lengths_to_offsets, find_run_starts, expand_ranges

LEAF_SIZE = 16
NODES_PER_STEP = 16
POWER_ITERATIONS = 2


class SparseVectors(NamedTuple):
    """The nonzero entries of ``size`` vectors in COO format: vector index, dimension and value."""

    vectors: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    size: int


class BallTree:
    """A balanced, heap-indexed tree: the root is 1, and ``n`` has children ``2n`` and ``2n + 1``.

    A *cell* is a (node, dimension) pair for which at least one of the node's points is nonzero.
    """

    def __init__(self, points: SparseVectors):
        depth = ((points.size - 1) // LEAF_SIZE).bit_length()
        self._first_leaf = 2**depth
        self._n_dimensions = int(points.dimensions.max()) + 1
        self._squared_radii = np.zeros(2 * self._first_leaf, np.int64)
        nodes = np.ones(points.size, np.int64)
        dimensions, cells = np.unique(points.dimensions, return_inverse=True)
        cell_nodes, levels = np.ones_like(dimensions), []
        for level in range(depth + 1):
            centroids, extents, squared_distances = _measure(
                points, nodes, cells, cell_nodes
            )
            np.maximum.at(self._squared_radii, nodes, squared_distances)
            levels.append((self._key(cell_nodes, dimensions), centroids, extents))
            if level < depth:
                nodes = _split_nodes(points, nodes, cells, squared_distances, level + 1)
                child_cells = 2 * cells + (nodes & 1)[points.vectors]
                is_used = np.bincount(child_cells) > 0
                parents, sides = np.divmod(np.flatnonzero(is_used), 2)
                dimensions = dimensions[parents]
                cell_nodes = 2 * cell_nodes[parents] + sides
                cells = (np.cumsum(is_used) - 1)[child_cells]
        self._keys, self._centroids, self._reaches = map(
            np.concatenate, zip(*levels, strict=True)
        )

        cell_order = np.argsort(cells, kind="stable")
        self._points = points.vectors[cell_order]
        self._values = points.values[cell_order]
        self._entries = lengths_to_offsets(np.bincount(cells))
        self._first_leaf_cell = len(self._keys) - len(cell_nodes)
        self._size = points.size
        self.leaves_scored = 0

    def search(
        self, queries: SparseVectors, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the query, point and score of each query's top ``k`` points meeting its threshold.

        The entries of ``queries`` must be sorted by vector, and ``thresholds`` must be positive.
        Ties are broken by lowest point index. At each step, every query expands the frontier nodes
        with the highest upper bounds, until all remaining bounds are below its ``k``-th best score.
        """
        thresholds = thresholds.copy()
        top_k = np.empty((3, 0), np.int64)
        frontier = np.zeros((queries.size, 2 * self._first_leaf), np.int64)
        active = np.arange(queries.size)
        frontier[:, 1] = self.bounds(queries, active, np.ones_like(active))
        width = min(NODES_PER_STEP, self._first_leaf)
        while len(active):
            query_ids = np.repeat(active, width)
            nodes = np.argpartition(-frontier[active], width, axis=1)[:, :width].ravel()
            meets_threshold = frontier[query_ids, nodes] >= thresholds[query_ids]
            query_ids = query_ids[meets_threshold]
            nodes = nodes[meets_threshold]
            frontier[query_ids, nodes], active = 0, np.unique(query_ids)

            is_inner = nodes < self._first_leaf
            child_query_ids = np.repeat(query_ids[is_inner], 2)
            children = (2 * nodes[is_inner, None] + [0, 1]).ravel()
            frontier[child_query_ids, children] = self.bounds(
                queries, child_query_ids, children
            )

            candidates = self._scores(queries, query_ids[~is_inner], nodes[~is_inner])
            top_k = np.hstack(
                [top_k, candidates[:, candidates[2] >= thresholds[candidates[0]]]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
            top_k = top_k[:, ranks < k]
        return top_k

    def bounds(
        self, queries: SparseVectors, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the scores of the node's points for each (query, node) pair."""
        pairs, weights, cells = self._shared_cells(queries, query_ids, nodes)
        extents, size = self._reaches[cells], len(nodes)
        squared_radii = np.minimum(
            _sum_by_group(pairs, extents**2, size), self._squared_radii[nodes]
        )
        squared_norms = _sum_by_group(pairs, weights**2 * (extents > 0), size)
        centroid_scores = _sum_by_group(pairs, weights * self._centroids[cells], size)
        return centroid_scores + _ceil_sqrt(squared_norms) * _ceil_sqrt(squared_radii)

    def _scores(
        self, queries: SparseVectors, query_ids: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        self.leaves_scored += len(leaves)
        pairs, weights, cells = self._shared_cells(queries, query_ids, leaves)
        cell_starts = self._entries[cells - self._first_leaf_cell]
        sizes = self._entries[cells - self._first_leaf_cell + 1] - cell_starts
        entries = expand_ranges(cell_starts, sizes)
        keys = np.repeat(query_ids[pairs], sizes) * self._size + self._points[entries]
        order = np.argsort(keys, kind="stable")
        run_starts = find_run_starts(keys[order])
        products = (np.repeat(weights, sizes) * self._values[entries])[order]
        query_point_ids = np.divmod(keys[order[run_starts]], self._size)
        return np.vstack([*query_point_ids, np.add.reduceat(products, run_starts)])

    def _shared_cells(
        self, queries: SparseVectors, query_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pair index, query value and cell for each dimension a query and node share."""
        starts, stops = np.searchsorted(queries.vectors, [query_ids, query_ids + 1])
        entries = expand_ranges(starts, stops - starts)
        pairs = np.repeat(np.arange(len(nodes)), stops - starts)
        dimensions = queries.dimensions[entries]
        keys = self._key(nodes, 0)[pairs] + self._key(0, dimensions)
        cells = np.searchsorted(self._keys, keys, side="right") - 1
        is_shared = self._keys[cells] == keys
        return pairs[is_shared], queries.values[entries[is_shared]], cells[is_shared]

    def _key(self, nodes: np.ndarray | int, dimensions: np.ndarray | int) -> np.ndarray:
        """Compute cell keys that sort by level, dimension and node, matching creation order."""
        levels = np.frexp(nodes)[1].astype(np.int64)
        return (levels * self._n_dimensions + dimensions) * 2 * self._first_leaf + nodes


def _measure(
    points: SparseVectors, nodes: np.ndarray, cells: np.ndarray, cell_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-cell centroids and extents, and each point's squared distance to its centroid."""
    node_sizes = np.bincount(nodes)
    centroids = (
        _sum_by_group(cells, points.values, len(cell_nodes)) // node_sizes[cell_nodes]
    )
    maxima = np.zeros_like(centroids)
    np.maximum.at(maxima, cells, points.values)
    point_terms = _sum_by_group(
        points.vectors,
        points.values * (points.values - 2 * centroids[cells]),
        points.size,
    )
    return (
        centroids,
        maxima - centroids,
        point_terms + _sum_by_group(cell_nodes, centroids**2, len(node_sizes))[nodes],
    )


def _split_nodes(
    points: SparseVectors,
    nodes: np.ndarray,
    cells: np.ndarray,
    projection: np.ndarray,
    level: int,
) -> np.ndarray:
    """Assign points to nodes at ``level`` by a median split along each parent's principal axis."""
    for _ in range(POWER_ITERATIONS):
        centered = (
            projection
            - np.bincount(nodes, projection)[nodes] / np.bincount(nodes)[nodes]
        )
        direction = np.bincount(cells, points.values * centered[points.vectors])
        projection = np.bincount(
            points.vectors, points.values * direction[cells], points.size
        )
    ranks = np.empty_like(nodes)
    ranks[np.lexsort((projection, nodes))] = np.arange(points.size)
    return 2**level + ranks * 2**level // points.size


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, groups, values)
    return totals


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.ceil(np.sqrt(squares)).astype(np.int64)
    return roots + (roots * roots < squares)
