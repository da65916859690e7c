"""Vantage-point trees over 64-bit fingerprints (Yianilos, SODA 1993), built and searched one level at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playmart.llm.arrays import chunk_slices, sizes_to_offsets, concat_ranges

_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 2048
_COMPARISON_BATCH_SIZE = 1 << 20


class VantageTree(NamedTuple):
    """A complete binary tree whose root is node 1.

    Points within Hamming distance `radii[n]` of `vantages[n]` belong to node 2n, and the rest to node 2n + 1.
    """

    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "VantageTree":
        """Build a tree with at least `min_leaves` leaves, splitting on median distance to random vantage points."""
        depth = (max(min_leaves, 1) - 1).bit_length()
        tree = cls(np.zeros(1 << depth, np.uint64), np.full(1 << depth, 32, np.int16))
        points = points[np.random.default_rng(0).permutation(len(points))]
        nodes = np.ones(len(points), np.int64)
        for _ in range(depth):
            tree.vantages[nodes] = points
            distances = np.bitwise_count(points ^ tree.vantages[nodes])
            active_nodes, node_indices = np.unique(nodes, return_inverse=True)
            cumulative_counts = (
                np.bincount(
                    node_indices * 65 + distances, minlength=len(active_nodes) * 65
                )
                .reshape(-1, 65)
                .cumsum(axis=1)
            )
            tree.radii[active_nodes] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > tree.radii[nodes])
        return tree

    @property
    def leaves(self) -> int:
        return len(self.radii)

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, leaf) pairs for the leaves that may hold a point within `max_distance` of a query.

        By the triangle inequality, that point's and the query's distances to a vantage point differ by at most as much.
        """
        indices = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            boundary_offset = (
                np.bitwise_count(queries[indices] ^ self.vantages[nodes])
                - self.radii[nodes]
            )
            visit_inner = boundary_offset <= max_distance
            visit_outer = boundary_offset > -max_distance
            indices = np.concatenate([indices[visit_inner], indices[visit_outer]])
            nodes = np.concatenate([2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1])
        return indices, nodes - self.leaves

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        indices, leaf_ids = self.reach(points, 0)
        return leaf_ids[np.argsort(indices)]


class HammingIndex:
    """A Hamming-distance index over one shard's fingerprints, sorted by vantage-point tree leaf."""

    def __init__(self, points: np.ndarray):
        self._tree = VantageTree.fit(points, len(points) // _LEAF_SIZE)
        leaf_ids = self._tree.homes(points)
        self._points = points[np.argsort(leaf_ids)]
        self._sizes = np.bincount(leaf_ids, minlength=self._tree.leaves)
        self._starts = sizes_to_offsets(self._sizes)

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, point) pairs within `max_distance`, in batches of bounded size."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            indices, leaf_ids = self._tree.reach(
                queries[start : start + _QUERY_BATCH_SIZE], max_distance
            )
            sizes = self._sizes[leaf_ids]
            for batch in chunk_slices(sizes_to_offsets(sizes), _COMPARISON_BATCH_SIZE):
                repeated_queries = np.repeat(
                    queries[start + indices[batch]], sizes[batch]
                )
                candidates = self._points[
                    concat_ranges(self._starts[leaf_ids[batch]], sizes[batch])
                ]
                is_match = (
                    np.bitwise_count(repeated_queries ^ candidates) <= max_distance
                )
                yield repeated_queries[is_match], candidates[is_match]
