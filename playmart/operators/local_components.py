"""Task-local connected components for a graph contraction step, computed on bounded chunks of edges."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Arrow batches have 10,000 rows by default, which limits a chunk to a million edges.
_BATCHES_PER_CHUNK = 100


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges `(a, b, draw_a, draw_b)` to rows `(node, draw, leader, degree)`, for use with `mapInArrow`.

    A node's proposed leader is the node with the lowest priority value (`draw`) reachable within the chunk.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch.column(side) for side in "ab" for batch in chunk]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), np.int64)
        priorities[node_indices] = np.concatenate(
            [batch.column(f"draw_{side}") for side in "ab" for batch in chunk]
        )
        priority_order = np.argsort(priorities)
        ranks = np.argsort(priority_order)[node_indices]
        roots = _find_component_roots(*np.split(ranks, 2), size=len(priorities))
        nodes = endpoints.dictionary.take(priority_order)
        columns = {
            "node": nodes,
            "draw": priorities[priority_order][roots],
            "leader": nodes.take(roots),
            "degree": np.bincount(ranks),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _find_component_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    root = np.arange(size)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root
