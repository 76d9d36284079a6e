"""BK-trees over 64-bit fingerprints (Burkhard and Keller, "Some approaches to best-match file searching", 1973).

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d from a
node can only have matches under the edges from d - radius to d + radius. A tree is stored as two flat arrays so it
can be serialized as one row. It is built and searched breadth-first, one whole level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
# Bounds search memory: in the worst case, every query is compared with every node in a level.
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class BKTree:
    """Array-backed BK-tree whose `values` are distinct unsigned fingerprints in breadth-first order.

    `edges` is sorted ascending and stores `65 * parent + distance` for every non-root node.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from a non-empty fingerprint array. Input order and duplicates do not affect the result."""
        pending = np.unique(fingerprints)
        values = pending[:1]
        edges = np.empty(0, np.int64)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ values[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + edge_indices, first_indices)
            values = np.append(values, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(values, edges)

    def visits(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices, Hamming distances) for every comparison in the search."""
        edge_counts = np.bincount(
            self.edges, minlength=len(self.values) * _NUM_DISTANCES
        )
        child_offsets = 1 + np.append(0, np.cumsum(edge_counts))
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.zeros_like(query_indices)
            while len(query_indices):
                distances = np.bitwise_count(
                    queries[query_indices] ^ self.values[nodes]
                ).astype(np.int64)
                yield query_indices, nodes, distances
                child_starts = child_offsets[
                    nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                ]
                child_ends = child_offsets[
                    nodes * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                ]
                child_counts = child_ends - child_starts
                query_indices = np.repeat(query_indices, child_counts)
                nodes = np.repeat(
                    child_ends - np.cumsum(child_counts), child_counts
                ) + np.arange(len(query_indices))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for matches within a Hamming distance of `radius`."""
        for query_indices, nodes, distances in self.visits(queries, radius):
            within_radius = distances <= radius
            yield query_indices[within_radius], nodes[within_radius]
