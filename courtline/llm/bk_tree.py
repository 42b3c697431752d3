"""A BK-tree over 64-bit fingerprints under Hamming distance (Burkhard and Keller, 1973)."""

from typing import NamedTuple

import numpy as np

from courtline.llm.arrays import offsets, concat_ranges


class BkTree(NamedTuple):
    """A BK-tree stored in breadth-first order, with children sorted by distance to their parent."""

    values: np.ndarray
    edges: np.ndarray
    """Per-node bitmask: bit ``d - 1`` is set if the node has a child at distance ``d``."""

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build the tree level by level from a non-empty array of fingerprints."""
        pending = np.unique(fingerprints)
        values = np.empty_like(pending)
        edges = np.zeros_like(pending)
        values[0], pending, size = pending[0], pending[1:], 1
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            slots = parents * 64 + (np.bitwise_count(pending ^ values[parents]) - 1)
            slots, first_idx, child_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges, slots // 64, np.uint64(1) << (slots % 64).astype(np.uint64)
            )
            values[size : size + len(slots)] = pending[first_idx]
            pending = np.delete(pending, first_idx)
            parents = np.delete(size + child_idx, first_idx)
            size += len(slots)
        return cls(values, edges)

    def to_bytes(self) -> bytes:
        return np.concatenate(self).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BkTree":
        return cls(*np.frombuffer(data, np.uint64).reshape(2, -1))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Find all (query, stored fingerprint) pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node only needs to traverse
        the edges from ``d - radius`` to ``d + radius``.
        """
        low_bit_masks = np.array([2**distance - 1 for distance in range(65)], np.uint64)
        first_child = 1 + offsets(np.bitwise_count(self.edges))
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        while len(queries):
            distance = np.bitwise_count(queries ^ self.values[nodes]).astype(np.int64)
            matched_queries.append(queries[distance <= radius])
            matched_values.append(self.values[nodes[distance <= radius]])
            edges = self.edges[nodes]
            n_skipped = np.bitwise_count(
                edges & low_bit_masks[np.maximum(distance - radius - 1, 0)]
            )
            n_to_visit = (
                np.bitwise_count(
                    edges & low_bit_masks[np.minimum(distance + radius, 64)]
                )
                - n_skipped
            )
            nodes = concat_ranges(first_child[nodes] + n_skipped, n_to_visit)
            queries = np.repeat(queries, n_to_visit)
        return np.concatenate(matched_queries), np.concatenate(matched_values)
