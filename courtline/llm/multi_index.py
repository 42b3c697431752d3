"""Exact Hamming search by multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Iterator

import numpy as np

from courtline.llm.arrays import offsets, concat_ranges

SUBSTRING_BITS = 16


class MultiIndex:
    """An index of binary codes (rows of 64-bit words) with one hash table per 16-bit substring.

    If a code differs from the query by more than ``r_i`` bits in every substring ``i``, its Hamming
    distance is at least the sum of all ``r_i + 1``. Increasing one table's probe radius by one bit
    therefore increases the exhaustively searched radius by one.
    """

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.T)
        self._tables = []
        for substrings in codes.view(np.uint16).T:
            sizes = np.bincount(substrings, minlength=2**SUBSTRING_BITS).astype(
                np.int32
            )
            rows = np.argsort(substrings, kind="stable")
            self._tables.append((sizes, offsets(sizes).astype(np.int32), rows))
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._flips = [
            (popcounts == bits).nonzero()[0] for bits in range(SUBSTRING_BITS + 1)
        ]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``query``."""
        return self._ball(query, radius, self._words.shape[1])

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the row indices of the ``k`` nearest codes plus ties, or all if fewer exist."""
        return self._ball(query, 64 * len(query), min(k, self._words.shape[1]))

    def _ball(
        self, query: np.ndarray, max_radius: int, target_count: int
    ) -> np.ndarray:
        unvisited = 64 * len(query) + 1
        distances = np.full(self._words.shape[1], unvisited, np.int32)
        distance_counts = np.zeros(unvisited, np.int64)
        for radius, rows in enumerate(self._probes(query)):
            if len(rows):
                rows = rows[distances[rows] == unvisited]
                word_distances = np.bitwise_count(
                    self._words.take(rows, axis=1) ^ query[:, None]
                )
                distances[rows] = new_distances = word_distances.sum(
                    axis=0, dtype=np.int32
                )
                distance_counts += np.bincount(new_distances, minlength=unvisited)
            if (
                radius >= max_radius
                or distance_counts[: radius + 1].sum() >= target_count
            ):
                break
        return (distances <= radius).nonzero()[0]

    def _probes(self, query: np.ndarray) -> Iterator[np.ndarray]:
        substrings = query.view(np.uint16).tolist()
        for flip_masks in self._flips:
            for substring, (sizes, starts, rows) in zip(substrings, self._tables):
                buckets = flip_masks ^ substring
                buckets = buckets.compress(sizes[buckets] > 0)
                yield (
                    rows[concat_ranges(starts[buckets], sizes[buckets])]
                    if len(buckets)
                    else buckets
                )
