"""A count-min sketch sharded by hash range (Cormode and Muthukrishnan, 2005).

Each key holds the shard id in its high 32 bits and a hash in its low 32 bits. The hash selects one
counter in each row of that shard. The number of counters grows with the size of the corpus, so no
machine ever holds more than one shard of the sketch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from courtline.llm.arrays import GOLDEN_RATIO, assign_shards

DEPTH = 3
COUNTERS_PER_KEY = 2
REPEAT_THRESHOLD = 2


def sketch_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    return assign_shards(hashes, shards) << 32 | hashes & 0xFFFFFFFF


class PartitionSketch(NamedTuple):
    """The sketch of one partition, stored sparsely because nearly all its counters are zero."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PartitionSketch":
        """Count ``keys``, capping at ``REPEAT_THRESHOLD`` since higher counts are never needed."""
        unique_keys, counts = np.unique(keys, return_counts=True)
        return cls(unique_keys, np.minimum(counts, REPEAT_THRESHOLD).astype(np.uint8))

    @property
    def shards(self) -> np.ndarray:
        return self.keys >> 32


class MergedSketch:
    """The counters of one shard, sized for ``capacity`` keys and summed over partition sketches."""

    def __init__(self, capacity: int):
        self._bits = (COUNTERS_PER_KEY * capacity).bit_length()
        self._counters = np.zeros((DEPTH, 2**self._bits), np.uint32)

    def merge(self, sketch: PartitionSketch) -> None:
        for row, columns in zip(self._counters, self._columns(sketch.keys)):
            np.add.at(row, columns, sketch.counts.astype(row.dtype))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return the minimum counter for each key, which never underestimates its count."""
        rows = zip(self._counters, self._columns(keys))
        return np.min([row[columns] for row, columns in rows], axis=0)

    def _columns(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        for row in range(DEPTH):
            multiplier = np.uint64(pow(GOLDEN_RATIO, row + 1, 2**64))
            yield (keys * multiplier >> 64 - self._bits).view(np.int64)
