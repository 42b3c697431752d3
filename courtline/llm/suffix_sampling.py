"""Suffix sampling by winnowing (minimisers), for finding long repeats with no false negatives.

Every window of ``length`` bytes has an anchor: the start of its core, the fixed-width substring
with the minimum hash (Schleimer, Wilkerson and Aiken, 2003). This depends only on the window's
content, so equal windows have the same anchor offset, and their anchored suffixes sort together.
Adjacent windows usually share an anchor, which leaves about two suffixes per ``length`` bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from courtline.llm.arrays import run_bounds, sliding_argmin

CORE_BYTES = 32
STRING_BATCH_SIZE = 2**15
HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SuffixSampler:
    """Selects an anchor for each window of ``length`` bytes.

    Suffixes with the same core are merged in one task. To limit skew, windows with a hot core (one
    listed in ``crowded``) are re-anchored with progressively longer cores, up to the whole window.
    The set of hot cores does not affect which repeats are found.
    """

    length: int
    crowded: frozenset[bytes] = frozenset()

    @property
    def shortest_core(self) -> int:
        return min(CORE_BYTES, (self.length + 1) // 2)

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield ``(start, anchor, end, core)`` for each span whose windows all share an anchor.

        Spans are half-open, and each window of the text lies within exactly one span.
        """
        num_windows = len(text) - self.length + 1
        for start in range(0, num_windows, STRING_BATCH_SIZE):
            end = min(start + STRING_BATCH_SIZE, num_windows) + self.length - 1
            yield from self._anchors(text, start, end, self.shortest_core)

    def _anchors(
        self, text: bytes, low: int, high: int, core_bytes: int
    ) -> Iterator[tuple]:
        hashes = _substring_hashes(
            np.frombuffer(text, np.uint8, high - low, low), core_bytes
        )
        min_positions = sliding_argmin(hashes, self.length - core_bytes + 1)
        bounds = run_bounds(min_positions)
        anchors = (min_positions[bounds[:-1]] + low).tolist()
        bounds = (bounds + low).tolist()
        for start, anchor, stop in zip(bounds, anchors, bounds[1:]):
            end = stop + self.length - 1
            core = text[anchor : anchor + core_bytes]
            if core in self.crowded and core_bytes < self.length:
                next_core_bytes = self.length - (self.length - core_bytes) // 3
                yield from self._anchors(text, start, end, next_core_bytes)
            else:
                yield start, anchor, end, core


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of every ``width``-byte substring, computed by prefix doubling."""
    hashes = data.astype(np.uint32)
    hashed_width = 1
    factor = HASH_MULTIPLIER
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = hashes[:-step] * factor + hashes[step:]
        hashed_width = hashed_width + step
        factor = factor * factor % 2**32
    return hashes * HASH_MULTIPLIER
