"""Executor-side NumPy helpers for ragged arrays, hashing and integer compression."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard

GOLDEN_RATIO = 0x9E3779B97F4A7C15
SPAN_BATCH_SIZE = 2**15


def offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(key, slice)`` for each run of consecutive equal keys."""
    for start, stop in pairwise(run_bounds(keys).tolist()):
        yield int(keys[start]), slice(start, stop)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimum's index for each sliding window of ``width`` 32-bit values."""
    keys = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to avalanche the bits of 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each non-empty span, with no extra cost for overlaps.

    ``starts`` and ``ends`` must both be in ascending order. Adversarial input can cause
    collisions, so use these hashes only for estimates.
    """
    hashes = np.empty(len(starts), np.uint64)
    batches = [
        slice(i, i + SPAN_BATCH_SIZE) for i in range(0, len(starts), SPAN_BATCH_SIZE)
    ]
    max_length = max(
        (ends[batch][-1] - starts[batch][0] for batch in batches), default=0
    )
    powers = np.full(max_length, GOLDEN_RATIO, np.uint64).cumprod()
    inverse_powers = np.full(
        max_length, pow(GOLDEN_RATIO, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(max_length + 1, np.uint64)
    for batch in batches:
        low, high = starts[batch][0], ends[batch][-1]
        np.cumsum(
            data[low:high] * powers[: high - low], out=prefix_sums[1 : high - low + 1]
        )
        rel_starts = starts[batch] - low
        rel_ends = ends[batch] - low
        hashes[batch] = mix64(
            (prefix_sums[rel_ends] - prefix_sums[rel_starts])
            * inverse_powers[rel_starts]
        )
    return hashes


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard by splitting the hash space into ``shards`` equal ranges."""
    return (hashes >> 32) * np.uint64(shards) >> 32


def slice_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Return an iterator over the bytes of each span."""
    spans = map(slice, memoryview(starts), memoryview(ends))
    return map(data.tobytes().__getitem__, spans)


def compress_ints(values, dtype=np.int64) -> bytes:
    """Byte-shuffle and zstd-compress integers, so unused high bytes take almost no space."""
    values = np.ascontiguousarray(values, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_ints(compressed: bytes, dtype=np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)
