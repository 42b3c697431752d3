"""Similarity digests from statistically improbable features (Roussev, 2010).

Every 64-byte window is ranked by how rare its entropy is in the corpus. Windows that are the rarest
in enough neighbourhoods are selected as features. Features are inserted into a sequence of Bloom
filters in text order, so a digest covers the whole text at about a thirtieth of its size.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from courtline.llm.arrays import sliding_argmin
from courtline.llm.tasks import column, iter_chunks, with_computed_columns
from courtline.llm.texts import as_bytes, concat_texts

WINDOW_BYTES = 64
ENTROPY_LEVELS = 1000
MIN_ENTROPY = 100
NEIGHBOURHOOD_SIZE = 64
MIN_VOTES = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
FILTER_HASHES = 5
CHANCE_STDDEVS = 3
WINDOW_BATCH_SIZE = 2**16
FILTER_PAIR_BATCH_SIZE = 2**14
FIXED_POINT_BITS = 16


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy levels by frequency over all windows in the corpus, rarest first.

    Near-constant windows are uninformative, so they rank last regardless of frequency.
    Digests are only comparable under the same ranks, so store the ranks alongside the digests.
    """
    level_counts_df = docs.select("text").mapInArrow(
        _count_levels, "level long, windows long"
    )
    counts = np.zeros(ENTROPY_LEVELS + 1)
    for level, num_windows in level_counts_df.groupBy("level").sum("windows").collect():
        counts[level] = num_windows
    counts[: MIN_ENTROPY + 1] = np.inf
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint16)


def with_fingerprints(
    docs: DataFrame, rarity: np.ndarray, compare_with: Sequence[str] = ()
) -> DataFrame:
    """Add ``fingerprint``, a deterministic base64 digest of the full ``text``.

    Each text column in ``compare_with`` is replaced by ``<name>_fingerprint`` and ``near_<name>``,
    its ``likeness`` to ``text``. Null texts are treated as empty, and a text shorter than a window
    is used as a single feature. Ties between equally rare windows go to the leftmost.
    """
    extra_fields = (
        f"`{name}_fingerprint` string, `near_{name}` double" for name in compare_with
    )
    return with_computed_columns(
        docs,
        [col("text"), *map(column, compare_with)],
        partial(_digest_and_compare, rarity=rarity),
        ", ".join(["fingerprint string", *extra_fields]),
        drop=compare_with,
    )


def with_similarity(pairs_df: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``likeness``, the similarity of two fingerprint columns, or null if either is null."""

    def compare(*digest_columns: pa.Array) -> list[list]:
        digest_pairs = zip(*(digests.to_pylist() for digests in digest_columns))
        return [[likeness(*pair) if all(pair) else None for pair in digest_pairs]]

    return with_computed_columns(
        pairs_df, [column(left), column(right)], compare, "likeness double"
    )


def likeness(left: str, right: str) -> float:
    """Return the chance-corrected fraction of set bits that two digests share, from 0 to 1."""
    if left == right:
        return 1.0
    left_filters, right_filters = (
        np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    set_bits = int(
        np.bitwise_count(left_filters).sum() + np.bitwise_count(right_filters).sum()
    )
    return min(
        (
            _score_filter_overlap(left_filters, right_filters)
            + _score_filter_overlap(right_filters, left_filters)
        )
        / set_bits,
        1.0,
    )


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Return each window's Shannon entropy, scaled from 0 (constant) to 1000 (64 distinct bytes).

    Sliding the window changes only two byte counts. The updates use integer arithmetic, so a
    window's level does not depend on the preceding data.
    """
    counts = np.arange(1, WINDOW_BYTES + 1)
    terms = counts * np.log2(counts)
    terms = np.rint(terms / terms[-1] * (ENTROPY_LEVELS << FIXED_POINT_BITS))
    increments = np.diff(terms, prepend=0).astype(np.int32)
    levels = [np.empty(0, np.int32)]
    for start in range(0, len(data) - WINDOW_BYTES + 1, WINDOW_BATCH_SIZE):
        chunk = data[start : start + WINDOW_BATCH_SIZE + WINDOW_BYTES - 1]
        equal_ahead, equal_behind = np.zeros((2, len(chunk)), np.uint8)
        for shift in range(1, WINDOW_BYTES):
            is_equal = (chunk[shift:] == chunk[:-shift]).view(np.uint8)
            equal_ahead[:-shift] += is_equal
            equal_behind[shift:] += is_equal
        deltas = increments.take(equal_behind)
        deltas[WINDOW_BYTES:] -= increments.take(equal_ahead[:-WINDOW_BYTES])
        term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
        levels.append(ENTROPY_LEVELS - (term_sums >> FIXED_POINT_BITS))
    return np.concatenate(levels)


def _levels_by_text(texts: list[bytes]) -> Iterator[np.ndarray]:
    data, bounds = concat_texts(texts)
    levels = entropy_levels(data)
    for start, text in zip(bounds.tolist(), texts):
        yield levels[start : start + max(len(text) - WINDOW_BYTES + 1, 0)]


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
    for chunk in iter_chunks(batches):
        levels = np.concatenate(list(_levels_by_text(as_bytes(chunk["text"]))))
        counts += np.bincount(levels, minlength=len(counts))
    yield pa.record_batch({"level": np.arange(len(counts)), "windows": counts})


def _select_features(text: bytes, ranks: np.ndarray) -> list[bytes]:
    """Select windows that are rarest in enough neighbourhoods, which may extend past the text."""
    if not len(ranks):
        return [text]
    pad_width = NEIGHBOURHOOD_SIZE - 1
    padded = np.full(len(ranks) + 2 * pad_width, ENTROPY_LEVELS + 1, ranks.dtype)
    padded[pad_width:-pad_width] = ranks
    votes = np.bincount(sliding_argmin(padded, NEIGHBOURHOOD_SIZE))[pad_width:]
    return [
        text[pos : pos + WINDOW_BYTES]
        for pos in (votes >= MIN_VOTES).nonzero()[0].tolist()
    ]


def _compute_digests(values: pa.Array, rarity: np.ndarray) -> Iterator[str]:
    texts = as_bytes(values)
    shifts = np.arange(FILTER_HASHES)[:, None] * (FILTER_BITS - 1).bit_length()
    for text, levels in zip(texts, _levels_by_text(texts)):
        features = dict.fromkeys(_select_features(text, rarity.take(levels)))
        hashes = np.fromiter(map(xxh3_64_intdigest, features), np.uint64).view(np.int64)
        filter_indices = np.arange(len(hashes)) // FILTER_FEATURES
        bits = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
        bits[filter_indices, hashes >> shifts & FILTER_BITS - 1] = True
        yield b64encode(np.packbits(bits)).decode()


def _digest_and_compare(
    texts: pa.Array, *others: pa.Array, rarity: np.ndarray
) -> list[list]:
    result = [list(_compute_digests(texts, rarity))]
    for other in others:
        digests = list(_compute_digests(other, rarity))
        result += digests, list(map(likeness, result[0], digests))
    return result


def _score_filter_overlap(filters: np.ndarray, others: np.ndarray) -> float:
    """Sum the chance-corrected bit overlap of each filter with its best match in ``others``.

    Inserted text shifts features into later filters, so each candidate unions two adjacent filters.
    """
    candidates = others[:-1] | others[1:] if len(others) > 1 else others
    density = np.bitwise_count(candidates).sum(axis=1) / FILTER_BITS
    batch_size = max(FILTER_PAIR_BATCH_SIZE // len(candidates), 1)
    overlap = 0.0
    for start in range(0, len(filters), batch_size):
        batch = filters[start : start + batch_size, None]
        expected = np.bitwise_count(batch).sum(axis=2) * density
        excess = np.bitwise_count(batch & candidates).sum(axis=2) - expected
        is_significant = excess > CHANCE_STDDEVS * np.sqrt(expected * (1 - density))
        overlap += (excess * is_significant / (1 - density)).max(axis=1).sum()
    return float(overlap)
