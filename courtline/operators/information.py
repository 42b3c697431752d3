"""Mutual information between candidate features and a target, estimated from equal-width bins."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtline.runtime.session import compiled_stages

BINS = 10
# Rounds up values that fall just below a bin edge because of floating-point error.
BIN_EDGE_TOLERANCE = 1e-6
RANKING_DECIMALS = 12


def mutual_information(
    rows: DataFrame, inputs: Sequence[str], target: str
) -> dict[str, float]:
    """Return each feature's mutual information with ``target``, in nats. Nulls are not allowed.

    One pass computes the value ranges and a second builds contingency tables for all features,
    with at most 100 counts each. A binary label falls into the first and last bins, so the same
    estimator works for regression and classification.
    """
    return mutual_information_per_subset(rows, inputs, target, [lit(True)])[0]


def mutual_information_per_subset(
    rows: DataFrame, inputs: Sequence[str], target: str, subsets: Sequence[Column]
) -> list[dict[str, float]]:
    """Compute ``mutual_information`` for each row subset, sharing the same two passes."""
    if not subsets:
        return []
    value_cols = [col(f"`{name}`").cast("double") for name in (*inputs, target)]
    columns = [*value_cols, *(subset.cast("double") for subset in subsets)]
    numeric_df = rows.select(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    with compiled_stages(rows.sparkSession):
        counts = _pair_counts(
            numeric_df, *_ranges(numeric_df, len(subsets), len(value_cols))
        )
    return [
        dict(zip(inputs, map(_mutual_information_from_counts, subset_counts)))
        for subset_counts in counts
    ]


def _ranges(df: DataFrame, subsets: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and range per subset and value column; zero or missing ranges become 1."""

    def compute_min_max(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mins, maxs = np.full((2, subsets, width), np.nan)
        for batch in batches:
            columns = np.asarray(batch.to_tensor(null_to_nan=True, row_major=False)).T
            for low, high, in_subset in zip(mins, maxs, columns[width:]):
                subset_values = columns[:width].compress(in_subset == 1, axis=1)
                np.fmin(
                    low, np.fmin.reduce(subset_values, axis=1, initial=np.nan), out=low
                )
                np.fmax(
                    high,
                    np.fmax.reduce(subset_values, axis=1, initial=np.nan),
                    out=high,
                )
        slots = np.flatnonzero(~np.isnan(mins))
        yield pa.record_batch(
            {"slot": slots, "low": mins.flat[slots], "high": maxs.flat[slots]}
        )

    ranges_df = df.mapInArrow(compute_min_max, "slot long, low double, high double")
    mins = np.zeros((subsets, width))
    spans = np.ones((subsets, width))
    for slot, low, high in (
        ranges_df.groupBy("slot").agg(F.min("low"), F.max("high")).collect()
    ):
        mins.flat[slot], spans.flat[slot] = low, high - low or 1.0
    return mins, spans


def _pair_counts(df: DataFrame, mins: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Build a contingency table of feature bins by target bins for each subset and feature."""
    num_subsets, width = mins.shape
    shape = (num_subsets, width - 1, BINS, BINS)

    def count_bin_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            columns = np.asarray(batch.to_tensor(null_to_nan=True, row_major=False)).T
            for subset, indices in enumerate(map(np.flatnonzero, columns[width:] == 1)):
                *feature_bins, target_bins = (
                    np.fmin(
                        BINS - 1, BINS * (x[indices] - low) / span + BIN_EDGE_TOLERANCE
                    ).astype(int)
                    for x, low, span in zip(columns, mins[subset], spans[subset])
                )
                for joint_counts, bins in zip(
                    counts[subset].reshape(-1, BINS**2), feature_bins
                ):
                    joint_counts += np.bincount(
                        bins * BINS + target_bins, minlength=BINS**2
                    )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "count": counts.flat[nonzero]})

    counts_df = (
        df.mapInArrow(count_bin_pairs, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    cells, totals = counts_df.toArrow().columns
    counts = np.zeros(shape)
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    return counts


def _mutual_information_from_counts(counts: np.ndarray) -> float:
    total = counts.sum()
    if not total:
        return 0.0
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / total
    nonzero = counts > 0
    return float(
        np.sum(counts[nonzero] * np.log(counts[nonzero] / expected[nonzero])) / total
    )


def rank_features(scores: Mapping[str, float]) -> list[str]:
    """Sort features by descending score, rounded to ignore floating-point error, then by name."""
    return sorted(
        scores, key=lambda name: (-round(scores[name], RANKING_DECIMALS), name)
    )
