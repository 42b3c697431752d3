"""Fitted tree ensembles and the NumPy routines that executors use for training and prediction.

A tree is ``(splits, values)``. Each split is ``(leaf, feature, threshold)``: rows at or below the
threshold stay in the leaf, and the rest move to the next new leaf. ``values`` holds each leaf's
output.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's role in a fit: training, validation for early stopping, or evaluation only.
GROW, VALIDATE, MEASURE = ROLES = range(3)
# Gains within this relative tolerance are tied; ties go to the first feature and threshold.
GAIN_TOLERANCE = 1e-11
DRAW_STEPS = 2**16
GRID_CELLS = 2**14
# Minimum rows per joint histogram cell for aggregating two features in a single pass.
ROWS_PER_CELL = 2


@dataclass(frozen=True)
class Trees:
    """An additive ensemble whose tree outputs sum to a prediction, or log-odds if ``logistic``."""

    trees: Sequence[tuple]
    gains: Sequence[float]
    logistic: bool = False

    @property
    def input_count(self) -> int:
        return len(self.gains)

    @property
    def tree_count(self) -> int:
        return len(self.trees)

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain (reduction in squared error)."""
        total = sum(self.gains) or 1.0
        return [gain / total for gain in self.gains]

    def predict(self, df: DataFrame, inputs: Sequence[str], output: str) -> DataFrame:
        trees, logistic = self.trees, self.logistic

        @arrow_udf("double")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            margins = sum_tree_predictions(trees, input_arrays(columns))
            return pa.array(1 / (1 + np.exp(-margins)) if logistic else margins)

        feature_cols = (expr(f"double(`{name}`)") for name in inputs)
        return df.withColumn(output, predict_batch(*feature_cols))


def input_arrays(columns: Iterable[pa.Array]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays, filling nulls with 0."""
    return [
        (column.fill_null(0) if column.null_count else column).to_numpy()
        for column in columns
    ]


def compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into at most ``max_bins`` weighted quantile bins."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    targets = np.cumsum(np.full(max_bins - 1, cum_weights[-1] / max_bins))
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, targets, "right"
    )
    offsets = np.arange(max_bins - 1)
    edge_indices = np.maximum.accumulate(nearest - offsets) + offsets
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def make_bin_lookup(edges: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps each value to its bin index, the number of edges below it.

    It uses a uniform-grid lookup table, falling back to binary search in cells containing an edge.
    """
    span = edges[-1] - edges[0] if len(edges) > 1 else 0.0
    if not 0 < span < np.inf:
        return edges.searchsorted

    def to_grid_cells(values: np.ndarray) -> np.ndarray:
        clipped = np.fmax(np.fmin(values, edges[-1]), edges[0])
        return ((clipped - edges[0]) / span * GRID_CELLS).astype(np.intp)

    edges_per_cell = np.bincount(to_grid_cells(edges))
    bin_by_cell = np.where(edges_per_cell, -1, np.cumsum(edges_per_cell)).astype(
        np.int32
    )

    def find_bins(values: np.ndarray) -> np.ndarray:
        bins = bin_by_cell.take(to_grid_cells(values)).astype(np.intp)
        ambiguous = np.flatnonzero(bins < 0)
        bins[ambiguous] = edges.searchsorted(values[ambiguous])
        return bins

    return find_bins


def assign_leaves(splits: Sequence[tuple], columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the leaf index of each row."""
    leaves = np.zeros(len(columns[0]), np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold) in enumerate(splits, start=1):
        right_mask = (leaves == leaf) > (columns[feature] <= threshold)
        leaves += right_mask.view(np.uint8) * leaves.dtype.type(new_leaf - leaf)
    return leaves


def sum_tree_predictions(
    trees: Iterable[tuple], columns: Sequence[np.ndarray]
) -> np.ndarray:
    total = np.zeros(len(columns[0]))
    for splits, values in trees:
        total += np.take(values, assign_leaves(splits, columns))
    return total


def compute_margins(block: dict, request: dict, role: int) -> np.ndarray:
    """Return raw predictions from a fit's completed trees for the block's rows with this role."""
    cached_margins = block["margins"].get((request["fit"], role), 0.0)
    return cached_margins + sum_tree_predictions(request["trees"], block[role][0])


def with_cached_margins(block: dict, requests: Sequence[dict]) -> dict:
    """Return the block with these fits' margins cached, to avoid re-evaluating their trees."""
    matching = [request for request in requests if request["subset"] == block["subset"]]
    margins = {
        (r["fit"], role): compute_margins(block, r, role)
        for r in matching
        for role in ROLES
    }
    return {**block, "margins": margins}


def block_sums(blocks: Iterable[dict], requests: Sequence[dict]) -> Iterator[tuple]:
    """Yield each block's number, losses and histograms for every request on its subset."""
    for block in blocks:
        for index, request in enumerate(requests):
            if request["subset"] == block["subset"]:
                aggregates = compute_losses(block, request), compute_histograms(
                    block, request
                )
                yield index, (block["number"], *aggregates)


def compute_losses(block: dict, request: dict) -> np.ndarray:
    """Return the total validation loss and weight, then the total evaluation loss and row count."""
    if not request["wants_losses"]:
        return np.zeros(4)

    def compute_row_losses(role: int) -> np.ndarray:
        labels = block[role][1]
        margins = compute_margins(block, request, role)
        if request["logistic"]:
            return 2 * np.logaddexp(0, (2 - 4 * labels) * margins)
        return (labels - margins) ** 2

    weights = block[VALIDATE][2]
    eval_losses = compute_row_losses(MEASURE)
    validation_loss = (compute_row_losses(VALIDATE) * weights).sum()
    return np.array(
        [validation_loss, weights.sum(), eval_losses.sum(), len(eval_losses)]
    )


def _compute_targets(
    block: dict, request: dict, indices: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return a tree's training targets: the labels, or the negative gradient in a boosting step.

    ``bins`` covers only the rows in ``indices`` and may omit some features.
    """
    labels = block[GROW][1].take(indices)
    labels = 2 * labels - 1 if request["logistic"] else labels
    if not request["corrects"]:
        return labels
    if len(bins) < len(block[GROW][0]):
        bins = block[GROW][0].take(indices, axis=1)
    margins = sum_tree_predictions(request["trees"], bins)
    if (cached_margins := block["margins"].get((request["fit"], GROW))) is not None:
        margins += cached_margins.take(indices)
    if request["logistic"]:
        return 4 * labels / (1 + np.exp(2 * labels * margins))
    return 2 * (labels - margins)


def _filter_rows_by_path(
    path: Sequence[tuple], bins: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return indices of sampled rows matching each ``(feature, threshold, is_right)`` on a path."""
    for feature, threshold, is_right in path:
        mask = mask & (
            bins[feature] > threshold if is_right else bins[feature] <= threshold
        )
    return np.flatnonzero(mask)


def _random_draws(request: dict, number: int, size: int) -> np.ndarray:
    rng = np.random.default_rng([*request["seed"], number])
    return rng.integers(DRAW_STEPS, size=size, dtype=np.uint16)


def _draws_to_sample_counts(
    frequencies: Sequence[int], draws: np.ndarray
) -> np.ndarray:
    lookup_table = b"".join(
        bytes([count]) * freq for count, freq in enumerate(frequencies)
    )
    return np.frombuffer(lookup_table, np.uint8).take(draws)


def compute_sample_counts(request: dict, number: int, size: int) -> np.ndarray:
    """Return how many times a tree samples each of the first ``size`` rows of block ``number``."""
    if frequencies := request["repeat_steps"]:
        return _draws_to_sample_counts(
            frequencies, _random_draws(request, number, size)
        )
    return np.ones(size, np.uint8)


def compute_histograms(block: dict, request: dict) -> np.ndarray:
    """Sum weights, weighted targets and optional row counts per requested leaf, feature and bin."""
    _, num_features, num_stats, width = request["shape"]
    (bins, _, weights), frequencies = block[GROW], request["repeat_steps"]
    sample_mask = np.ones(len(weights), bool)
    if frequencies:
        draws = _random_draws(request, block["number"], len(weights))
        sample_mask = draws >= frequencies[0]
    rows_by_leaf = [
        _filter_rows_by_path(path, bins, sample_mask) for path in request["paths"]
    ]
    indices = np.concatenate(rows_by_leaf)
    sizes = list(map(len, rows_by_leaf))
    if num_features < len(bins):
        bins = _gathered(bins, rows_by_leaf, request["tried"])
    elif sizes != [len(weights)]:
        bins = _gathered(bins, [indices], [range(num_features)])
    weights = weights.take(indices).astype(float)
    if frequencies:
        weights *= _draws_to_sample_counts(frequencies, draws.take(indices))
    # Pack the weight and weighted target into a complex number to sum both in one pass.
    packed = np.empty(len(indices), complex)
    packed.real, packed.imag = weights, weights * _compute_targets(
        block, request, indices, bins
    )
    sums = _bin_sums(bins, sizes, packed, width)
    row_counts = (
        [_bin_sums(bins, sizes, np.ones(len(indices)), width)] if num_stats > 2 else []
    )
    return np.stack([sums.real, sums.imag, *row_counts], axis=2)


def _gathered(
    bins: np.ndarray, groups: Sequence[np.ndarray], feature_sets: Sequence
) -> np.ndarray:
    """Gather and concatenate the bins of each group of rows for that group's candidate features."""
    gathered = np.empty((len(feature_sets[0]), sum(map(len, groups))), np.uint8)
    offset = 0
    for indices, features in zip(groups, feature_sets):
        for column, feature in zip(
            gathered[:, offset : offset + len(indices)], features
        ):
            bins[feature].take(indices, out=column, mode="wrap")
        offset += len(indices)
    return gathered


def _bin_sums(
    bins: np.ndarray, sizes: list[int], values: np.ndarray, width: int
) -> np.ndarray:
    """Sum values per leaf, feature and bin. Rows must be grouped by leaf, with the given sizes."""
    num_leaves = len(sizes)
    sums = np.zeros((len(bins), num_leaves, width), values.dtype)
    use_pairs = len(values) >= ROWS_PER_CELL * num_leaves * width**2
    offsets = np.repeat(
        np.arange(num_leaves) * (width**2 if use_pairs else width), sizes
    )

    def accumulate(out: np.ndarray, codes: np.ndarray) -> None:
        np.add.at(
            out.ravel(),
            offsets + codes if num_leaves > 1 else codes.astype(np.intp),
            values,
        )

    for first in range(0, len(bins), 1 + use_pairs):
        if use_pairs:
            second = min(first + 1, len(bins) - 1)
            joint = np.zeros((num_leaves, width, width), values.dtype)
            accumulate(joint, bins[first].astype(np.uint16) * width + bins[second])
            sums[first], sums[second] = joint.sum(axis=2), joint.sum(axis=1)
        else:
            accumulate(sums[first], bins[first])
    return sums.swapaxes(0, 1)


def decide(
    request: dict, parents: Sequence[np.ndarray], parts: Iterable[tuple]
) -> tuple:
    """Merge per-block aggregates in a deterministic order and return the losses and best splits."""
    _, losses, block_hists = zip(*sorted(parts, key=lambda part: part[0]))
    hists = sum(block_hists, np.zeros(request["shape"]))
    return sum(losses).tolist(), find_best_splits(request, parents, hists)


def find_best_splits(
    request: dict, parents: Sequence[np.ndarray], hists: np.ndarray
) -> list[tuple]:
    """Find each open leaf's best split from the histograms of requested leaves and their parents.

    Each result is ``(mean, gain, feature, threshold, means, weights, histograms)``, with the means
    and weights of both children, and the leaf's histograms if the request retains them. ``feature``
    indexes the leaf's candidate features. A gain of 0 means that no valid split reduces the error.
    """
    if parents:
        parent_hists = np.array(parents)
        sibling_hists = parent_hists - hists
        sibling_hists *= (
            sibling_hists[:, :, :1] > GAIN_TOLERANCE * parent_hists[:, :, :1]
        )
        hists = np.concatenate([hists, sibling_hists])[request["open"]]
    retained_hists = hists if request["keeps"] else [None] * len(hists)
    if len(request["tried"][0]) < hists.shape[1]:
        hists = hists[np.arange(len(hists))[:, None], request["tried"]]
    left = np.cumsum(np.moveaxis(hists, 2, 0), axis=-1)
    weights, target_sums, *counts = np.stack([left, left[..., -1:] - left], axis=1)
    is_valid = (weights > 0) & (weights >= request["min_weight"])
    if counts:
        is_valid &= counts[0] >= request["min_rows"]
    means = target_sums / np.where(weights > 0, weights, 1)
    total_weight = np.maximum(weights[0] + weights[1], np.finfo(float).tiny)
    mean_diff = np.abs(means[0] - means[1])
    has_gain = (
        is_valid[0] & is_valid[1] & (mean_diff > GAIN_TOLERANCE * np.abs(means[0]))
    )
    gains = np.where(has_gain, weights[0] * weights[1] / total_weight * mean_diff**2, 0)
    splits = []
    for leaf, leaf_gains in enumerate(gains):
        feature, threshold = divmod(
            int(np.argmax(leaf_gains >= leaf_gains.max() * (1 - GAIN_TOLERANCE))),
            leaf_gains.shape[1],
        )
        child_stats = (
            means[:, leaf, feature, threshold].tolist(),
            weights[:, leaf, feature, threshold].tolist(),
        )
        mean = float(means[0, leaf, 0, -1])
        gain = float(leaf_gains[feature, threshold])
        splits.append(
            (mean, gain, feature, threshold, *child_stats, retained_hists[leaf])
        )
    return splits
