"""Count-based histograms for random forests trained on unweighted binary labels.

Results match ``compute_histograms``. Each pass counts rows by label and two features at once, and
subsets in the same partition share each tree's bootstrap sample counts.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import cloudpickle

from courtline.ml.trees import GROW, compute_histograms, compute_sample_counts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of open leaves for which a row's leaf index and label fit in one byte.
MAX_LEAVES = 127
# Two counts below this value pack exactly into one double: positives * COUNT_BASE + total.
COUNT_BASE = 2**26


def forest_sums(blocks: Iterable[dict], requests: Sequence[dict]) -> Iterator[tuple]:
    """Compute ``block_sums`` for random forest trees that share the same training parameters."""
    for partition_id, partition_blocks in groupby(blocks, itemgetter("number")):
        samples: dict[tuple, np.ndarray] = {}
        for block in partition_blocks:
            bins, labels, _ = block[GROW]
            size = len(labels)
            for index, request in enumerate(requests):
                if request["subset"] != block["subset"]:
                    continue
                num_leaves, _, num_stats, _ = request["shape"]
                if size and num_stats == 2 and num_leaves <= MAX_LEAVES:
                    # A shorter sample is a prefix of a longer one with the same seed, so draw
                    # extra in case the next subset is slightly larger.
                    if len(samples.get(seed := request["seed"], ())) < size:
                        samples[seed] = compute_sample_counts(
                            request, partition_id, size + size // 16
                        )
                    histograms = _count_histograms(
                        bins, labels, samples[seed][:size], request
                    )
                else:
                    histograms = compute_histograms(block, request)
                yield index, (partition_id, np.zeros(4), histograms)


def _count_histograms(
    bins: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray, request: dict
) -> np.ndarray:
    """Count sampled rows and positives per leaf, candidate feature and bin, in a compact dtype."""
    num_leaves, num_features, _, width = request["shape"]
    # Masking whole byte columns is cheaper than collecting row indices for each leaf.
    candidate_bins = np.zeros((num_features + num_features % 2, len(labels)), np.uint8)
    groups = labels.astype(np.uint8)
    mask_cache = {(): sample_counts > 0}
    for leaf, (path, features) in enumerate(
        zip(request["paths"], request["tried"]), start=1
    ):
        in_leaf = _path_mask(path, bins, mask_cache).view(np.uint8)
        groups += in_leaf * np.uint8(2 * leaf)
        for column, feature in zip(candidate_bins, features):
            column += in_leaf * bins[feature]
    (indices,) = (groups > 1).nonzero()
    weights = sample_counts.take(indices, mode="wrap").astype(float)
    num_cells = 2 * (num_leaves + 1) * width**2
    offsets = groups.astype(np.min_scalar_type(num_cells)) * width
    ones = np.ones(width)
    marginals = []
    for first, second in zip(candidate_bins[::2], candidate_bins[1::2]):
        codes = ((offsets + first) * width + second).take(indices)
        joint = np.bincount(codes, weights, num_cells).reshape(-1, 2, width, width)[1:]
        marginals += [joint @ ones, ones @ joint]
    counts = np.stack(marginals[:num_features], axis=1)
    counts[:, :, 0] += counts[:, :, 1]
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _path_mask(
    path: tuple, bins: np.ndarray, mask_cache: dict[tuple, np.ndarray]
) -> np.ndarray:
    """Return a mask of the rows that satisfy every split on a path, memoized in ``mask_cache``."""
    if path not in mask_cache:
        feature, threshold, is_right = path[-1]
        mask = bins[feature] > threshold if is_right else bins[feature] <= threshold
        mask &= _path_mask(path[:-1], bins, mask_cache)
        mask_cache[path] = mask
    return mask_cache[path]


class BootstrapSample:
    """One tree's bootstrap sample of a subset held entirely by a single task.

    When a leaf splits, its row indices are partitioned between its children.
    """

    def __init__(self, bins: np.ndarray, labels: np.ndarray, sample_counts: np.ndarray):
        (indices,) = (sample_counts > 0).nonzero()
        packed_counts = sample_counts.take(indices) * (
            labels.take(indices) * float(COUNT_BASE) + 1
        )
        self._bins = bins
        self._reached = {(): (indices, packed_counts)}

    def histograms(self, request: dict) -> np.ndarray:
        """Return the equivalent of ``compute_histograms`` summed over the subset's blocks."""
        hists, (*_, num_stats, width) = np.empty(request["shape"]), request["shape"]
        for leaf_hists, path, features in zip(
            hists, request["paths"], request["tried"]
        ):
            indices, packed_counts = self._members(path)
            for feature_hist, feature in zip(leaf_hists, features):
                feature_bins = self._bins[feature].take(indices, mode="wrap")
                feature_hist[0] = np.bincount(feature_bins, packed_counts, width)
                if num_stats > 2:
                    feature_hist[2] = np.bincount(feature_bins, minlength=width)
        hists[:, :, 1], hists[:, :, 0] = np.divmod(hists[:, :, 0], COUNT_BASE)
        return hists

    def _members(self, path: tuple) -> tuple[np.ndarray, np.ndarray]:
        if path not in self._reached:
            (feature, threshold, _), (indices, counts) = path[-1], self._reached.pop(
                path[:-1]
            )
            right_mask = self._bins[feature].take(indices, mode="wrap") > threshold
            for is_right, mask in ((False, ~right_mask), (True, right_mask)):
                (child_rows,) = mask.nonzero()
                self._reached[*path[:-1], (feature, threshold, is_right)] = (
                    indices.take(child_rows),
                    counts.take(child_rows),
                )
        return self._reached[path]
