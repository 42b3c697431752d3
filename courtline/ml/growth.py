"""Level-wise training of random forests and boosted trees, with many fits sharing each pass.

In each pass, every block computes histograms for the open leaves of all active trees. Spark groups
them by tree, and only the best splits are collected. Binning, split selection, step sizes and early
stopping follow MLlib, which needs several passes over boxed rows for each level of each fit.

Boosted trees use histogram subtraction: only the child with less weight is aggregated, and its
sibling is derived from their parent. Data that fits in a single block needs no cross-block
aggregation, so one pass trains a whole tree.
"""

from __future__ import annotations

import random
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, exp, factorial, inf, prod
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, cloudpickle

from courtline.ml.examples import BLOCK_STORAGE_LEVEL, BinnedDataset
from courtline.ml.tallies import BootstrapSample, forest_sums
from courtline.ml.trees import (
    DRAW_STEPS,
    GROW,
    Trees,
    find_best_splits,
    block_sums,
    decide,
    compute_histograms,
    compute_losses,
    compute_sample_counts,
    with_cached_margins,
)
from courtline.operators.splits import SEED

# Pickle tree builders by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Boosting stops at the first tree that reduces validation loss by less than this fraction.
MIN_SPLIT_GAIN = 1e-4
VALIDATION_LOSS_FLOOR = 0.01
# Refresh the margins cached in the blocks once a booster has this many new trees.
TREES_PER_REFRESH = 10
# Histograms with up to this many cells in total are aggregated on the driver to avoid a shuffle.
FEW_SUMS = 2**20
HISTOGRAM_CELLS_PER_TASK = 2**23
# Maximum number of histogram cells that a tree caches between passes.
MAX_CACHED_HISTOGRAM_CELLS = 2**14
# Multiple forests with at most this many rows each are partitioned by forest rather than by row.
ROWS_PER_FOREST = 500_000


@dataclass(frozen=True)
class TreeParams:
    """Tree ensemble hyperparameters. If ``row_share`` is None, trees use bootstrap samples."""

    trees: int
    depth: int
    min_leaf_share: float
    min_leaf_rows: int = 1
    row_share: float | None = 1.0
    input_share: float = 1.0
    learning_rate: float = 1.0
    logistic: bool = False

    def repeat_steps(self) -> list[int]:
        """Return how many of ``DRAW_STEPS`` draws sample a row 0, 1, 2... times.

        The list is empty if every row is used exactly once.
        """
        if self.row_share == 1:
            return []
        if self.row_share is None:
            probs = [exp(-1) / factorial(count) for count in range(10)]
        else:
            probs = [1 - self.row_share, self.row_share]
        return (
            np.diff(np.rint(DRAW_STEPS * np.cumsum([0, *probs]))).astype(int).tolist()
        )


class _TreeBuilder:
    """Builds one tree level by level. Split thresholds are stored as bin indices.

    A ``boosted`` tree that samples at least half of the features computes histograms for all of
    them, so that each heavier child's histogram can be derived from ``parents`` by subtraction.
    """

    def __init__(
        self,
        examples: BinnedDataset,
        subset: int,
        params: TreeParams,
        number: int,
        boosted: bool = False,
    ):
        stats = examples.subsets[subset]
        self.splits = []
        self.values = [0.0]
        self.gains = []
        self.boosted = boosted
        self._max_depth = params.depth
        self._bins = examples.bins
        self._inputs = len(stats.cuts)
        self._tried = ceil(round(params.input_share * self._inputs, 9))
        self._subtracts = boosted and 2 * self._tried >= self._inputs
        self._kept_sums = (
            inf if examples.partitions == 1 else MAX_CACHED_HISTOGRAM_CELLS
        )
        self._random = random.Random(SEED + number)
        self._min_weight = params.min_leaf_share * stats.weight
        weight_implies_min_rows = (
            self._min_weight > (params.min_leaf_rows - 1) * stats.heaviest
        )
        self._measures = 2 if weight_implies_min_rows else 3
        self._rules = {
            "subset": subset,
            "seed": (SEED, number),
            "repeat_steps": params.repeat_steps(),
            "min_weight": self._min_weight,
            "min_rows": params.min_leaf_rows,
            "logistic": params.logistic,
            "corrects": False,
            "wants_losses": False,
        }
        self.depth, self.open, self.parents = 0, [self._opened(0)], []
        self._paths = [()]
        self._lighter = []
        self._heavier = []

    def request(self) -> dict:
        """Build the histogram request for the next pass."""
        return {**self._rules, **self._level()}

    def _level(self) -> dict:
        leaves, candidate_features = zip(*self.open)
        to_compute = self._lighter or leaves
        available = self._lighter + self._heavier or leaves
        leaf_shape = (
            self._inputs if self._subtracts else self._tried,
            self._measures,
            self._bins,
        )
        fits_in_cache = len(leaves) * prod(leaf_shape) <= self._kept_sums
        return {
            "paths": [self._paths[leaf] for leaf in to_compute],
            "shape": (len(to_compute), *leaf_shape),
            "open": list(map(available.index, leaves)),
            "tried": candidate_features,
            "keeps": self._subtracts
            and fits_in_cache
            and self.depth + 1 < self._max_depth,
        }

    def grow(self, best_splits: Sequence[tuple]) -> None:
        """Add a level, given the best split of each open leaf."""
        open_leaves, self.open = self.open, []
        self.parents, self._lighter, self._heavier = [], [], []
        self.depth += 1
        for (leaf, features), (
            mean,
            gain,
            index,
            split_bin,
            means,
            weights,
            hist,
        ) in zip(open_leaves, best_splits):
            if not gain or self.depth > self._max_depth:
                self.values[leaf] = mean
                continue
            self.splits.append((leaf, features[index], split_bin))
            self.gains.append(gain)
            self.values[leaf] = means[0]
            self.values.append(means[1])
            self._paths.append((*self._paths[leaf], (features[index], split_bin, True)))
            self._paths[leaf] += ((features[index], split_bin, False),)
            children = leaf, len(self.splits)
            for child, weight in zip(children, weights):
                if self.depth < self._max_depth and weight >= 2 * self._min_weight:
                    self.open.append(self._opened(child))
            if hist is not None and max(weights) >= 2 * self._min_weight:
                self.parents.append(hist)
                self._lighter.append(children[weights[1] < weights[0]])
                self._heavier.append(children[weights[1] >= weights[0]])

    def grow_on(self, block: dict, request: dict) -> tuple:
        """Train the whole tree on a block holding all rows; return splits, values and gains."""
        while self.open:
            level = {**request, **self._level()}
            self.grow(
                find_best_splits(level, self.parents, compute_histograms(block, level))
            )
        return self.splits, self.values, self.gains

    def adopt(self, trained_tree: tuple) -> None:
        """Load the finished tree that a task trained, in the format returned by ``grow_on``."""
        (self.splits, self.values, self.gains), self.open = trained_tree, []

    def _opened(self, leaf: int) -> tuple[int, Sequence[int]]:
        if self._tried == self._inputs:
            return leaf, range(self._inputs)
        return leaf, sorted(self._random.sample(range(self._inputs), self._tried))


def _build_ensemble(
    thresholds: Sequence[np.ndarray],
    weighted_builders: Sequence[tuple[_TreeBuilder, float]],
    logistic: bool = False,
) -> Trees:
    """Build an ensemble, scaling leaf values by tree weight and mapping bins to thresholds."""
    trees, gains = [], [0.0] * len(thresholds)
    for builder, weight in weighted_builders:
        splits = [
            (leaf, feature, float(thresholds[feature][split_bin]))
            for leaf, feature, split_bin in builder.splits
        ]
        trees.append((tuple(splits), tuple(weight * value for value in builder.values)))
        for (_, feature, _), gain in zip(splits, builder.gains):
            gains[feature] += gain
    return Trees(tuple(trees), tuple(gains), logistic)


def _run_split_pass(
    blocks: RDD,
    partitions: int,
    requests: Sequence[dict],
    builders: Sequence[_TreeBuilder],
) -> list[tuple]:
    """Aggregate all blocks and return each request's losses and best split per open leaf."""
    parents = [builder.parents for builder in builders]

    def select_splits(group: tuple) -> tuple:
        index, partials = group
        return index, decide(requests[index], parents[index], partials)

    aggregate = block_sums if builders[0].boosted else forest_sums
    partials_rdd = blocks.mapPartitions(
        lambda partition: aggregate(partition, requests)
    )
    if partitions == 1:
        grouped = partials_rdd.mapValues(lambda partial: [partial])
    elif (
        num_cells := partitions * sum(prod(request["shape"]) for request in requests)
    ) > FEW_SUMS:
        grouped = partials_rdd.groupByKey(
            min(len(requests), ceil(num_cells / HISTOGRAM_CELLS_PER_TASK))
        )
    else:
        partials = [[] for _ in requests]
        for index, partial in partials_rdd.collect():
            partials[index].append(partial)
        return list(map(decide, requests, parents, partials))
    return [result for _, result in sorted(grouped.map(select_splits).collect())]


def _improved_validation_loss(
    previous_loss: float, loss_sum: float, weight: float
) -> float | None:
    """Return the mean validation loss if it improved enough to continue, otherwise ``None``."""
    loss = loss_sum / weight if weight else 0.0
    return (
        loss
        if previous_loss - loss >= MIN_SPLIT_GAIN * max(loss, VALIDATION_LOSS_FLOOR)
        else None
    )


def _train_single_block_trees(
    blocks: RDD, requests: Sequence[dict], builders: Sequence[_TreeBuilder]
) -> list[tuple]:
    """Return each request's losses and next tree. Each subset must be a single block."""

    def train_on_block(block: dict) -> Iterator[tuple]:
        for index, (request, builder) in enumerate(zip(requests, builders)):
            if request["subset"] == block["subset"]:
                updated_block = with_cached_margins(block, [request])
                updated_request = {**request, "trees": []}
                losses = compute_losses(updated_block, updated_request).tolist()
                stop_early = (
                    request["wants_losses"]
                    and _improved_validation_loss(request["loss"], *losses[:2]) is None
                )
                yield index, (
                    losses,
                    (
                        None
                        if stop_early
                        else builder.grow_on(updated_block, updated_request)
                    ),
                )

    return [result for _, result in sorted(blocks.flatMap(train_on_block).collect())]


def _train_forest_per_task(
    examples: BinnedDataset, params: TreeParams
) -> list[tuple[int, list]]:
    """Train each forest in one task on its blocks' combined samples; return (subset, trees)."""
    subsets = [SimpleNamespace(**vars(subset)) for subset in examples.subsets]
    metadata = SimpleNamespace(subsets=subsets, bins=examples.bins, partitions=1)

    def train_subset(group: tuple[int, Iterable[dict]]) -> tuple[int, list]:
        subset, trees = group[0], []
        block_ids, parts = zip(*((block["number"], block[GROW]) for block in group[1]))
        bins, labels, _ = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        for tree_index in range(params.trees):
            builder = _TreeBuilder(metadata, subset, params, tree_index)
            root_request = builder.request()
            counts = [
                compute_sample_counts(root_request, block_id, len(part[1]))
                for block_id, part in zip(block_ids, parts)
            ]
            sample = BootstrapSample(bins, labels, np.concatenate(counts))
            while builder.open:
                level = builder.request()
                builder.grow(find_best_splits(level, [], sample.histograms(level)))
            trees.append((builder.splits, builder.values, builder.gains))
        return subset, trees

    by_subset = examples.blocks.keyBy(itemgetter("subset")).groupByKey(len(subsets))
    return by_subset.map(train_subset).collect()


def train_forests(examples: BinnedDataset, params: TreeParams) -> list[Trees]:
    """Train one forest per subset of unweighted 0/1 labels. Each predicts the mean of its trees."""
    forests = [
        [
            _TreeBuilder(examples, subset, params, tree_index)
            for tree_index in range(params.trees)
        ]
        for subset in range(len(examples.subsets))
    ]
    if (
        len(forests) > 1
        and max(stats.weight for stats in examples.subsets) <= ROWS_PER_FOREST
    ):
        for subset, trees in _train_forest_per_task(examples, params):
            for builder, trained_tree in zip(forests[subset], trees, strict=True):
                builder.adopt(trained_tree)
    while active := [
        builder for forest in forests for builder in forest if builder.open
    ]:
        requests = [builder.request() for builder in active]
        results = _run_split_pass(
            examples.blocks, examples.partitions, requests, active
        )
        for builder, (_, best_splits) in zip(active, results, strict=True):
            builder.grow(best_splits)
    return [
        _build_ensemble(
            subset.cuts, [(builder, 1 / params.trees) for builder in forest]
        )
        for subset, forest in zip(examples.subsets, forests)
    ]


class Booster:
    """State of one boosting fit. The first tree has weight 1; later ones use the learning rate.

    If ``validated``, training stops early once a tree no longer improves the subset's validation
    loss, and ``measured_loss`` is the mean loss of the accepted trees on its evaluation rows.
    A booster given a validated ``trial`` shares its passes and trains one tree for each tree that
    the trial accepts.
    """

    def __init__(
        self,
        examples: BinnedDataset,
        subset: int,
        params: TreeParams,
        validated: bool = False,
        trial: Booster | None = None,
    ):
        self._examples = examples
        self._subset = subset
        self._growth = params
        self._validated = validated
        self._loss = inf
        self._settled = 0
        self._trial, self.proven_trees = trial, 1
        self._grown: list[tuple[_TreeBuilder, float]] = []
        self.sapling = self._next_sapling()
        self.measured_loss: float | None = None
        self.done = False

    @property
    def trees(self) -> Trees:
        """The accepted trees. Under log loss, margins are half the log-odds and so are doubled."""
        logistic = self._growth.logistic
        weighted_builders = [
            (builder, 2 * step if logistic else step) for builder, step in self._grown
        ]
        return _build_ensemble(
            self._examples.subsets[self._subset].cuts, weighted_builders, logistic
        )

    @property
    def grows(self) -> bool:
        """Whether this booster has a tree to train in the next pass."""
        return not self.done and (
            not self._trial or len(self._grown) < self._trial.proven_trees
        )

    @property
    def _on_trial(self) -> bool:
        return self._validated and bool(self._grown) and not self.sapling.depth

    def request(self, fit_id: int) -> dict:
        uncached_trees = self._grown[self._settled :]
        return {
            **self.sapling.request(),
            "fit": fit_id,
            "trees": [
                (tree.splits, step * np.array(tree.values))
                for tree, step in uncached_trees
            ],
            "corrects": bool(self._grown),
            "wants_losses": self._on_trial,
            "loss": self._loss,
        }

    def settle(self) -> None:
        """Record that the blocks' cached margins now include all finished trees."""
        self._settled = len(self._grown)

    def advance(self, losses: Sequence[float], result: Sequence) -> None:
        """Apply the result of a pass: one level's splits or, on a single block, a whole tree."""
        if self._on_trial:
            self._judge_last_tree(*losses)
        if self.done:
            return
        if self._examples.partitions == 1:
            self.sapling.adopt(result)
        else:
            self.sapling.grow(result)
        if not self.sapling.open:
            self._grown.append(
                (self.sapling, self._growth.learning_rate if self._grown else 1.0)
            )
            self.sapling = self._next_sapling()
            self.done = not self._validated and len(self._grown) >= self._growth.trees

    def _next_sapling(self) -> _TreeBuilder:
        return _TreeBuilder(
            self._examples, self._subset, self._growth, len(self._grown), boosted=True
        )

    def _judge_last_tree(
        self,
        val_loss_sum: float,
        val_weight: float,
        eval_loss_sum: float,
        eval_count: float,
    ) -> None:
        loss = _improved_validation_loss(self._loss, val_loss_sum, val_weight)
        self.done = loss is None or len(self._grown) >= self._growth.trees
        if loss is not None:
            self._loss, self.measured_loss = loss, (
                eval_loss_sum / eval_count if eval_count else None
            )
            self.proven_trees = len(self._grown)
        else:
            self._grown.pop()


def boost(examples: BinnedDataset, boosters: Sequence[Booster]) -> Sequence[Booster]:
    """Train the boosters to completion in shared passes and return them."""
    blocks, persisted_rdds = examples.blocks, []
    try:
        while active := {
            fit_id: booster for fit_id, booster in enumerate(boosters) if booster.grows
        }:
            requests = [booster.request(fit_id) for fit_id, booster in active.items()]
            if any(len(request["trees"]) >= TREES_PER_REFRESH for request in requests):
                unfinished = {
                    fit_id: booster
                    for fit_id, booster in enumerate(boosters)
                    if not booster.done
                }
                requests = [
                    booster.request(fit_id) for fit_id, booster in unfinished.items()
                ]
                blocks = blocks.map(
                    lambda block, pending=requests: with_cached_margins(block, pending)
                )
                persisted_rdds.append(blocks.persist(BLOCK_STORAGE_LEVEL))
                for booster in unfinished.values():
                    booster.settle()
                continue
            builders = [booster.sapling for booster in active.values()]
            if examples.partitions == 1:
                results = _train_single_block_trees(blocks, requests, builders)
            else:
                results = _run_split_pass(
                    blocks, examples.partitions, requests, builders
                )
            for booster, result in zip(active.values(), results, strict=True):
                booster.advance(*result)
            if len(persisted_rdds) > 1:
                persisted_rdds.pop(0).unpersist()
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return boosters
