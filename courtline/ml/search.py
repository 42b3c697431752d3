"""Random hyperparameter search for the boosted regressor with expanding-window cross-validation."""

import random
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product
from math import ceil, inf
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, var_pop, when

from courtline.ml.batches import MAX_ROWS_PER_TASK
from courtline.ml.examples import BinnedDataset
from courtline.ml.growth import Booster, boost
from courtline.ml.learners import BoostedRegressor
from courtline.ml.trees import GROW, MEASURE, VALIDATE
from courtline.operators.splits import (
    SEED,
    TRAIN_FRACTION,
    ChronologicalIndex,
    expanding_bounds,
)
from courtline.runtime.session import compiled_stages
from courtline.runtime.threads import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    map_concurrently,
)

NUM_TRIALS = 80
# Number of candidates trained together in each pass over a fold. These batches run concurrently.
CANDIDATES_PER_PASS = 20


@dataclass(frozen=True)
class Trial:
    """A candidate, its sample index and its R-squared on each fold with a non-constant target."""

    draw: int
    learner: BoostedRegressor
    fold_r2: Sequence[float]

    @property
    def mean_r2(self) -> float | None:
        return fmean(self.fold_r2) if self.fold_r2 else None


def sample_hyperparameters(
    base: BoostedRegressor, space: Mapping[str, Sequence], num_trials: int = NUM_TRIALS
) -> list[BoostedRegressor]:
    """Return copies of ``base`` with hyperparameters sampled from ``space`` without replacement."""
    grid = [
        replace(base, **dict(zip(space, values))) for values in product(*space.values())
    ]
    return random.Random(SEED).sample(grid, min(num_trials, len(grid)))


def random_search(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    candidates: Sequence[BoostedRegressor],
) -> list[Trial]:
    """Evaluate each candidate on five expanding-window folds and return the trials, best first.

    Ties keep their sampling order. Each fit holds out the most recent fifth of its training rows
    for early stopping.
    """
    time_index = ChronologicalIndex(rows, candidates[0].order)
    bounds = expanding_bounds(time_index.size)
    masks = time_index.before(
        [*bounds, *(max(int(TRAIN_FRACTION * bound), 1) for bound in bounds)]
    )
    fold_masks = list(pairwise(masks[: len(bounds)]))
    train_masks = masks[len(bounds) :]
    variance_exprs = [
        var_pop(when(~start & end, col(target))) for start, end in fold_masks
    ]
    variances = rows.agg(*variance_exprs).first() if fold_masks else ()
    folds = [fold for fold, variance in enumerate(variances) if variance]

    with ExitStack() as caches:

        def bin_fold(fold: int) -> BinnedDataset:
            start, end = fold_masks[fold]
            role = (
                when(train_masks[fold], GROW).when(start, VALIDATE).when(end, MEASURE)
            )
            num_partitions = candidates[0].partitions or ceil(
                bounds[fold] / MAX_ROWS_PER_TASK
            )
            binning = candidates[0].binning(
                rows.filter(end), inputs, target, num_partitions
            )
            return caches.enter_context(binning([role]))

        with compiled_stages(rows.sparkSession):
            datasets = map_concurrently(rows.sparkSession, bin_fold, folds)
        fits = [
            [Booster(ds, 0, c.growth(), validated=True) for c in candidates]
            for ds in datasets
        ]
        jobs_largest_first = [
            partial(boost, dataset, boosters[offset : offset + CANDIDATES_PER_PASS])
            for dataset, boosters in zip(datasets[::-1], fits[::-1])
            for offset in range(0, len(candidates), CANDIDATES_PER_PASS)
        ]
        cores = rows.sparkSession.sparkContext.defaultParallelism
        run_concurrently(
            rows.sparkSession,
            *jobs_largest_first,
            at_once=max(cores, MAX_CONCURRENT_JOBS)
        )

    def score_folds(i: int) -> list[float]:
        return [
            1 - boosters[i].measured_loss / variances[k]
            for k, boosters in zip(folds, fits)
        ]

    trials = [
        Trial(i, candidate, score_folds(i)) for i, candidate in enumerate(candidates)
    ]
    return sorted(
        trials, key=lambda trial: inf if trial.mean_r2 is None else -trial.mean_r2
    )
