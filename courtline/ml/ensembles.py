"""Stacking (Wolpert 1992) and sigmoid calibration (Platt 1999), for any of the classifiers."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, expr, floor, lit, when

from courtline.ml.batches import partition_for_scoring, tree_partitions
from courtline.ml.learners import (
    LABEL,
    BoostedClassifier,
    Classifier,
    ForestClassifier,
    LogisticClassifier,
    uniform_hash_of_inputs,
)
from courtline.ml.logistic import LogisticProblem, fit_logistics
from courtline.ml.models import CalibratedModel, Model, NoModel, StackedModel
from courtline.operators.splits import FOLDS, ChronologicalIndex, block_bounds
from courtline.runtime.scratch import cached
from courtline.runtime.threads import run_concurrently, map_concurrently


@dataclass(frozen=True)
class StackingEnsemble(Classifier):
    """A forest and boosted trees, with a logistic meta-model fit only on out-of-fold probabilities."""

    forest: Classifier = ForestClassifier(trees=100)
    boosted: Classifier = BoostedClassifier(trees=100, learning_rate=0.1)
    folds: int = FOLDS

    def fit_each(
        self, rows: DataFrame, inputs: Sequence[str], subsets: Sequence[Column]
    ) -> list[Model]:
        # Wrap the fold ID in explode so Spark does not inline its hash into every subset filter.
        fold_id = floor(self.folds * uniform_hash_of_inputs(inputs))
        rows = rows.withColumn("_stack_fold", explode(array(fold_id)))
        subset_folds = [
            (index, fold) for index in range(len(subsets)) for fold in range(self.folds)
        ]
        train_filters = [
            subsets[index] & expr(f"_stack_fold != {fold}")
            for index, fold in subset_folds
        ]
        fitted = map_concurrently(
            rows.sparkSession,
            lambda learner: learner.fit_each(rows, inputs, [*subsets, *train_filters]),
            [self.forest, self.boosted],
        )
        base_models = list(zip(*fitted))
        full_models = base_models[: len(subsets)]
        fold_models = dict(zip(subset_folds, base_models[len(subsets) :]))
        row_count = rows.count()

        def predict_out_of_fold(subset_fold: tuple[int, int]) -> DataFrame:
            index, fold = subset_fold
            holdout_df = rows.filter(subsets[index]).filter(f"_stack_fold = {fold}")
            holdout_df = partition_for_scoring(holdout_df, row_count // self.folds)
            scored_df = StackedModel(
                inputs, fold_models[subset_fold], NoModel()
            ).with_base_chances(holdout_df)
            return scored_df.selectExpr(
                f"{index} AS subset", *StackedModel.BASE_CHANCES, LABEL
            )

        out_of_fold_dfs = map_concurrently(
            rows.sparkSession, predict_out_of_fold, subset_folds
        )
        meta_models = LogisticClassifier().fit_each(
            _gathered(out_of_fold_dfs, row_count * len(subsets)),
            StackedModel.BASE_CHANCES,
            [expr(f"subset = {index}") for index in range(len(subsets))],
        )
        return [
            StackedModel(tuple(inputs), base_pair, meta_model)
            for base_pair, meta_model in zip(full_models, meta_models)
        ]


@dataclass(frozen=True)
class _Fold:
    """A stratified fold. ``role`` is true for its held-out rows and false for its training rows."""

    role: Column
    unders: int
    overs: int


def smoothed_outcome(unders: int, overs: int) -> Column:
    """Return Platt's calibration targets: labels smoothed towards 0.5 to keep the fit finite."""
    return expr(f"if({LABEL} = 1, {overs + 1} / {overs + 2}, 1 / {unders + 2})")


def fit_calibrated(
    learner: Classifier, rows: DataFrame, inputs: Sequence[str], order: Sequence[str]
) -> Model:
    """Fit the learner with five-fold cross-validation, calibrating each fit on its held-out fold.

    Folds are contiguous in ``order`` within each class. Returns a ``NoModel`` if either class
    has fewer than five rows.
    """
    return fit_calibrated_prefixes(learner, rows, inputs, order, [lit(True)])[0]


def fit_calibrated_prefixes(
    learner: Classifier,
    rows: DataFrame,
    inputs: Sequence[str],
    order: Sequence[str],
    prefixes: Sequence[Column],
) -> list[Model]:
    """Like ``fit_calibrated``, for several training sets, each a prefix of the rows in ``order``."""
    with calibration(rows, inputs, order, prefixes) as fit:
        return fit(learner)


@contextmanager
def calibration(
    rows: DataFrame,
    inputs: Sequence[str],
    order: Sequence[str],
    prefixes: Sequence[Column],
) -> Iterator[Callable[[Classifier], list[Model]]]:
    """Yield a function that takes a learner and fits one calibrated model per prefix.

    The folds are computed and cached once, then shared by all learners.
    """
    spark = rows.sparkSession
    count_exprs = (
        array(*(count_if(prefix & (col(LABEL) == label)) for label in (0, 1)))
        for prefix in prefixes
    )
    class_counts, *outcomes = run_concurrently(
        spark,
        rows.select(*count_exprs).first if prefixes else list,
        *(
            partial(ChronologicalIndex, rows.filter(f"{LABEL} = {label}"), order)
            for label in (0, 1)
        ),
    )
    eligible_indices = [
        index for index, counts in enumerate(class_counts) if min(counts) >= FOLDS
    ]
    null_models: list[Model] = [NoModel(tuple(inputs))] * len(prefixes)
    if not eligible_indices:
        yield lambda learner: list(null_models)
        return

    folds = _stratified_folds(
        spark, outcomes, [(prefixes[i], class_counts[i]) for i in eligible_indices]
    )
    roles = {f"_role_{index}": fold.role for index, fold in enumerate(folds)}
    num_partitions = tree_partitions(sum(outcome.size for outcome in outcomes))
    folds_df = (
        rows.withColumns(roles)
        .select(*order, *inputs, LABEL, *roles)
        .repartition(num_partitions)
    )
    folds = [replace(fold, role=col(name)) for fold, name in zip(folds, roles)]

    def fit(learner: Classifier) -> list[Model]:
        models = list(null_models)
        fitted = iter(_fit_and_calibrate(learner, folds_df, inputs, folds))
        for index in eligible_indices:
            models[index] = CalibratedModel(tuple(inputs), *zip(*islice(fitted, FOLDS)))
        return models

    with cached(folds_df):
        # Populate the cache eagerly so that concurrent learners do not each recompute the rows.
        folds_df.count()
        yield fit


def _stratified_folds(
    spark: SparkSession,
    outcomes: Sequence[ChronologicalIndex],
    sets: Sequence[tuple[Column, list[int]]],
) -> list[_Fold]:
    """Build stratified folds for each training set, given as a filter and its Under/Over counts.

    Folds are range filters on a few boundary rows, which avoids a global sort or row numbering.
    """

    def split_class(label: int) -> list[tuple[Column, int]]:
        spans = [
            span
            for _, class_counts in sets
            for span in pairwise(block_bounds(class_counts[label]))
        ]
        bounds = sorted({bound for span in spans for bound in span})
        is_before = dict(zip(bounds, outcomes[label].before(bounds)))
        return [
            (~is_before[start] & is_before[end], end - start) for start, end in spans
        ]

    set_filters = (set_filter for set_filter, _ in sets for _ in range(FOLDS))
    class_splits = map_concurrently(spark, split_class, (0, 1))
    return [
        _Fold(
            when(
                set_filter, when(col(LABEL) == 0, under_filter).otherwise(over_filter)
            ),
            unders,
            overs,
        )
        for set_filter, (under_filter, unders), (over_filter, overs) in zip(
            set_filters, *class_splits
        )
    ]


def _fit_and_calibrate(
    learner: Classifier, rows: DataFrame, inputs: Sequence[str], folds: Sequence[_Fold]
) -> list[tuple[Model, Model]]:
    models = learner.fit_each(rows, inputs, [~fold.role for fold in folds])
    score_col = CalibratedModel.SCORE
    holdout_dfs = [
        model.log_odds(
            partition_for_scoring(rows.filter(fold.role), fold.unders + fold.overs),
            score_col,
        ).select(
            expr(f"{index} AS fold"),
            score_col,
            smoothed_outcome(fold.unders, fold.overs).alias("target"),
        )
        for index, (model, fold) in enumerate(zip(models, folds))
    ]
    problems = [
        LogisticProblem([score_col], expr(f"if(fold = {index}, target, null)"))
        for index in range(len(folds))
    ]
    row_count = sum(fold.unders + fold.overs for fold in folds)
    calibrators = fit_logistics(
        _gathered(holdout_dfs, row_count), problems, penalty=0.0
    )
    return [(model, calibrator.model) for model, calibrator in zip(models, calibrators)]


def _gathered(parts: Sequence[DataFrame], row_count: int) -> DataFrame:
    union_df = reduce(DataFrame.unionByName, parts)
    return union_df.repartition(tree_partitions(row_count))
