"""Base learners: logistic regression, random forests and gradient-boosted trees."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from math import sqrt
from operator import or_

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from courtline.ml.batches import tree_partitions
from courtline.ml.examples import BinnedDataset, binned_examples
from courtline.ml.growth import (
    MIN_SPLIT_GAIN,
    Booster,
    TreeParams,
    boost,
    train_forests,
)
from courtline.ml.logistic import LogisticProblem, fit_logistics
from courtline.ml.models import TREE_OUTPUT, Model, NoModel, TreeClassifier, TreeModel
from courtline.ml.trees import GROW, VALIDATE, Trees
from courtline.operators.splits import (
    SEED,
    TRAIN_FRACTION,
    ChronologicalIndex,
    uniform_hash,
)
from courtline.runtime.reporting import log
from courtline.runtime.session import compiled_stages
from courtline.stats import PLAYER_DAY_ORDER, PLAYER_GAME_ORDER

LABEL = "outcome"
WEIGHT = "time_decay_weight"
VALIDATION = "validation"
CLASSIFIER_BINS = 32
REGRESSION_BINS = 64
MAX_TREE_DEPTH = 30

# Bins a learner's training data, given one column per subset that assigns each row's role.
Binning = Callable[[Sequence[Column]], AbstractContextManager[BinnedDataset]]


class Classifier(ABC):
    """Base class for learners that estimate the probability that ``outcome`` is 1."""

    @abstractmethod
    def fit_each(
        self, df: DataFrame, inputs: Sequence[str], subsets: Sequence[Column]
    ) -> list[Model]:
        """Fit one model per subset of ``df``, sharing computation across fits where possible."""

    def fit(self, df: DataFrame, inputs: Sequence[str]) -> Model:
        return self.fit_each(df, inputs, [lit(True)])[0]


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    """Logistic regression on unscaled features with an L2 penalty."""

    penalty: float = 1.0

    def fit_each(
        self, df: DataFrame, inputs: Sequence[str], subsets: Sequence[Column]
    ) -> list[Model]:
        problems = [
            LogisticProblem(inputs, when(subset, col(LABEL))) for subset in subsets
        ]
        return [
            solution.model for solution in fit_logistics(df, problems, self.penalty)
        ]


def uniform_hash_of_inputs(inputs: Sequence[str]) -> Column:
    """Hash a row's features to [0, 1), casting to single precision to ignore rounding noise."""
    return uniform_hash([expr(f"float(`{name}`)") for name in inputs])


@dataclass(frozen=True, kw_only=True)
class TreePartitioning:
    """Partitioning settings for a tree learner's training data.

    ``order`` lists the columns that identify a row and sort it chronologically, date first. Rows
    are sampled per partition, so ``partitions`` affects the fitted model; by default it is derived
    from the row count.
    """

    order: Sequence[str] = PLAYER_DAY_ORDER
    partitions: int | None = None


class BoostingParams(ABC):
    """Mixin that trains up to ``trees`` boosted trees, with early stopping on the latest rows."""

    trees: int
    order: Sequence[str]

    @abstractmethod
    def growth(self) -> TreeParams:
        """Return this learner's tree hyperparameters."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the MLlib estimator that fits the same model, apart from random sampling."""

    def validating_estimator(self) -> Estimator:
        """Return the MLlib estimator with early stopping on held-out ``validation`` rows."""
        estimator = self.estimator().setValidationIndicatorCol(VALIDATION)
        return estimator.setParams(validationTol=MIN_SPLIT_GAIN)

    def grow(
        self, df: DataFrame, binning: Binning, subsets: Sequence[Column]
    ) -> list[Trees]:
        """Train one boosted ensemble per subset.

        The tree count is chosen by early stopping on the latest 20% of the subsets' combined rows.
        """
        in_any_subset = reduce(or_, subsets)
        time_index = ChronologicalIndex(df.filter(in_any_subset), self.order)
        roles = [when(subset, GROW) for subset in subsets]
        subset_ids = range(len(subsets))
        if train_count := int(TRAIN_FRACTION * time_index.size):
            (is_train,) = time_index.before([train_count])
            roles.append(when(in_any_subset, when(is_train, GROW).otherwise(VALIDATE)))
        params = self.growth() if train_count else replace(self.growth(), trees=1)
        with binning(roles) as examples:
            trial = (
                Booster(examples, len(subset_ids), params, validated=True)
                if train_count
                else None
            )
            boosters = [
                Booster(examples, subset, params, trial=trial) for subset in subset_ids
            ]
            boost(examples, [*boosters, trial] if trial else boosters)
        num_trees = trial.proven_trees if trial else 1
        log.info(
            "validation keeps %d of at most %d boosted trees", num_trees, self.trees
        )
        return [booster.trees for booster in boosters]


class _TreeLearner(TreePartitioning, Classifier):
    @abstractmethod
    def grow(
        self, df: DataFrame, binning: Binning, subsets: Sequence[Column]
    ) -> list[Trees]:
        """Train one ensemble per subset. Every subset must contain both classes."""

    def fit_each(
        self, df: DataFrame, inputs: Sequence[str], subsets: Sequence[Column]
    ) -> list[Model]:
        subset_flags = {f"_in_{index}": subset for index, subset in enumerate(subsets)}
        flagged_df = df.withColumns(subset_flags)
        row_count, *has_both_classes = flagged_df.selectExpr(
            "count(*)",
            *(
                f"any({flag} AND {LABEL} = 0) AND any({flag} AND {LABEL} = 1)"
                for flag in subset_flags
            ),
        ).first()
        models: dict[str, Model] = dict.fromkeys(subset_flags, NoModel(tuple(inputs)))
        if trainable := [
            flag for flag, has_both in zip(subset_flags, has_both_classes) if has_both
        ]:
            partitions = self.partitions or tree_partitions(row_count)
            label = col(LABEL).cast("byte")
            weight = lit(1).cast("byte")
            options = {
                "bins": CLASSIFIER_BINS,
                "order": self.order,
                "partitions": partitions,
            }
            binning = partial(
                binned_examples, flagged_df, inputs, label, weight, **options
            )
            with compiled_stages(df.sparkSession):
                ensembles = self.grow(flagged_df, binning, [*map(col, trainable)])
            for flag, ensemble in zip(trainable, ensembles):
                models[flag] = TreeClassifier(tuple(inputs), ensemble, partitions)
        return list(models.values())


@dataclass(frozen=True)
class ForestClassifier(_TreeLearner):
    """A random forest. Over/under outcomes are mostly noise, so large leaves limit overfitting."""

    trees: int = 150
    depth: int = 8
    min_leaf_share: float = 0.03

    def grow(
        self, df: DataFrame, binning: Binning, subsets: Sequence[Column]
    ) -> list[Trees]:
        """Train forests with a bootstrap sample per tree and sqrt(n) of n features per split."""
        with binning([when(subset, GROW) for subset in subsets]) as examples:
            sampling = {
                "row_share": None,
                "input_share": 1 / sqrt(len(examples.subsets[0].cuts)),
            }
            params = TreeParams(self.trees, self.depth, self.min_leaf_share, **sampling)
            return train_forests(examples, params)


@dataclass(frozen=True)
class BoostedClassifier(BoostingParams, _TreeLearner):
    """Gradient-boosted trees with log loss."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    min_leaf_share: float = 0.03

    def growth(self) -> TreeParams:
        return TreeParams(
            trees=self.trees,
            depth=self.depth,
            min_leaf_share=self.min_leaf_share,
            learning_rate=self.learning_rate,
            logistic=True,
        )

    def estimator(self) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.min_leaf_share,
            seed=SEED,
        )


@dataclass(frozen=True)
class BoostedRegressor(BoostingParams, TreePartitioning):
    """Gradient-boosted trees with squared error loss, weighted by ``time_decay_weight``.

    A tree has at most ``leaves`` leaves, because each must hold ``1 / leaves`` of the total weight.
    """

    trees: int = 1000
    depth: int = 2
    learning_rate: float = 0.1
    leaves: int = 100
    min_leaf_rows: int = 20
    row_share: float = 1.0
    input_share: float = 1.0
    order: Sequence[str] = field(default=PLAYER_GAME_ORDER, kw_only=True)

    def growth(self) -> TreeParams:
        return TreeParams(
            trees=self.trees,
            depth=self.depth,
            min_leaf_share=1 / self.leaves,
            min_leaf_rows=self.min_leaf_rows,
            row_share=self.row_share,
            input_share=self.input_share,
            learning_rate=self.learning_rate,
        )

    def estimator(self) -> Estimator:
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=1 / self.leaves,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.input_share)),
            maxBins=REGRESSION_BINS,
            weightCol=WEIGHT,
            predictionCol=TREE_OUTPUT,
            seed=SEED,
        )

    def binning(
        self, df: DataFrame, inputs: Sequence[str], target: str, partitions: int
    ) -> Binning:
        label = col(target).cast("double")
        weight = col(WEIGHT).cast("double")
        options = {
            "bins": REGRESSION_BINS,
            "order": self.order,
            "partitions": partitions,
        }
        return partial(binned_examples, df, inputs, label, weight, **options)

    def fit(self, df: DataFrame, inputs: Sequence[str], target: str) -> Model:
        if not (row_count := df.count()):
            return NoModel(tuple(inputs))
        partitions = self.partitions or tree_partitions(row_count)
        binning = self.binning(df, inputs, target, partitions)
        with compiled_stages(df.sparkSession):
            (ensemble,) = self.grow(df, binning, [lit(True)])
        return TreeModel(tuple(inputs), ensemble, partitions)
