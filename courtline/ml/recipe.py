"""Training configuration: the learners to fit and the booster's hyperparameter search space."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from courtline.ml.ensembles import StackingEnsemble
from courtline.ml.learners import (
    MAX_TREE_DEPTH,
    BoostedClassifier,
    BoostedRegressor,
    Classifier,
    ForestClassifier,
    LogisticClassifier,
)


@dataclass(frozen=True)
class TrainingConfig:
    """The boosted regressor, the classifiers in order of preference, and the search space."""

    regressor: BoostedRegressor
    classifiers: Mapping[str, Classifier]
    search_space: Mapping[str, Sequence]


DEFAULT_TRAINING_CONFIG = TrainingConfig(
    regressor=BoostedRegressor(),
    classifiers={
        "forest": ForestClassifier(),
        "logistic": LogisticClassifier(),
        "boosted": BoostedClassifier(),
        "stacked": StackingEnsemble(),
    },
    search_space={
        "learning_rate": (0.005, 0.01, 0.05),
        "depth": (10, 15, 20, MAX_TREE_DEPTH),
        "leaves": (31, 50, 75, 100, 150),
        "min_leaf_rows": (10, 20, 30, 50),
        "row_share": (0.7, 0.8, 0.9, 1.0),
        "input_share": (0.7, 0.8, 0.9, 1.0),
    },
)
