"""Feature selection based on mutual information with the target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from courtline.ml.learners import LABEL
from courtline.operators.information import (
    mutual_information,
    mutual_information_per_subset,
    rank_features,
)
from courtline.stats import CLASSIFIER_INPUTS, FORM_INPUTS

# Thresholds in nats, for selecting regression features and flagging possible classifier leakage.
MIN_MUTUAL_INFORMATION = 0.10
LEAKAGE_LIMIT = 0.3
CLASSIFIER_INPUT_COUNT = 15


def select_regression_inputs(train_df: DataFrame, target: str) -> list[str]:
    """Return the form features whose mutual information with the target exceeds the threshold."""
    scores = mutual_information(train_df, FORM_INPUTS, target)
    return [name for name, score in scores.items() if score > MIN_MUTUAL_INFORMATION]


def select_classifier_inputs(
    train_df: DataFrame, candidates: Sequence[str] = CLASSIFIER_INPUTS
) -> list[str]:
    """Return the top candidate features by mutual information with the label, best first."""
    return rank_features(mutual_information(train_df, candidates, LABEL))[
        :CLASSIFIER_INPUT_COUNT
    ]


def select_classifier_inputs_per_subset(
    df: DataFrame, subsets: Sequence[Column]
) -> list[list[str]]:
    """Compute ``select_classifier_inputs`` for each row subset, sharing passes over the data."""
    scores = mutual_information_per_subset(df, CLASSIFIER_INPUTS, LABEL, subsets)
    return [
        rank_features(subset_scores)[:CLASSIFIER_INPUT_COUNT]
        for subset_scores in scores
    ]
