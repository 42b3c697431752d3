"""Test that trees trained in shared data passes match MLlib while using fewer Spark jobs."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from courtline.ml.learners import BoostedClassifier, BoostedRegressor, ForestClassifier
from courtline.ml.mllib import Ensemble
from courtline.ml.models import TREE_OUTPUT, TreeClassifier, TreeModel, feature_vector
from courtline.ml.search import random_search
from courtline.ml.store import load_model, save_model
from courtline.runtime.scratch import materialize
from tests.checks import to_sorted_pandas, run_with_job_count

FEATURE_COLUMNS = ["signal", "noise", "steps", "constant"]
ORDER = ["game_date", "n"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    signal, noise, label_noise = rng.normal(size=(3, 900))
    data = {
        "n": np.arange(900),
        "game_date": pd.date_range("2026-01-01", periods=90).repeat(10).date,
        "signal": signal,
        "noise": noise,
        "constant": 1.0,
        "pts": 20 + 5 * signal + np.arange(900) % 4 + label_noise,
        "outcome": (signal + noise + label_noise / 2 > 0).astype(int),
        "time_decay_weight": rng.uniform(0.2, 1, 900),
    }
    df = spark.createDataFrame(pd.DataFrame(data)).coalesce(2)
    return materialize(df.withColumn("steps", expr("nullif(n % 4, 0)")))


def predictions(model, df) -> pd.Series:
    return to_sorted_pandas(model.predict(df, "value"), ["n"]).value


def fit_with_mllib(estimator, df, label_col: str) -> Ensemble:
    train_df = df.withColumns(
        {"features": feature_vector(FEATURE_COLUMNS), "label": df[label_col]}
    )
    return Ensemble(estimator._fit_java(train_df))


def test_boosting_with_shuffled_histograms_matches_mllib(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr("courtline.ml.growth.FEW_SUMS", 0)
    monkeypatch.setattr("courtline.ml.growth.TREES_PER_REFRESH", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    learner = BoostedRegressor(trees=6, order=ORDER, partitions=num_partitions)
    model = learner.fit(rows, FEATURE_COLUMNS, "pts")
    expected = TreeModel(
        FEATURE_COLUMNS, fit_with_mllib(learner.estimator(), rows, "pts")
    )
    save_model(spark, str(tmp_path), expected)
    loaded = load_model(spark, str(tmp_path))
    np.testing.assert_allclose(
        predictions(model, rows), predictions(loaded, rows), rtol=1e-10
    )
    np.testing.assert_allclose(
        model.ensemble.importances(), loaded.ensemble.importances()
    )


def test_boosted_classifier_matches_mllib_on_each_subset(rows):
    learner = BoostedClassifier(trees=3, depth=3, order=ORDER)
    subsets = [expr("n % 3 != 0"), expr("n >= 200")]
    for subset, model in zip(
        subsets, learner.fit_each(rows, FEATURE_COLUMNS, subsets), strict=True
    ):
        estimator = (
            learner.estimator().setProbabilityCol(TREE_OUTPUT).setRawPredictionCol("")
        )
        expected = TreeClassifier(
            FEATURE_COLUMNS, fit_with_mllib(estimator, rows.where(subset), "outcome")
        )
        np.testing.assert_allclose(
            predictions(model, rows), predictions(expected, rows), 1e-10
        )


@pytest.mark.parametrize("learner", [ForestClassifier(4, 3), BoostedClassifier(2, 2)])
def test_more_subsets_do_not_increase_job_count(spark, rows, learner):
    def count_jobs(num_subsets: int) -> int:
        subsets = [expr(f"n % 10 != {fold}") for fold in range(num_subsets)]
        fit_each = replace(learner, order=ORDER).fit_each
        return run_with_job_count(
            spark, lambda: fit_each(rows, FEATURE_COLUMNS, subsets)
        )[1]

    assert count_jobs(8) <= count_jobs(2)


def test_more_candidates_do_not_increase_job_count_or_change_scores(spark, rows):
    base_learner = BoostedRegressor(
        trees=1, depth=1, row_share=0.8, input_share=0.7, order=ORDER
    )
    candidates = [replace(base_learner, leaves=leaves) for leaves in range(5, 11)]
    search = partial(random_search, rows, FEATURE_COLUMNS, "pts")
    (baseline_trial,), baseline_job_count = run_with_job_count(
        spark, lambda: search(candidates[:1])
    )
    trials, job_count = run_with_job_count(spark, lambda: search(candidates))
    assert job_count <= baseline_job_count and baseline_trial in trials
