"""Test the learners against NumPy references on small synthetic datasets with a known signal."""

import inspect
import logging
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, desc, expr, when

from courtline.catalog import discover_jobs
from courtline.ml import linear
from courtline.ml.bundle import Bundle, Strategy, score, score_regressors
from courtline.ml.ensembles import StackingEnsemble, fit_calibrated
from courtline.ml.learners import (
    BoostedClassifier,
    BoostedRegressor,
    Classifier,
    ForestClassifier,
    LogisticClassifier,
)
from courtline.ml.models import LinearModel, Model, NoModel, TreeModel, feature_vector
from courtline.ml.recipe import DEFAULT_TRAINING_CONFIG
from courtline.ml.search import sample_hyperparameters, random_search
from courtline.ml.store import has_model, load_model_metadata, load_model, save_model
from courtline.runtime.scratch import materialize, create_small_dataframe
from tests import checks

FEATURE_COLUMNS = ["signal", "price", "noise", "difference"]
ORDER = ["game_date", "n"]
SMALL_FOREST = ForestClassifier(trees=5, depth=2, order=ORDER)
SMALL_BOOSTER = BoostedClassifier(trees=2, depth=2, order=ORDER)
REGRESSOR = BoostedRegressor(order=ORDER)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Build features on different scales, one being the rounded difference of two others."""
    rng = np.random.default_rng(5)
    signal, noise, label_noise = rng.normal(size=(3, 600))
    return pd.DataFrame(
        {
            "n": np.arange(600),
            "game_date": pd.date_range("2026-01-01", periods=60).repeat(10).date,
            "signal": signal,
            "price": 1e4 + 300 * rng.normal(size=600),
            "noise": noise,
            "difference": np.round(signal - noise, 9),
            "pts": 20 + 5 * signal + label_noise,
            "outcome": (signal + label_noise > 0).astype(int),
            "time_decay_weight": np.linspace(0.2, 1, 600),
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return materialize(spark.createDataFrame(frame).coalesce(2))


def predictions(model: Model, df) -> pd.Series:
    return checks.to_sorted_pandas(model.predict(df, "value"), ["n"]).value


@pytest.mark.parametrize("penalty", [0.0, 1.0, 50.0])
def test_ridge_returns_minimum_norm_solution_under_collinearity(rows, frame, penalty):
    model = linear.fit_ridge(rows, FEATURE_COLUMNS, "pts", penalty)
    weights, intercept = checks.ridge(frame[FEATURE_COLUMNS], frame.pts, penalty)
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], [*weights, intercept], 1e-6
    )


def test_linear_model_without_features_predicts_mean(rows, frame):
    assert linear.fit_linear(rows, [], "pts") == LinearModel(
        (), (), pytest.approx(frame.pts.mean())
    )


def test_logistic_regression_converges_on_each_subset(rows, frame):
    subsets = ["n < 40", "n >= 40", "(signal > 0) == (outcome == 1)"]
    *models, single_class_model = LogisticClassifier().fit_each(
        rows, FEATURE_COLUMNS, [*map(expr, subsets), expr("outcome = 1")]
    )
    for subset, model in zip(subsets, models):
        subset_pdf = frame.query(subset)
        expected = checks.logistic(
            subset_pdf[FEATURE_COLUMNS], subset_pdf.outcome, 1.0
        )(frame[FEATURE_COLUMNS])
        np.testing.assert_allclose(
            predictions(model, rows), checks.sigmoid(expected), atol=1e-7
        )
    assert predictions(single_class_model, rows).isna().all()


def test_calibration_uses_consecutive_stratified_folds(rows, frame):
    model = fit_calibrated(
        LogisticClassifier(), rows.where("n < 103"), FEATURE_COLUMNS, ORDER
    )
    expected = checks.calibrated_probabilities(frame[:103], frame, FEATURE_COLUMNS)
    np.testing.assert_allclose(predictions(model, rows), expected, atol=1e-7)
    assert isinstance(
        fit_calibrated(
            LogisticClassifier(), rows.where("n < 9"), FEATURE_COLUMNS, ORDER
        ),
        NoModel,
    )


@pytest.mark.parametrize("learner", [SMALL_FOREST, SMALL_BOOSTER])
def test_trees_learn_signal_regardless_of_partitioning_and_float_noise(
    rows, frame, learner
):
    train_df = rows.where("n < 400")
    probabilities = predictions(learner.fit(train_df, FEATURE_COLUMNS), rows)
    assert checks.roc_auc(frame.outcome[400:], probabilities[400:]) > 0.75
    noisy_df = train_df.withColumn("signal", col("signal") * (1 + 1e-15))
    repartitioned_df = noisy_df.repartition(5).sortWithinPartitions(desc("n"))
    np.testing.assert_allclose(
        predictions(learner.fit(repartitioned_df, FEATURE_COLUMNS), rows), probabilities
    )
    assert isinstance(learner.fit(rows.where("outcome = 0"), FEATURE_COLUMNS), NoModel)


@dataclass(frozen=True)
class MemorisingModel(Model):
    """Stub model that predicts the true label for its training rows and 0.5 for all others."""

    seen: tuple[int, ...]
    inputs = FEATURE_COLUMNS

    def predict(self, df, output_col):
        prediction = when(col("n").isin(*self.seen), col("outcome")).otherwise(0.5)
        return df.withColumn(output_col, prediction)


class MemorisingEstimator(Classifier):
    def fit_each(self, df, feature_cols, subsets):
        return [
            MemorisingModel(tuple(row.n for row in df.where(subset).collect()))
            for subset in subsets
        ]


def test_stacking_meta_learner_trains_on_out_of_fold_predictions(rows):
    stack = StackingEnsemble(MemorisingEstimator(), MemorisingEstimator()).fit(
        rows.where("n < 40"), FEATURE_COLUMNS
    )
    assert len(stack.bases[0].seen) == 40
    assert stack.top.coefficients == pytest.approx((0, 0), abs=1e-9)


def test_bundle_save_and_load_preserves_predictions(spark, rows, tmp_path):
    boosted = replace(REGRESSOR, trees=2).fit(rows, FEATURE_COLUMNS, "pts")
    stack = StackingEnsemble(SMALL_FOREST, SMALL_BOOSTER, folds=2).fit(
        rows, FEATURE_COLUMNS
    )
    calibrated = fit_calibrated(LogisticClassifier(), rows, FEATURE_COLUMNS, ORDER)
    bundle = Bundle(
        {"a": boosted, "b": calibrated},
        LinearModel(),
        Strategy("stacked", stack, 60, 40),
    )
    path = str(tmp_path / "bundle")
    assert not has_model(spark, path)
    save_model(spark, path, NoModel())
    save_model(spark, path, bundle, r2=0.5)

    loaded = load_model(spark, path)
    assert load_model_metadata(spark, path) == {"r2": 0.5}
    assert loaded.regressors["b"] == calibrated and loaded.strategy.over_pct == 60
    reordered_df = rows.select(rows.columns[::-1])
    assert predictions(loaded.regressors["a"], reordered_df).equals(
        predictions(boosted, rows)
    )
    assert predictions(loaded.strategy.classifier, reordered_df).equals(
        predictions(stack, rows)
    )
    with pytest.raises(ValueError, match="not trained on"):
        TreeModel(FEATURE_COLUMNS[:2], boosted.ensemble)
    with pytest.raises(ValueError, match="training order"):
        replace(calibrated, inputs=FEATURE_COLUMNS[::-1])


def test_missing_features_log_warnings(spark, caplog):
    model = LinearModel(("a", "b", "c"), (1.0, 10.0, 100.0), 0.5)
    features_df = create_small_dataframe(spark, [(None, 2.0)], "b double, a double")
    with caplog.at_level(logging.WARNING, "courtline"):
        assert checks.collect_sorted_tuples(score(features_df, model, "value")) == [
            (None, 2.0, 2.5)
        ]
        assert (
            score_regressors(features_df, {"linear": model}).first().pred_linear is None
        )
    assert caplog.messages == [
        "value: absent inputs count as 0: c",
        "skipping the linear model, which needs c",
    ]


def test_random_search_trains_and_early_stops_on_rows_before_test_fold(rows):
    search_space = {"trees": [1, 3], "depth": [1, 2], "learning_rate": [0.5]}
    candidates = sample_hyperparameters(REGRESSOR, search_space)
    trials = random_search(rows, FEATURE_COLUMNS, "pts", candidates)
    assert [(t.learner.trees, t.learner.depth) for t in (trials[0], trials[-1])] == [
        (3, 2),
        (1, 1),
    ]
    examples_df = rows.withColumns(
        {
            "features": feature_vector(FEATURE_COLUMNS),
            "label": rows.pts,
            "validation": rows.n >= 240,
        }
    )
    for trial in (trials[0], trials[-1]):
        model = trial.learner.validating_estimator().fit(examples_df.where("n < 300"))
        fold_pdf = (
            model.transform(examples_df.where("n >= 300 AND n < 400"))
            .drop("features")
            .toPandas()
        )
        assert candidates[trial.draw] == trial.learner and len(trial.fold_r2) == 5
        assert trial.fold_r2[2] == pytest.approx(
            checks.r_squared(fold_pdf.pts, fold_pdf.tree_output)
        )


def test_boosting_early_stops_on_latest_rows_then_refits_on_all_rows(rows):
    booster = replace(REGRESSOR, learning_rate=0.5)
    assert 5 < booster.fit(rows, FEATURE_COLUMNS, "pts").ensemble.tree_count < 100
    drifted_df = rows.withColumn("pts", expr("if(n < 480, pts, 20 - 50 * signal)"))
    model = booster.fit(drifted_df, FEATURE_COLUMNS, "pts")
    assert model.ensemble.tree_count == 1
    assert model.predict(rows, "value").corr("value", "signal") < -0.5


def test_seeded_forest_is_deterministic_across_core_counts(rows, monkeypatch):
    monkeypatch.setattr("courtline.ml.batches.MIN_ROWS_PER_TASK", 200)
    probabilities = []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = SMALL_FOREST.fit(rows.repartition(cores), FEATURE_COLUMNS)
        assert model.partitions == 3
        probabilities.append(predictions(model, rows))
    assert probabilities[0].equals(probabilities[1])
    assert (
        replace(SMALL_FOREST, partitions=2).fit(rows, FEATURE_COLUMNS).partitions == 2
    )


def test_jobs_default_to_full_training_config():
    forest, _, boosted, stack = DEFAULT_TRAINING_CONFIG.classifiers.values()
    learners = (
        DEFAULT_TRAINING_CONFIG.regressor,
        forest,
        boosted,
        stack.forest,
        stack.boosted,
    )
    assert [learner.trees for learner in learners] == [1000, 150, 200, 100, 100]
    candidates = sample_hyperparameters(
        DEFAULT_TRAINING_CONFIG.regressor, DEFAULT_TRAINING_CONFIG.search_space
    )
    assert len(set(candidates)) == 80 and {
        candidate.trees for candidate in candidates
    } == {1000}
    job_params = (inspect.signature(job).parameters for job in discover_jobs().values())
    assert all(
        params["recipe"].default is DEFAULT_TRAINING_CONFIG
        for params in job_params
        if "recipe" in params
    )
