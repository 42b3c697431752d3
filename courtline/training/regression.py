"""Train the regression models for one market and save them to the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from courtline.ml import linear
from courtline.ml.bundle import PREDICTIONS, REGRESSORS
from courtline.ml.models import LinearModel, Model
from courtline.ml.recipe import DEFAULT_TRAINING_CONFIG, TrainingConfig
from courtline.ml.search import Trial, sample_hyperparameters, random_search
from courtline.ml.selection import select_regression_inputs
from courtline.ml.store import has_model, load_model, save_model
from courtline.operators import splits
from courtline.operators.metrics import regression_metrics
from courtline.plans.league import League
from courtline.plans.training_tables import (
    TrainingHistory,
    labelled_table,
    regression_table,
)
from courtline.runtime.reporting import log
from courtline.runtime.scratch import materialize, create_small_dataframe
from courtline.runtime.session import compiled_stages
from courtline.runtime.threads import map_concurrently
from courtline.sources.warehouse import Warehouse
from courtline.stats import BOOSTED_INPUTS, MARKET_STATS, PLAYER_GAME_KEY

TUNING = "tuning"


class HoldoutMetrics(NamedTuple):
    """A regressor's evaluation metrics on held-out data."""

    r2: float | None = None
    mse: float | None = None


def save_models_with_metrics(
    store: Warehouse, entries: Sequence[tuple[str, str, Model, HoldoutMetrics]]
) -> None:
    """Save each ``(market, name, model, metrics)`` entry and upsert it into the metrics table."""
    for market, name, model, metrics in entries:
        log.info("%s model for %s: R2 %s, MSE %s", name, market, *metrics)
        save_model(
            store.spark, store.model_path(market, name), model, **metrics._asdict()
        )
    rows = [(market, name, *metrics) for market, name, _, metrics in entries]
    schema = "market string, model string, r2 double, mse double"
    store.model_metrics.upsert(create_small_dataframe(store.spark, rows, schema))


def blend_terms(blend: LinearModel) -> list[Column]:
    """Return the blend's two weights and its intercept as literal columns."""
    names = [*(f"weight_{name}" for name in REGRESSORS), "intercept"]
    return [
        lit(v).alias(name)
        for name, v in zip(names, [*blend.coefficients, blend.intercept])
    ]


class RegressionExperiment:
    """Builds one market's training data and fits regression models on its training split.

    If ``store`` holds the best trial of a hyperparameter search, the boosted model uses its parameters.
    """

    def __init__(
        self,
        league: League,
        market: str = "points",
        config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
        store: Warehouse | None = None,
    ):
        self.league = league
        self.market = market
        self.recipe = config
        self.target = MARKET_STATS[market]
        self.tuning: Trial | None = None
        if store and has_model(store.spark, store.model_path(market, TUNING)):
            self.tuning = load_model(store.spark, store.model_path(market, TUNING))

    @cached_property
    def table(self) -> DataFrame:
        return regression_table(self.league)

    def labelled_table(self) -> DataFrame:
        """Return the labelled quotes for the same games, used to train the market's classifiers."""
        return labelled_table(self.league, self.market)

    @property
    def train(self) -> DataFrame:
        return splits.train_rows(self.table)

    @property
    def test(self) -> DataFrame:
        return splits.holdout_rows(self.table)

    @cached_property
    def selected_inputs(self) -> list[str]:
        return select_regression_inputs(self.train, self.target)

    def fit(self, model_names: Sequence[str] = REGRESSORS) -> dict[str, Model]:
        """Fit the named models concurrently. Valid names are ``linear``, ``ridge`` and ``boosted``."""
        train_df, target = self.train, self.target
        booster = self.tuning.learner if self.tuning else self.recipe.regressor
        fit_functions = {
            "linear": lambda: linear.fit_linear(train_df, self.selected_inputs, target),
            "ridge": lambda: linear.fit_ridge(train_df, self.selected_inputs, target),
            "boosted": lambda: booster.fit(train_df, BOOSTED_INPUTS, target),
        }
        models = map_concurrently(
            self.league.spark, lambda name: fit_functions[name](), model_names
        )
        return dict(zip(model_names, models))

    def tune(self, store: Warehouse) -> list[Trial]:
        """Run a random search, save the best trial for later fits, and return all trials ranked."""
        candidates = sample_hyperparameters(
            self.recipe.regressor, self.recipe.search_space
        )
        trials = random_search(self.train, BOOSTED_INPUTS, self.target, candidates)
        self.tuning = trials[0]
        log.info(
            "best of %d settings for %s: %s", len(trials), self.market, self.tuning
        )
        save_model(store.spark, store.model_path(self.market, TUNING), self.tuning)
        return trials

    def store(
        self, store: Warehouse, models: Mapping[str, Model]
    ) -> dict[str, HoldoutMetrics]:
        """Evaluate the models on the test set and save them with their metrics."""
        metrics = {
            name: self._quality(model.predict(self.test, "prediction"), "prediction")
            for name, model in models.items()
        }
        save_models_with_metrics(
            store, [(self.market, name, models[name], metrics[name]) for name in models]
        )
        return metrics

    def load(
        self, store: Warehouse, model_names: Sequence[str] = REGRESSORS
    ) -> dict[str, Model]:
        """Load the named models from the warehouse, first fitting and saving any that are missing."""
        spark = store.spark
        paths = {name: store.model_path(self.market, name) for name in model_names}
        if missing := [
            name for name, path in paths.items() if not has_model(spark, path)
        ]:
            self.store(store, self.fit(missing))
        return dict(
            zip(
                paths,
                map_concurrently(spark, partial(load_model, spark), paths.values()),
            )
        )

    def base_predictions(self, base_models: Mapping[str, Model]) -> DataFrame:
        """Score the test set with both base models and flag the rows ``held_out`` from the blend."""
        df = self.test.withColumn("held_out", splits.random_holdout(PLAYER_GAME_KEY))
        for name, column in zip(REGRESSORS, PREDICTIONS):
            df = base_models[name].predict(df, column)
        return df

    def fit_blend(
        self, store: Warehouse, base_models: Mapping[str, Model]
    ) -> tuple[LinearModel, DataFrame]:
        """Fit and save a ridge blend of the base models' predictions on the test set.

        A random 20% of those rows is ``held_out`` for evaluation. Returns the blend and the test
        set with all three predictions.
        """
        df = self.base_predictions(base_models)
        df = materialize(
            df.select(*PLAYER_GAME_KEY, self.target, *PREDICTIONS, "held_out")
        )
        blend = linear.fit_ridge(df.filter("NOT held_out"), PREDICTIONS, self.target)
        blended_df = blend.predict(df, "blend")
        metrics = self._quality(blended_df.filter("held_out"), "blend")
        save_models_with_metrics(store, [(self.market, "blend", blend, metrics)])
        return blend, blended_df

    def _quality(self, scored_df: DataFrame, prediction_column: str) -> HoldoutMetrics:
        with compiled_stages(scored_df.sparkSession):
            metrics = regression_metrics(
                scored_df, prediction_column, self.target
            ).first()
        return HoldoutMetrics(metrics.r2, metrics.mse)


class PointInTimeExperiment(RegressionExperiment):
    """An experiment on the games before a cutoff date, using tables shared across cutoff dates."""

    def __init__(
        self,
        history: TrainingHistory,
        day: date,
        market: str,
        config: TrainingConfig,
        store: Warehouse,
    ):
        super().__init__(history.league(day), market, config, store)
        self._history, self._day = history, day

    @cached_property
    def table(self) -> DataFrame:
        return self._history.regression_table(self._day)

    def labelled_table(self) -> DataFrame:
        return self._history.labelled_table(self._day)
