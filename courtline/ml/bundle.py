"""The model bundle for scoring a market: regressors, blend, classifier and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from courtline.functions.betting import pick_by_probability
from courtline.ml.models import LinearModel, Model, NoModel
from courtline.ml.search import Trial
from courtline.operators.columns import missing_columns, align_features
from courtline.runtime.reporting import log

REGRESSORS = ("linear", "boosted")
PREDICTIONS = tuple(f"pred_{name}" for name in REGRESSORS)


def score(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Apply a model, treating missing feature columns as 0 and logging a warning about them."""
    missing = missing_columns(df, model.inputs)
    if missing:
        log.warning("%s: absent inputs count as 0: %s", output_col, ", ".join(missing))
    return model.predict(align_features(df, missing), output_col).drop(*missing)


def score_regressors(features_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add ``pred_<name>`` for an upcoming game. A model with missing features predicts null."""
    features_df = features_df.withColumn("days_ago", lit(0))
    for name, model in models.items():
        if missing := missing_columns(features_df, model.inputs):
            log.warning(
                "skipping the %s model, which needs %s", name, ", ".join(missing)
            )
            model = NoModel()
        features_df = model.predict(features_df, f"pred_{name}")
    return features_df


def with_blend(predictions_df: DataFrame, blend: LinearModel) -> DataFrame:
    """Add the ``blend`` of a quote's predictions and its ``edge`` over the line."""
    return blend.predict(predictions_df, "blend").withColumn(
        "edge", expr("blend - line")
    )


@dataclass(frozen=True)
class Strategy:
    """The best-performing classifier and probability thresholds from the backtest."""

    name: str
    classifier: Model
    over_pct: int
    under_pct: int


@dataclass(frozen=True)
class Bundle:
    """The trained models for one market. ``strategy`` is None if no candidate placed enough bets.

    ``tuning`` is the trial that supplied the boosted model's hyperparameters, if they were tuned.
    """

    regressors: Mapping[str, Model]
    blend: LinearModel
    strategy: Strategy | None
    tuning: Trial | None = None

    @property
    def classifier_inputs(self) -> tuple[str, ...]:
        return tuple(self.strategy.classifier.inputs) if self.strategy else ()

    def pick(self, predictions_df: DataFrame) -> DataFrame:
        """Add ``proba`` and ``recommendation`` to quotes. Without a strategy, return no rows."""
        strategy = self.strategy
        if strategy is None:
            log.warning("the bundle has no strategy, so no picks are made")
            predictions_df = predictions_df.limit(0)
            strategy = Strategy("none", NoModel(), 100, 0)
        thresholds = {
            "over_pct": lit(strategy.over_pct),
            "under_pct": lit(strategy.under_pct),
        }
        recommendation = pick_by_probability("proba", *thresholds, inclusive=False)
        return (
            score(with_blend(predictions_df, self.blend), strategy.classifier, "proba")
            .withColumns(thresholds)
            .withColumn("recommendation", recommendation)
        )
