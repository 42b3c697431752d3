"""Fitted models. All of them resolve features by column name and treat null features as 0."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from courtline.functions.numbers import sql_double
from courtline.ml.mllib import Ensemble
from courtline.ml.trees import Trees

FEATURES = "features"
TREE_OUTPUT = "tree_output"
MIN_PROBABILITY = 1e-6


def feature_vector(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an MLlib vector, in the given order."""
    values = ", ".join(f"coalesce(double(`{name}`), 0d)" for name in inputs)
    return array_to_vector(expr(f"array({values})"))


class Model(ABC):
    """A regressor, or a classifier that predicts the probability of outcome 1."""

    inputs: Sequence[str]

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the prediction in ``output_col``."""

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return ``df`` with the classifier's log-odds in ``output_col``."""
        low = sql_double(MIN_PROBABILITY)
        high = sql_double(1 - MIN_PROBABILITY)
        clipped_prob = f"least(greatest({output_col}, {low}), {high})"
        return self.predict(df, output_col).withColumn(
            output_col, expr(f"-ln(1 / {clipped_prob} - 1)")
        )


@dataclass(frozen=True)
class NoModel(Model):
    """Placeholder that predicts null when no model can be fitted, e.g. on single-class data."""

    inputs: Sequence[str] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, expr("double(null)"))

    log_odds = predict


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept plus a weighted sum of the features."""

    inputs: Sequence[str] = ()
    coefficients: Sequence[float] = ()
    intercept: float = 0.0

    @property
    def formula(self) -> str:
        """The linear predictor as a SQL expression."""
        terms = (
            f"{sql_double(weight)} * coalesce(`{name}`, 0)"
            for name, weight in zip(self.inputs, self.coefficients, strict=True)
        )
        return " + ".join([sql_double(self.intercept), *terms])

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, expr(self.formula))

    def weights(self) -> dict[str, float]:
        """Return the coefficient of each feature, in descending order."""
        return dict(
            sorted(zip(self.inputs, self.coefficients), key=lambda pair: -pair[1])
        )


@dataclass(frozen=True)
class LogisticModel(LinearModel):
    """A classifier whose log-odds are linear in the features."""

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, expr(f"1 / (1 + exp(-({self.formula})))"))

    def log_odds(self, df: DataFrame, output_col: str) -> DataFrame:
        return super().predict(df, output_col)


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree ensemble, its inputs in training order, and the partitions it grew on.

    The ensemble is MLlib's in models that were stored in that format.
    """

    inputs: Sequence[str]
    ensemble: Trees | Ensemble
    partitions: int | None = None

    def __post_init__(self):
        if self.ensemble.input_count != len(self.inputs):
            raise ValueError(
                f"the trees were not trained on the inputs {list(self.inputs)}"
            )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        if isinstance(self.ensemble, Trees):
            return self.ensemble.predict(df, self.inputs, output_col)
        return self._predict_by_mllib(df, output_col)

    def _predict_by_mllib(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = self.ensemble.transform(
            df.withColumn(FEATURES, feature_vector(self.inputs))
        )
        return scored_df.drop(FEATURES).withColumnRenamed(TREE_OUTPUT, output_col)


@dataclass(frozen=True)
class TreeClassifier(TreeModel):
    """A tree ensemble that predicts the probability of outcome 1."""

    def _predict_by_mllib(self, df: DataFrame, output_col: str) -> DataFrame:
        scored_df = super()._predict_by_mllib(df, output_col)
        return scored_df.withColumn(output_col, get(vector_to_array(output_col), 1))


def _check_input_order(inputs: Sequence[str], models: Sequence[Model]) -> None:
    for model in models:
        if tuple(model.inputs) != tuple(inputs):
            raise ValueError(
                f"the inputs {inputs} are not in the training order {model.inputs}"
            )


@dataclass(frozen=True)
class StackedModel(Model):
    """A logistic meta-model over the probabilities from a random forest and boosted trees."""

    BASE_CHANCES = ("proba_forest", "proba_boosted")

    inputs: Sequence[str]
    bases: Sequence[Model]
    top: Model

    def __post_init__(self):
        _check_input_order(self.inputs, self.bases)

    def with_base_chances(self, df: DataFrame) -> DataFrame:
        for model, prob_col in zip(self.bases, self.BASE_CHANCES, strict=True):
            df = model.predict(df, prob_col)
        return df

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.top.predict(self.with_base_chances(df), output_col).drop(
            *self.BASE_CHANCES
        )


@dataclass(frozen=True)
class CalibratedModel(Model):
    """Averages several classifiers' probabilities after Platt scaling each one's log-odds."""

    SCORE = "member_log_odds"

    inputs: Sequence[str]
    members: Sequence[Model]
    sigmoids: Sequence[LogisticModel]

    def __post_init__(self):
        _check_input_order(self.inputs, self.members)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        prob_cols = [f"member_chance_{index}" for index in range(len(self.members))]
        for member, sigmoid, prob_col in zip(
            self.members, self.sigmoids, prob_cols, strict=True
        ):
            df = sigmoid.predict(member.log_odds(df, self.SCORE), prob_col).drop(
                self.SCORE
            )
        mean = f"({' + '.join(prob_cols)}) / {len(prob_cols)}"
        return df.withColumn(output_col, expr(mean)).drop(*prob_cols)
