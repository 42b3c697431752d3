"""Least squares and ridge regression, solved in closed form from one pass over the data.

The pass computes the Gram matrix of the columns. The matrix supports any of the columns as the
target, is additive across folds, and gives the minimum-norm solution when features are collinear,
as momentum is with the two means it is derived from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from courtline.ml.batches import sum_over_batches
from courtline.ml.models import LinearModel

RIDGE_PENALTY = 1.0
# Directions with less than this fraction of the largest variance are treated as rounding noise.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Gram matrix of ``[1, *columns]``, with columns shifted by ``origin`` to retain precision."""

    columns: Sequence[str]
    origin: np.ndarray
    products: np.ndarray

    @property
    def count(self) -> int:
        return round(self.products[0, 0])

    def __add__(self, other: Moments) -> Moments:
        return replace(self, products=self.products + other.products)

    def __sub__(self, other: Moments) -> Moments:
        return replace(self, products=self.products - other.products)

    def fit(
        self, inputs: Sequence[str], target: str, penalty: float = RIDGE_PENALTY
    ) -> LinearModel:
        """Minimise the squared errors plus ``penalty`` times the squared coefficients."""
        means, scatter = self._centred([*inputs, target])
        system = scatter[:-1, :-1] + penalty * np.eye(len(inputs))
        weights = (
            np.linalg.pinv(system, COLLINEARITY_TOLERANCE, hermitian=True)
            @ scatter[:-1, -1]
        )
        intercept = float(means[-1] - means[:-1] @ weights)
        return LinearModel(tuple(inputs), tuple(weights.tolist()), intercept)

    def r_squared(self, model: LinearModel, target: str) -> float | None:
        """Return the model's R-squared on these rows, or ``None`` if the target is constant."""
        means, scatter = self._centred([*model.inputs, target])
        if scatter[-1, -1] <= COLLINEARITY_TOLERANCE * self.count:
            return None
        residual_coefs = np.array([*model.coefficients, -1.0])
        bias = residual_coefs @ means + model.intercept
        return float(
            1
            - (residual_coefs @ scatter @ residual_coefs + self.count * bias**2)
            / scatter[-1, -1]
        )

    def _centred(self, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        indices = np.array([self.columns.index(column) for column in columns])
        sums = self.products[0, indices + 1]
        shift = sums / max(self.count, 1)
        scatter = self.products[np.ix_(indices + 1, indices + 1)] - np.outer(
            sums, shift
        )
        return self.origin[indices] + shift, scatter


def compute_subset_moments(
    df: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
) -> list[Moments]:
    """Compute the columns' moments for every subset in one pass, treating nulls as 0."""
    values = [
        expr(f"coalesce(double(`{column}`), 0d) AS `{column}`") for column in columns
    ]
    subset_flags = [
        subset.cast("double").alias(f"_in_{i}") for i, subset in enumerate(subsets)
    ]
    origin = np.array(df.select(*values).first() or [0.0] * len(columns))
    num_cols = len(columns)

    def compute_gram_matrices(batch: np.ndarray) -> np.ndarray:
        design = np.column_stack([np.ones(len(batch)), batch[:, :num_cols] - origin])
        subset_designs = (design[flag == 1] for flag in batch[:, num_cols:].T)
        return np.array([x.T @ x for x in subset_designs])

    shape = (len(subsets), num_cols + 1, num_cols + 1)
    gram_matrices = sum_over_batches(
        df.select(*values, *subset_flags), compute_gram_matrices, shape
    )
    return [Moments(tuple(columns), origin, gram) for gram in gram_matrices]


def measure(df: DataFrame, columns: Sequence[str]) -> Moments:
    return compute_subset_moments(df, columns, [lit(True)])[0]


def fit_linear(df: DataFrame, inputs: Sequence[str], target: str) -> LinearModel:
    """Fit ordinary least squares with an intercept."""
    return fit_ridge(df, inputs, target, penalty=0.0)


def fit_ridge(
    df: DataFrame, inputs: Sequence[str], target: str, penalty: float = RIDGE_PENALTY
) -> LinearModel:
    """Fit ridge regression on unscaled features. The intercept is not penalised."""
    return measure(df, [*inputs, target]).fit(inputs, target, penalty)
