"""Logistic regression by Newton's method, with many models sharing each pass over the data.

Calibration and walk-forward testing need dozens of small logistic fits on overlapping rows, some
against fractional targets. One pass computes the gradient and Hessian of every fit, and they
converge in about five passes regardless of feature scaling.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from courtline.ml.batches import sum_over_batches
from courtline.ml.models import LogisticModel, Model, NoModel
from courtline.runtime.reporting import log
from courtline.runtime.scratch import cached

MAX_PASSES = 1000
# A fit has converged once a step's predicted loss reduction per row is below this value.
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticProblem:
    """Feature columns and a target in [0, 1]. Rows with a null target are excluded from the fit."""

    inputs: Sequence[str]
    target: Column


@dataclass(frozen=True)
class LogisticSolution:
    """A fitted model and its mean loss; ``NoModel`` if the targets are all 0 or all 1."""

    model: Model
    mean_loss: float | None


def fit_logistics(
    df: DataFrame, problems: Sequence[LogisticProblem], penalty: float
) -> list[LogisticSolution]:
    """Minimise each summed log loss plus ``penalty / 2`` times the squared coefficients."""
    if not problems:
        return []
    inputs = list(
        dict.fromkeys(name for problem in problems for name in problem.inputs)
    )
    solvers = [
        _SolverState(
            problem.inputs,
            [*map(inputs.index, problem.inputs), len(inputs) + i],
            penalty,
        )
        for i, problem in enumerate(problems)
    ]
    columns = [
        *(expr(f"coalesce(double(`{name}`), 0d) AS `{name}`") for name in inputs),
        *(
            p.target.cast("double").alias(f"_target_{i}")
            for i, p in enumerate(problems)
        ),
    ]
    with cached(df.select(*columns)) as train_df:
        while active := [solver for solver in solvers if solver.solution is None]:
            for solver, sums in zip(active, _evaluate_objectives(train_df, active)):
                solver.advance(sums)
    return [solver.solution for solver in solvers]


class _SolverState:
    """Newton solver state for one problem. The first weight is the intercept."""

    def __init__(self, inputs: Sequence[str], col_indices: list[int], penalty: float):
        self.inputs = tuple(inputs)
        self.places = col_indices
        self.weights = np.zeros(len(inputs) + 1)
        self.solution: LogisticSolution | None = None
        self._penalties = np.array([0.0] + [penalty] * len(inputs))
        self._step = np.zeros_like(self.weights)
        self._best_loss = np.inf
        self._passes = 0

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, given the output of ``_evaluate_objectives`` at ``weights``."""
        size = len(self.weights)
        totals, gradient, hessian, _ = np.split(sums, np.cumsum([3, size, size**2]))
        count, positives, loss = totals
        if not 0 < positives < count:
            self.solution = LogisticSolution(NoModel(self.inputs), None)
            return
        self._passes += 1
        max_passes_reached = self._passes >= MAX_PASSES
        loss += self._penalties @ self.weights**2 / 2
        overshot = loss > self._best_loss + TOLERANCE * count
        if overshot and not max_passes_reached:
            self._step /= 2
            self.weights = self.weights - self._step
            return
        gradient = gradient + self._penalties * self.weights
        self._step = -_solve_newton_step(
            hessian.reshape(size, size) + np.diag(self._penalties), gradient
        )
        self._best_loss = loss
        self.weights = self.weights + self._step
        predicted_reduction = -gradient @ self._step / 2
        if max_passes_reached:
            log.warning(
                "a logistic fit on %s stopped short of its minimum", self.inputs
            )
        if max_passes_reached or predicted_reduction < TOLERANCE * count:
            intercept, *coefficients = self.weights.tolist()
            model = LogisticModel(self.inputs, tuple(coefficients), intercept)
            self.solution = LogisticSolution(
                model, float((loss - predicted_reduction) / count)
            )


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).eps))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, 1e-13)[0]
        / scale
    )


def _evaluate_objectives(df: DataFrame, solvers: Sequence[_SolverState]) -> np.ndarray:
    """Return each solver's row count, target sum, loss, gradient and Hessian, flattened in order."""
    points = [(solver.places, solver.weights) for solver in solvers]
    size = max(len(weights) for _, weights in points)
    shape = (len(points), 3 + size + size**2)

    def evaluate_batch(batch: np.ndarray) -> np.ndarray:
        sums = np.zeros(shape)
        for solver_sums, (col_indices, weights) in zip(sums, points):
            labelled = batch[:, col_indices][~np.isnan(batch[:, col_indices[-1]])]
            design = np.column_stack([np.ones(len(labelled)), labelled[:, :-1]])
            target = labelled[:, -1]
            logits = design @ weights
            softplus = np.logaddexp(0, logits)
            probs = np.exp(logits - softplus)
            totals = [len(target), target.sum(), (softplus - target * logits).sum()]
            hessian = (design.T * (probs * (1 - probs))) @ design
            values = np.concatenate(
                [totals, design.T @ (probs - target), hessian.ravel()]
            )
            solver_sums[: len(values)] = values
        return sums

    return sum_over_batches(df, evaluate_batch, shape)
