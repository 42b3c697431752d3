"""Document quality scoring using regularised discriminant analysis (Friedman, 1989).

Each class is modelled as a multivariate Gaussian over the ``text_statistics`` features. Fitting
aggregates the moments of all labelled texts in one pass, and scoring is one pass without a shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from courtline.llm.tasks import with_computed_columns
from courtline.llm.text_statistics import STATISTICS, text_statistics

POOLING = 0.5
SHRINKAGE = 0.1
MIN_VARIANCE = 1e-4
MOMENTS_SHAPE = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)


class Gaussian(NamedTuple):
    """A class-conditional Gaussian density. The covariance is factorised once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return (
            np.log(self.inverse_cholesky.diagonal()).sum()
            - (whitened**2).sum(axis=1) / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from ``moments[label]``, the summed outer products of ``(1, *statistics)``.

        Each class covariance is blended with the pooled covariance using weight ``pooling``, or a
        higher weight if the class has few samples, then shrunk towards its own diagonal by
        ``shrinkage``.
        """
        counts = moments[:, 0, 0]
        num_features = moments.shape[1] - 1
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian.of(np.zeros(num_features), np.eye(num_features))
            return cls(standard_normal, standard_normal, prior)
        means = moments[:, 0, 1:] / counts[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        gaussians = []
        for count, mean, scatter in zip(counts, means, scatters):
            weight = max(pooling, num_features / (num_features + count))
            blended_cov = (1 - weight) * scatter / count + weight * pooled_cov
            target = np.diag(shrinkage * blended_cov.diagonal() + MIN_VARIANCE)
            gaussians.append(Gaussian.of(mean, (1 - shrinkage) * blended_cov + target))
        return cls(*gaussians, prior)

    def chance_of_good(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.good.log_density(features)
            - self.poor.log_density(features)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Duplicate labels count once, and null or conflicting labels are ignored. If either class has no
    examples, every score is the smoothed proportion of good documents. Texts are never shuffled.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    features = with_computed_columns(
        docs.select("doc_id", "text"),
        [col("text")],
        lambda texts: [list(text_statistics(texts))],
        "statistics array<double>",
        drop=["text"],
    )
    examples = features.join(valid_labels, "doc_id").select("label", "statistics")
    sums = (
        examples.mapInArrow(_sum_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros(MOMENTS_SHAPE)
    for cell, total in sums.collect():
        moments.flat[cell] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good. Null text scores as empty."""
    return with_computed_columns(
        docs,
        [col("text")],
        lambda texts: [model.chance_of_good(text_statistics(texts))],
        "score double",
    )


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros(MOMENTS_SHAPE)
    for batch in batches:
        features = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        features = np.insert(features, 0, 1, axis=1)
        for label, total in enumerate(moments):
            class_features = features[batch["label"].to_numpy() == label]
            total += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
