"""Test computing mutual information for multiple subsets in shared passes."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from courtline.operators.information import (
    mutual_information,
    mutual_information_per_subset,
)
from tests.checks import run_with_job_count


def test_subsets_are_binned_independently_without_extra_spark_jobs(spark):
    df = spark.range(0, 400, 1, 2).selectExpr(
        "id", "id % 2 AS outcome", "if(id < 200, id % 2, 1000) AS x", "7 AS constant"
    )
    feature_cols = ["x", "constant"]
    subset_filters = [expr(f"id < {end}") for end in (200, 400, 0)]
    (first_half_scores, full_scores, empty_scores), batched_job_count = (
        run_with_job_count(
            spark,
            lambda: mutual_information_per_subset(
                df, feature_cols, "outcome", subset_filters
            ),
        )
    )
    baseline_scores, baseline_job_count = run_with_job_count(
        spark, lambda: mutual_information(df, feature_cols, "outcome")
    )
    assert first_half_scores == {"x": pytest.approx(np.log(2)), "constant": 0}
    assert full_scores == baseline_scores == empty_scores == {"x": 0, "constant": 0}
    assert batched_job_count == baseline_job_count
