"""Test model jobs on a full league: exact fits against NumPy, trees by held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from courtline.catalog import discover_jobs
from courtline.stats import (
    PLAYER_DAY_ORDER,
    PLAYER_GAME_ORDER,
)
from tests import checks
from tests.checks import run_reference_sql_as_pandas

JOBS = discover_jobs()


def parametrize_jobs(*job_names: str):
    """Parametrize a test with each named job's output through the ``result`` fixture."""
    return pytest.mark.parametrize("result", job_names, indirect=True)


@pytest.fixture(scope="module")
def running(spark, twenty_teams, request):
    tests = (t for t in request.session.items if t.module is request.module)
    job_names = dict.fromkeys(
        t.callspec.params["result"] for t in tests if "result" in t.fixturenames
    )
    with checks.started(
        lambda job_name: JOBS[job_name](spark, twenty_teams).toArrow(), job_names
    ) as futures:
        yield futures


@pytest.fixture
def result(running, request) -> pd.DataFrame:
    return running[request.param].result().to_pandas()


@pytest.fixture(scope="module")
def games(twenty_teams) -> tuple[pd.DataFrame, pd.DataFrame, list[str]]:
    """Return the regression table's train split, test split and selected features."""
    table = run_reference_sql_as_pandas(
        "regression_training_table", twenty_teams, PLAYER_GAME_ORDER
    )
    feature_cols = (
        run_reference_sql_as_pandas("mutual_info_points", twenty_teams)
        .query("selected")
        .feature
    )
    return (
        table[table.split == "train"],
        table[table.split == "test"],
        list(feature_cols),
    )


@pytest.fixture(scope="module")
def quotes(twenty_teams) -> tuple[pd.DataFrame, pd.DataFrame, list[str]]:
    """Return the labelled odds table's train split, test split and selected features."""
    table = run_reference_sql_as_pandas(
        "labelled_odds_table", twenty_teams, PLAYER_DAY_ORDER
    )
    feature_cols = (
        run_reference_sql_as_pandas("mutual_info_over_label", twenty_teams)
        .query("selected")
        .feature
    )
    return (
        table[table.split == "train"],
        table[table.split == "test"],
        list(feature_cols),
    )


def align_to_expected(
    expected: pd.DataFrame, result: pd.DataFrame, join_keys
) -> pd.DataFrame:
    assert len(result) == len(expected)
    return expected[list(join_keys)].merge(result, how="left", validate="1:1")


def assert_test_metrics(result: pd.DataFrame) -> None:
    assert_allclose(result.test_mse, np.mean((result.pts - result.prediction) ** 2))
    assert_allclose(result.test_r2, checks.r_squared(result.pts, result.prediction))


def mutual_information(values: pd.Series, labels: pd.Series) -> float:
    bins = np.minimum(9, np.floor(10 * (values - values.min()) / np.ptp(values) + 1e-6))
    joint = pd.crosstab(bins, labels, normalize=True).to_numpy()
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return np.sum(
        joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
    )


@parametrize_jobs("recalibrate_logged_probabilities")
def test_recalibration(result, twenty_teams):
    picks_by_market = run_reference_sql_as_pandas(
        "labelled_probabilities", twenty_teams
    ).groupby("market")
    assert len(result) == picks_by_market.ngroups
    for row in result.itertuples():
        group = picks_by_market.get_group(row.market)
        target = checks.smooth_labels(group.outcome)
        log_odds = checks.logistic(group.proba, target, 0)(group.proba)
        assert (row.picks, row.overs) == (len(group), group.outcome.sum())
        assert_allclose(row.slope * group.proba + row.intercept, log_odds, atol=1e-7)
        assert_allclose(
            row.log_loss, np.mean(np.logaddexp(0, log_odds) - target * log_odds)
        )
