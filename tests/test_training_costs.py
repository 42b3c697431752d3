"""Tests that training avoids unnecessary read, planning and scheduling overhead in an untuned session."""

from dataclasses import replace
from threading import Event

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import cbrt, lit, when

from courtline.ml import batches, ensembles, examples
from courtline.ml.ensembles import StackingEnsemble
from courtline.ml.learners import (
    BoostedClassifier,
    BoostedRegressor,
    LogisticClassifier,
)
from courtline.ml.search import random_search
from courtline.ml.trees import GROW
from courtline.operators import information
from courtline.runtime.scratch import materialize
from courtline.runtime.session import METHOD_LIMIT_CONF_KEY, compiled_stages
from courtline.runtime.threads import run_concurrently

FEATURE_COLUMNS = ["a", "b"]
ORDER = ["game_date", "player_key"]
ROWS = 600


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_CONF_KEY)
    return session


@pytest.fixture(scope="module")
def rows(plain):
    a, b, noise = np.random.default_rng(5).normal(size=(3, ROWS))
    data = {
        "player_key": [f"player {n}" for n in range(ROWS)],
        "game_date": pd.date_range("2026-01-01", periods=ROWS // 10).repeat(10).date,
        "a": a,
        "b": b,
        "pts": 20 + 5 * a + noise,
        "outcome": (a + noise > 0).astype(int),
        "time_decay_weight": 1.0,
    }
    return materialize(plain.createDataFrame(pd.DataFrame(data)).repartition(4))


@pytest.fixture
def watch(monkeypatch):
    """Spy on a function, recording the result of ``capture(*args)`` for each call."""

    def install_spy(target, name: str, capture) -> list:
        captured, original = [], getattr(target, name)

        def spy(*args, **kwargs):
            captured.append(capture(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return captured

    return install_spy


@pytest.fixture
def method_limit(plain):
    return lambda *_: plain.conf.get(METHOD_LIMIT_CONF_KEY, None)


def test_materialize_sets_method_limit_during_write_and_restores_conf(
    rows, watch, method_limit
):
    limits = watch(DataFrameWriter, "parquet", method_limit)
    assert materialize(rows).count() == ROWS
    assert (limits, method_limit()) == (["8000"], None)


def test_method_limit_persists_until_outer_context_exits_with_error(
    plain, method_limit
):
    with pytest.raises(KeyError), compiled_stages(plain):
        with compiled_stages(plain):
            pass
        assert method_limit() == "8000"
        raise KeyError
    assert method_limit() is None


def test_compiled_stages_preserves_user_configured_method_limit(spark):
    session = spark.newSession()
    session.conf.set(METHOD_LIMIT_CONF_KEY, 20000)
    with compiled_stages(session):
        assert session.conf.get(METHOD_LIMIT_CONF_KEY) == "20000"
    assert session.conf.get(METHOD_LIMIT_CONF_KEY) == "20000"


def test_binned_blocks_are_cached_deserialized_with_disk_fallback(rows):
    with BoostedRegressor(order=ORDER).binning(rows, FEATURE_COLUMNS, "pts", 2)(
        [lit(GROW)]
    ) as binned:
        storage_level = binned.blocks.getStorageLevel()
    assert storage_level.deserialized and storage_level.useDisk


def test_stacking_computes_fold_hash_once_for_all_subsets(rows, watch, capsys):
    membership_dfs = watch(
        LogisticClassifier,
        "fit_each",
        lambda _, df, features, subsets: df.select(*subsets),
    )
    StackingEnsemble(LogisticClassifier(), LogisticClassifier()).fit(
        rows, FEATURE_COLUMNS
    )
    membership_dfs[0].explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert max(line.count("xxhash64") for line in plan_lines) == 1


def test_role_filters_do_not_recompute_role_expressions(rows, watch, capsys):
    captured_dfs = watch(examples, "_measure_subsets", lambda df, *_: df)
    roles = [when(cbrt("a") > 0, GROW)]
    with BoostedRegressor(order=ORDER).binning(rows, FEATURE_COLUMNS, "pts", 1)(roles):
        captured_dfs[0].where(f"roles[0] = {GROW}").explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert "CBRT" not in next(line for line in plan_lines if "Filter" in line)


def test_small_fold_is_scored_in_single_partition(rows, watch):
    partition_counts = watch(
        ensembles,
        "_gathered",
        lambda fold_dfs, _: [df.rdd.getNumPartitions() for df in fold_dfs],
    )
    StackingEnsemble(LogisticClassifier(), LogisticClassifier()).fit(
        rows.repartition(6), FEATURE_COLUMNS
    )
    assert partition_counts == [[1] * 5]


def test_calibration_caps_partition_count_for_small_input(rows, watch, monkeypatch):
    monkeypatch.setattr(batches, "MIN_ROWS_PER_TASK", 30)
    partition_counts = watch(
        ensembles, "fit_logistics", lambda df, _: df.rdd.getNumPartitions()
    )
    ensembles.fit_calibrated(LogisticClassifier(), rows, FEATURE_COLUMNS, ORDER)
    assert partition_counts == [batches.MAX_SMALL_TREE_TASKS]


def test_random_search_bins_each_fold_with_method_limit_set(rows, watch, method_limit):
    limits = watch(examples, "_blocks", method_limit)
    random_search(
        rows, FEATURE_COLUMNS, "pts", [BoostedRegressor(trees=1, order=ORDER)]
    )
    assert (limits, method_limit()) == (["8000"] * 5, None)


def test_trial_and_final_regressors_share_one_binning_pass(rows, watch):
    subset_weights = watch(
        examples, "_binned", lambda df, subsets: [subset.weight for subset in subsets]
    )
    model = BoostedRegressor(trees=3, order=ORDER, partitions=2).fit(
        rows, FEATURE_COLUMNS, "pts"
    )
    assert (subset_weights, model.ensemble.tree_count) == ([[ROWS, 0.8 * ROWS]], 3)


def test_feature_ranking_runs_with_method_limit_set(rows, watch, method_limit):
    limits = [
        watch(information, name, method_limit) for name in ("_ranges", "_pair_counts")
    ]
    scores = information.mutual_information(rows, FEATURE_COLUMNS, "outcome")
    assert information.rank_features(scores) == ["a", "b"]
    assert limits == [["8000"], ["8000"]]


def test_boosted_classifier_bins_once_with_method_limit_set(rows, watch, method_limit):
    limits = watch(examples, "_binned", method_limit)
    BoostedClassifier(trees=2, depth=2, order=ORDER).fit(rows, FEATURE_COLUMNS)
    assert limits == ["8000"]


def test_method_limit_persists_until_last_concurrent_run_exits(plain, method_limit):
    first_entered = Event()
    second_entered = Event()
    first_exited = Event()

    def run_first() -> None:
        with compiled_stages(plain):
            first_entered.set()
            assert second_entered.wait(30)
        first_exited.set()

    def run_second() -> str:
        assert first_entered.wait(30)
        with compiled_stages(plain):
            second_entered.set()
            assert first_exited.wait(30)
            return method_limit()

    assert run_concurrently(plain, run_first, run_second) == [None, "8000"]
    assert method_limit() is None
