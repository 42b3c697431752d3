"""Test the generic operators against hand-computed examples and brute-force references."""

import math
import random
from datetime import timedelta
from itertools import accumulate

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql.functions import col

from courtline.operators import columns, form, metrics, scaling, splits
from courtline.operators.information import mutual_information, rank_features
from courtline.operators.joins import asof_join
from courtline.operators.timeline import MAX_ROWS_CONF_KEY, Timeline, running_sums
from courtline.runtime.scratch import create_small_dataframe
from courtline.stats import GAME_ORDER, form_columns
from tests.checks import assert_same_rows, settings, collect_sorted_tuples
from tests.tables import day

few_examples = examples(max_examples=6, deadline=None, derandomize=True, database=None)

PLAYER_TIMELINE = Timeline(["player_id"], GAME_ORDER)
GAMES_SCHEMA = (
    "player_id int, game_id int, game_date date, season_start_year int, pts int"
)
POINTS = [10, 20, 30, 40, 12, 18, 24, 36, 6, 15]
FORM_COLUMNS = form_columns(["pts"])
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def nth_day(number: int):
    return day("2024-09-28") + timedelta(days=number)


def make_player_games(points, player_id=1) -> list[tuple]:
    """Build one game record per day, with the first three in the earlier season."""
    return [
        (player_id, n, nth_day(n), 2023 + (n >= 3), pts) for n, pts in enumerate(points)
    ]


def collect_by_game(df, column) -> list:
    return [value for _, value in collect_sorted_tuples(df, "game_id", column)]


def test_form_features_use_prior_games(spark):
    features_df = form.form_features(
        create_small_dataframe(spark, make_player_games(POINTS), GAMES_SCHEMA),
        PLAYER_TIMELINE,
        ["pts"],
    )
    expected = {
        "pts_three_gm_avg": [0, 0, 0, 20, 30, 82 / 3, 70 / 3, 18, 26, 22],
        "pts_season": [0, 10, 15, 0, 40, 26, 70 / 3, 23.5, 26, 68 / 3],
        "pts_momentum": [0, 0, 0, 0, 10, -4 / 3, 0, 5.5, 0, 2 / 3],
    }
    for column, values in expected.items():
        assert collect_by_game(features_df, column) == pytest.approx(values)


def test_limited_lookback_carries_mean_into_next_season(spark):
    games_df = create_small_dataframe(spark, make_player_games(POINTS), GAMES_SCHEMA)
    means = collect_by_game(
        form.limited_form_features(games_df, PLAYER_TIMELINE, ["pts"], 5), "pts_season"
    )
    assert means == pytest.approx([0, 10, 15, 20, 40, 26, 70 / 3, 23.5, 26, 19.2])


def test_warmup_counts_only_games_matching_filter(spark):
    games_df = create_small_dataframe(spark, make_player_games(POINTS), GAMES_SCHEMA)
    assert collect_by_game(
        form.drop_warmup_games(games_df, PLAYER_TIMELINE), "pts"
    ) == [24, 36, 6, 15]
    assert collect_by_game(
        form.drop_warmup_games(games_df, PLAYER_TIMELINE, among="pts > 12"), "pts"
    ) == [36, 15]


@few_examples
@given(
    strategies.lists(strategies.integers(0, 60), min_size=6, max_size=12),
    strategies.integers(0, 5),
)
def test_form_features_do_not_leak_current_or_future_games(
    spark, points, changed_index
):
    changed_points = [
        pts + 9 * (index == changed_index) for index, pts in enumerate(points)
    ]
    games_df = create_small_dataframe(
        spark,
        make_player_games(points, 1) + make_player_games(changed_points, 2),
        GAMES_SCHEMA,
    )
    features_df = form.form_features(games_df, PLAYER_TIMELINE, ["pts"]).filter(
        col("game_id") <= changed_index
    )
    assert (
        features_df.select("game_id", *FORM_COLUMNS).distinct().count()
        == changed_index + 1
    )


def test_postgame_form_matches_next_pregame_form(spark):
    games_df = create_small_dataframe(spark, make_player_games(POINTS), GAMES_SCHEMA)
    before, after = (
        [
            row[1:]
            for row in collect_sorted_tuples(
                form.form_features(games_df, PLAYER_TIMELINE, ["pts"], include_current),
                "game_id",
                *FORM_COLUMNS,
            )
        ]
        for include_current in (False, True)
    )
    assert after[3:-1] == before[4:]
    assert (
        collect_sorted_tuples(
            form.current_form(games_df, "player_id", ["pts"]), *FORM_COLUMNS
        )
        == after[-1:]
    )


@pytest.mark.parametrize("max_rows", [1, 25])
def test_splitting_hot_keys_preserves_results(spark, max_rows):
    rng = random.Random(1)
    game_counts = {1: 200, 2: 26, 3: 25, 4: 1}
    rows = [
        g
        for p, size in game_counts.items()
        for g in make_player_games(rng.choices(range(50), k=size), p)
    ]
    games_df = create_small_dataframe(spark, rows, GAMES_SCHEMA)

    def compute_features(timeline):
        return form.with_next_game(
            form.form_features(games_df, timeline, ["pts"]), timeline, ["pts"]
        )

    with settings(spark, {MAX_ROWS_CONF_KEY: max_rows, **NO_COALESCE_CONF}):
        skew_aware_timeline = Timeline.measure(
            games_df, PLAYER_TIMELINE.keys, PLAYER_TIMELINE.order
        )
        assert collect_sorted_tuples(skew_aware_timeline.hot_keys) == [
            (p,) for p, size in game_counts.items() if size > max_rows
        ]
        assert_same_rows(
            compute_features(skew_aware_timeline), compute_features(PLAYER_TIMELINE)
        )


@pytest.mark.parametrize("keys", [[], ["side"]])
def test_running_sums_span_range_partitions(spark, keys):
    amounts = random.Random(2).choices(range(-9, 9), k=300)
    rows = [(n % 3 == 0, n, amount) for n, amount in enumerate(amounts)]
    df = create_small_dataframe(spark, rows[::-1], "side boolean, n int, amount int")
    with settings(spark, NO_COALESCE_CONF):
        totals = dict(
            collect_sorted_tuples(
                running_sums(df, keys, ["n"], {"total": "amount"}), "n", "total"
            )
        )
    for side in (True, False):
        group = [row for row in rows if not keys or row[0] == side]
        assert [totals[n] for _, n, _ in group] == list(
            accumulate(a for *_, a in group)
        )


KEY_AND_DAY = strategies.tuples(
    strategies.sampled_from("ab"), strategies.integers(0, 5).map(nth_day)
)


@few_examples
@given(
    strategies.lists(KEY_AND_DAY, min_size=8),
    strategies.lists(KEY_AND_DAY),
    strategies.booleans(),
)
def test_asof_join_matches_brute_force_lookup(spark, probes, games, strict):
    probes = [*probes, (None, nth_day(3))]
    history = [
        (key, game_date, game_id) for game_id, (key, game_date) in enumerate(games)
    ]

    def find_latest_game(key, as_of):
        candidates = [
            (d, -n)
            for k, d, n in history
            if k == key and (d < as_of if strict else d <= as_of)
        ]
        return -max(candidates)[1] if candidates else None

    joined_df = asof_join(
        create_small_dataframe(
            spark,
            [(*p, n) for n, p in enumerate(probes)],
            "key string, day date, n int",
        ),
        create_small_dataframe(spark, history, "key string, day date, game int"),
        *(["key"], "day", ["game"], strict),
    )
    assert collect_sorted_tuples(joined_df, "n", "game") == [
        (n, find_latest_game(*probe)) for n, probe in enumerate(probes)
    ]


def make_rows_and_chronology(spark, num_rows):
    df = create_small_dataframe(
        spark,
        [(nth_day(n // 3), n) for n in reversed(range(num_rows))],
        "day date, n int",
    )
    return df, splits.ChronologicalIndex(df, ["day", "n"])


def collect_row_numbers(df, condition) -> list[int]:
    return [n for (n,) in collect_sorted_tuples(df.filter(condition), "n")]


@pytest.mark.parametrize(("size", "train"), [(0, 0), (1, 0), (11, 8), (15, 12)])
def test_ordered_split_assigns_first_80_percent_to_train(spark, size, train):
    df, chronology = make_rows_and_chronology(spark, size)
    assert collect_row_numbers(df, splits.ordered_split(chronology) == "train") == list(
        range(train)
    )


def test_expanding_window_and_consecutive_fold_boundaries(spark):
    df, chronology = make_rows_and_chronology(spark, 20)
    for start, (train_filter, test_filter) in zip(
        range(5, 20, 3), splits.expanding_windows(chronology), strict=True
    ):
        assert collect_row_numbers(df, train_filter) == list(range(start))
        assert collect_row_numbers(df, test_filter) == [start, start + 1, start + 2]
    df, chronology = make_rows_and_chronology(spark, 7)
    fold_rows = [
        collect_row_numbers(df, fold) for fold in splits.consecutive_folds(chronology)
    ]
    assert fold_rows == [[0, 1], [2, 3], [4], [5], [6]]
    assert splits.expanding_windows(make_rows_and_chronology(spark, 5)[1]) == []


def test_imputation_and_scaling_fit_on_training_rows_only(spark):
    records = [(1, 2, None, 5), (2, 4, None, 5), (3, None, 7, 6), (4, 99, None, None)]
    df = create_small_dataframe(spark, records, "n int, a int, b int, c int")
    train_df = df.filter("n <= 2")
    assert collect_sorted_tuples(scaling.impute_mean(df, ["a", "b", "c"], train_df))[
        2:
    ] == [
        (3, 3, 7, 6, 1),
        (4, 99, None, 5, 1),
    ]
    scaled = collect_sorted_tuples(
        scaling.standardize(df, ["a", "b", "c"], train_df), "n", "a", "b", "c"
    )
    assert scaled == [
        (1, -1, None, 0),
        (2, 1, None, 0),
        (3, None, None, 1),
        (4, 96, None, None),
    ]


def test_mutual_information_of_dependent_independent_and_constant_features(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS y", "id % 2 * 7 AS copy", "id div 2 AS other", "3 AS flat"
    )
    scores = mutual_information(df, ["other", "flat", "copy"], "y")
    assert scores == pytest.approx({"copy": math.log(2), "other": 0, "flat": 0})
    assert rank_features(scores) == ["copy", "flat", "other"]


def test_strategy_requires_25_bets_and_breaks_ties_by_narrower_thresholds(spark):
    picks = [("thin", 0.9, 1, 100, 100)] * 24 + [("thick", 0.6, 1, 100, 100)] * 25
    scored_df = create_small_dataframe(
        spark,
        picks,
        "model string, proba double, outcome int, over_price int, under_price int",
    )
    sweep_df = metrics.sweep_thresholds(scored_df, ["model"])
    assert collect_sorted_tuples(sweep_df, "model", "over_pct", "bets", "roi") == [
        ("thick", 55, 25, 100),
        ("thick", 60, 25, 100),
    ]
    assert collect_sorted_tuples(
        metrics.choose_strategy(sweep_df, ["model"]), "over_pct", "candidates"
    ) == [(55, 2)]


def test_normalizes_selects_and_aligns_columns(spark):
    raw_df = create_small_dataframe(
        spark,
        [("x", 1, 2, 3)],
        "PLAYER_NAME string, FG3M int, `TO` int, PTS_SEASON int",
    )
    df = columns.normalize_columns(raw_df)
    assert df.columns == ["player", "fgthree_m", "turnovers", "pts_season"]
    assert columns.select_feature_columns(df, exclude=["turnovers"]) == [
        "fgthree_m",
        "pts_season",
    ]
    assert columns.select_feature_columns(df, keywords=["season"]) == ["pts_season"]
    assert collect_sorted_tuples(
        columns.align_features(df, ["turnovers", "new"]), "turnovers", "new"
    ) == [(2, 0)]
