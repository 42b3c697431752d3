"""Test that a scan of sorted games matches the window means without wide Window operators."""

from datetime import timedelta

import numpy as np
import pytest

from courtline.operators.form import SEASON, form_before_game_day
from courtline.operators.timeline import Timeline
from courtline.plans.games import with_season
from courtline.plans.league import League
from courtline.plans.training_tables import labelled_table
from courtline.runtime.scratch import create_small_dataframe
from courtline.stats import GAME_ORDER
from tests.checks import assert_same_rows, settings
from tests.tables import day, make_player_game, make_quote, write_input_tables

STATS = ["pts", "mins"]
KEYS, ORDER = ["player_id"], [SEASON, *GAME_ORDER]


@pytest.fixture(scope="module")
def games(spark):
    """Build player histories of 1 to 12 games over two seasons, including same-day games."""
    rng = np.random.default_rng(2)
    start_date = day("2025-09-27")
    records = [
        (
            player_id,
            f"{game:02}",
            start_date + timedelta(int(rng.integers(8))),
            game * 3,
            rng.random(),
        )
        for player_id in range(1, 13)
        for game in range(player_id)
    ]
    schema = "player_id long, game_id string, game_date date, pts long, mins double"
    return with_season(create_small_dataframe(spark, records, schema))


def test_unskewed_keys_use_single_window_without_aggregates(games, capsys):
    form_before_game_day(games, Timeline(KEYS, ORDER), STATS, means_only=True).explain()
    (window,) = (
        line for line in capsys.readouterr().out.splitlines() if "Window [" in line
    )
    assert "row_number()" in window and "sum(" not in window


@pytest.mark.parametrize("batch_rows", [1, 5, 1000])
def test_player_history_can_span_arrow_batches(spark, games, batch_rows):
    window_result = form_before_game_day(
        games, Timeline(KEYS, ORDER, all_hot=True), STATS
    ).toArrow()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_same_rows(
            form_before_game_day(games, Timeline(KEYS, ORDER), STATS), window_result
        )


def test_form_includes_games_without_player_key(spark, tmp_path):
    player_games = [
        make_player_game("01", 1, "2026-01-01", 10),
        make_player_game("02", 1, "2026-01-02", 20, player="..."),
        make_player_game("03", 1, "2026-01-03", 30),
    ]
    quotes = [make_quote("Player 1", "2026-01-03 18:00", "20.5")]
    league = League(
        spark,
        write_input_tables(tmp_path, player_games=player_games, prop_quotes=quotes),
    )
    labelled_df = labelled_table(league, stats=["pts"])
    assert labelled_df.select("prior_game_id", "pts_season").collect() == [("02", 15.0)]
