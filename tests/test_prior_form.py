"""Test player form before each game day against hand-computed values."""

import pytest

from courtline.operators.form import SEASON, form_before_game_day
from courtline.operators.timeline import MAX_ROWS_CONF_KEY, Timeline
from courtline.plans.games import with_season
from courtline.runtime.scratch import create_small_dataframe
from courtline.stats import GAME_ORDER
from tests.checks import settings
from tests.tables import day

GAMES = [
    (1, "01", day("2025-03-01"), 10),
    (1, "02", day("2025-03-01"), 20),
    (1, "03", day("2025-10-20"), 30),
    (1, "04", day("2025-10-20"), 40),
    (1, "05", day("2025-10-22"), 50),
]


@pytest.mark.parametrize("max_rows", [2, 100])
def test_form_uses_only_earlier_game_days(spark, max_rows):
    schema = "player_id long, game_id string, game_date date, pts long"
    games_df = with_season(create_small_dataframe(spark, GAMES, schema))
    with settings(spark, {MAX_ROWS_CONF_KEY: max_rows}):
        timeline = Timeline.measure(games_df, ["player_id"], [SEASON, *GAME_ORDER])
    form_df = form_before_game_day(games_df, timeline, ["pts"])
    rows = form_df.select(
        "game_id", "prior_game_id", "pts_three_gm_avg", "pts_season"
    ).collect()
    assert sorted(rows) == [
        ("01", None, None, None),
        ("02", None, None, None),
        ("03", "02", 0.0, 15.0),
        ("04", "02", 0.0, 15.0),
        ("05", "04", 30.0, 35.0),
    ]
