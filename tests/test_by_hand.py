"""Test reports against hand-computed results.

This verifies the tie-breaking and push rules independently of the reference SQL.
"""

from math import log, sqrt

import pytest
from pytest import approx

from courtline.jobs import backtests, dashboard, datasets, players, quality, quotes
from tests.checks import collect_sorted_tuples
from tests.tables import (
    parse_timestamp,
    day,
    make_payload,
    make_pick,
    make_player_game,
    make_quote,
    make_result_set,
    make_schedule_page,
    make_team_game,
    write_input_tables,
)

D1, D2, D3, D4, D5, D6 = (f"2026-01-0{n}" for n in range(1, 7))
NO_BET = "No Bet Recommendation"
RELOADED = {"loaded_at": parse_timestamp("2026-02-01")}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_input_tables(tmp_path, **tables))


def make_player_games(*points: int, player_id: int = 1) -> list[dict]:
    return [
        make_player_game(f"0{n}", player_id, f"2026-01-0{n}", p)
        for n, p in enumerate(points, 1)
    ]


BET_TABLES = {
    "player_games": [
        make_player_game("01", player_id, D1, 20) for player_id in (1, 2, 3, 4)
    ],
    "pick_log": [
        # A push settles as Over. The later no-bet doesn't cancel it but has the highest probability.
        make_pick("Player 1", f"{D1}T10:00", 20.0, "Over", over_price=-128),
        make_pick("Player 1", f"{D1}T11:00", 20.0, NO_BET, over_price=200, proba=0.9),
        # Timestamp and probability tie, so the name that sorts last is the latest: a losing Under.
        make_pick("Player 2", f"{D1}T10:00", 19.5, "Over"),
        make_pick("player 2", f"{D1}T10:00", 19.5, "Under", under_price=-140),
        make_pick("Player 3", f"{D1}T10:00", 20.5, "Under", proba=None),
        make_pick("Player 4", f"{D1}T10:00", 10.5, "Over", over_price=0),
    ],
}


def test_best_strategy_settles_push_as_under_and_prefers_narrower_thresholds(run):
    games = [make_player_game("01", n, D1, 20) for n in range(30)]
    winning_picks = [
        make_pick(f"Player {n}", f"{D1}T10:00", 20.0, None, proba=0.35)
        for n in range(25)
    ]
    losing_picks = [
        make_pick(f"Player {n}", f"{D1}T10:00", 20.0, None, proba=0.55)
        for n in range(25, 30)
    ]
    result_df = run(
        backtests.best_strategy,
        player_games=games,
        pick_log=winning_picks + losing_picks,
    )
    expected_score = approx(15 + 1.875 + 0.4 * log(26))
    assert collect_sorted_tuples(result_df) == [
        ("points", 60, 40, 25, 25, 1.0, 375_000, 150.0, expected_score, 3)
    ]


def test_baseline_regression_metrics(run):
    prop_quotes = [
        make_quote("Player 1", f"{D4}T10:00", "1"),
        make_quote("Player 1", f"{D4}T11:00", "10"),
    ]
    games = make_player_games(3, 6, 9, 12, 6)
    result_df = run(
        backtests.baseline_regression_metrics,
        player_games=games,
        prop_quotes=prop_quotes,
    )
    assert collect_sorted_tuples(
        result_df.filter("market = 'points'"), "predictor", "games", "mse", "r2"
    ) == [
        ("line", 1, 4.0, None),
        ("season", 2, (36 + 2.25) / 2, -1.125),
        ("three_gm_avg", 2, (36 + 9) / 2, -1.5),
    ]


def test_probability_reliability(run):
    cases = [(D1, 20.0, 1.0), (D2, 19.5, 0.9), (D3, 25.5, 0.1), (D4, 9.5, 1.5)]
    picks = [
        make_pick("Player 1", f"{game_day}T10:00", line, None, proba=p)
        for game_day, line, p in cases
    ]
    result_df = run(
        backtests.probability_reliability,
        player_games=make_player_games(*[20] * 4),
        pick_log=picks,
    )
    assert collect_sorted_tuples(result_df.drop("market")) == [
        approx((1, 1, 0.1, 0.0, 0.01)),
        approx((9, 2, 0.95, 0.5, 0.505)),
    ]


def test_recent_form_applies_date_and_name_corrections(run):
    games = make_player_games(1, 2, 3, 4, 5, 6)
    games += [games[4] | {"game_date": day("2025-03-01")} | RELOADED]
    games += [games[3] | {"player": "Somebody Else"} | RELOADED]
    team_games = [
        make_team_game(f"0{n}", 10, "AAA", f"2026-01-0{n}", 99) for n in (1, 3, 4, 5, 6)
    ]
    picks = [make_pick("Player 1", f"{D5}T10:00", 9.5, "Over")]
    result_df = run(
        dashboard.recent_form, player_games=games, team_games=team_games, pick_log=picks
    )
    assert collect_sorted_tuples(
        result_df, "game_rank", "game_date", "mins", "team_name"
    ) == [
        (1, day(D3), "13:03", "The AAA"),
        (2, day(D1), "11:01", "The AAA"),
    ]


def test_result_set_headers(run):
    body = make_result_set("FG3_PCT TO", [0.5, None], [None, None], ["ragged"])
    first_payload = make_payload("a", D1, D1, body, feed="team_log")
    payloads = [
        first_payload,
        first_payload,
        make_payload("a", D2, D2, make_result_set("to"), feed="team_log"),
    ]
    assert collect_sorted_tuples(
        run(quality.result_set_headers, league_payloads=payloads)
    ) == [
        (
            "team_log",
            0,
            "fgthree__pct",
            1,
            2,
            1,
            parse_timestamp(D1),
            parse_timestamp(D1),
        ),
        ("team_log", 0, "turnovers", 2, 2, 2, parse_timestamp(D1), parse_timestamp(D2)),
    ]


def test_box_score_reconciliation(run):
    totals = {"01": 15, "02": 11, "03": None, "05": 7}
    team_games = [
        make_team_game(game_id, 10, "AAA", D1, 0, pts=pts)
        for game_id, pts in totals.items()
    ]
    games = make_player_games(10, 10, 10, 10) + make_player_games(5, player_id=2)
    result_df = run(
        quality.box_score_reconciliation, player_games=games, team_games=team_games
    )
    assert collect_sorted_tuples(result_df.drop("team")) == [
        ("01", 2, 15, 15, "ok"),
        ("02", 1, 10, 11, "mismatch"),
        ("03", 1, 10, None, "no_total"),
        ("04", 1, 10, None, "no_team_row"),
        ("05", 0, None, 7, "no_players"),
    ]


def test_schedule_coverage(run):
    dates = ["Thu, Jan 1", "Fri, Jan 2", "Sat, Jan 3", "Sun, Jan 4", "Sun, Mar 1"]
    team_log = make_result_set(
        "GAME_ID TEAM_ID TEAM_ABBREVIATION GAME_DATE", ["02", 10, "AAA", D2]
    )
    result_df = run(
        quality.schedule_coverage,
        schedule_pages=[
            make_schedule_page(
                "AAA", D6, *((date_text, "vs", "BBB") for date_text in dates)
            )
        ],
        team_games=[make_team_game("01", 10, "AAA", D1, 90)],
        league_payloads=[make_payload("a", D2, D3, team_log, feed="team_log")],
    )
    assert collect_sorted_tuples(result_df) == [("AAA", 2025, 4, 1, 1, 2, day(D3))]


def test_closing_quotes_local_day(run):
    prop_quotes = [
        make_quote("A B", f"{D1}T20:00", "9"),
        make_quote("A B", f"{D2}T07:59", "11"),
        *[make_quote("a b", f"{D2}T07:59", "10", over_price="EVEN")] * 2,
        make_quote("A B", f"{D2}T08:00", "12"),
        make_quote("A B", f"{D2}T09:00", "OFF"),
    ]
    result_df = run(quotes.closing_quotes_local_day, prop_quotes=prop_quotes)
    assert collect_sorted_tuples(
        result_df, "local_day", "line", "over_price", "quotes"
    ) == [
        (day(D1), 10.0, 0, 3),
        (day(D2), 12.0, -110, 1),
    ]


NAME_MATCHING_TABLES = {
    "name_aliases": [
        {"alias_name": "ace", "kind": "player", "canonical_name": "player 1"}
    ],
    "player_games": [
        *make_player_games(1, 2, 3, 4, 5, 6),
        make_player_game("01", 2, D1, 0, mins="DNP"),
    ],
    "prop_quotes": [
        *[make_quote(" Á.C.E.", f"{D1}T10:00", "OFF", market="assists")] * 2,
        make_quote("Player 1", f"{D1}T11:00", "9"),
        make_quote("Player 1", "2025-09-30T11:00", "9"),
        make_quote("Player 2", f"{D2}T11:00", "9"),
        make_quote("PLAYER 2", f"{D3}T11:00", "9"),
        make_quote("..", f"{D1}T11:00", "9"),
    ],
}


def test_quoted_players(run):
    assert collect_sorted_tuples(
        run(quotes.quoted_players, **NAME_MATCHING_TABLES)
    ) == [
        (day("2025-09-30"), "player 1", "points", 1),
        (day(D1), "player 1", "assists,points", 2),
        (day(D2), "player 2", "points", 1),
        (day(D3), "player 2", "points", 1),
    ]


def test_quoted_players_last_games(run):
    rows = collect_sorted_tuples(
        run(players.quoted_players_last_games, **NAME_MATCHING_TABLES),
        "player_id",
        "game_rank",
        "pts",
    )
    assert rows == [(1, 1, 6), (1, 2, 5), (1, 3, 4), (1, 4, 3), (1, 5, 2)]


def test_unmatched_quoted_players(run):
    assert collect_sorted_tuples(
        run(players.unmatched_quoted_players, **NAME_MATCHING_TABLES)
    ) == [
        (2024, "player 1", 1, day("2025-09-30"), day("2025-09-30"), "Player 1"),
        (2025, "player 2", 2, day(D2), day(D3), "PLAYER 2"),
    ]


def test_player_name_directory(run):
    assert collect_sorted_tuples(
        run(players.player_name_directory, **NAME_MATCHING_TABLES)
    ) == [
        (" Á.C.E.", " ACE", "player 1", True, "Player 1", 1),
        ("..", "", None, False, None, 1),
        ("PLAYER 2", "PLAYER 2", "player 2", False, "Player 2", 1),
        ("Player 1", "Player 1", "player 1", False, "Player 1", 2),
        ("Player 2", "Player 2", "player 2", False, "Player 2", 2),
    ]


def test_chronological_split(run):
    result_df = run(
        datasets.chronological_split,
        player_games=make_player_games(1, 1, player_id=2) + make_player_games(1, 1),
    )
    assert collect_sorted_tuples(
        result_df, "position", "game_id", "player_id", "split", "day_split"
    ) == [
        (1, "01", 1, "train", "train"),
        (2, "01", 2, "train", "train"),
        (3, "02", 1, "train", "test"),
        (4, "02", 2, "test", "test"),
    ]


def test_impute_stat_means_fits_on_training_rows_only(run):
    games = [
        game | {"pts": pts}
        for game, pts in zip(make_player_games(*[0] * 6), [2, None, 4, 9, 100, None])
    ]
    imputed_df = run(datasets.impute_stat_means, player_games=games).filter(
        "imputed > 0"
    )
    assert collect_sorted_tuples(imputed_df, "game_id", "split", "pts") == [
        ("02", "train", 5.0),
        ("06", "test", 5.0),
    ]


def test_standardize_features_fits_on_training_rows_only(run):
    daily_lines = zip([D2, D3, D4, D5, D6], ["1", "3", "5", "7", "14"])
    prop_quotes = [
        make_quote("Player 1", f"{game_day}T10:00", line)
        for game_day, line in daily_lines
    ]
    result_df = run(
        datasets.standardize_features,
        player_games=make_player_games(*[9] * 6),
        prop_quotes=prop_quotes,
    )
    assert collect_sorted_tuples(result_df, "line", "over_price") == [
        approx((deviation / sqrt(5), 0.0)) for deviation in (-3, -1, 1, 3, 10)
    ]
