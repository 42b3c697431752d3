"""Test column functions against known results. All player names are fictional."""

import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import lit

from courtline.days import ALL_DAYS, EMPTY_DAY_RANGE, DayRange
from courtline.functions import betting, dates, display, names, numbers
from courtline.runtime.scratch import create_small_dataframe
from tests.tables import parse_timestamp, day


def assert_column_results(spark, schema: str, column, cases: dict) -> None:
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = create_small_dataframe(spark, inputs, schema).select(column).collect()
    assert dict(zip(cases, (result for (result,) in results))) == cases


def test_strip_accents_matches_unicodedata(spark):
    blocks = [
        (0xA0, 0x52F),
        (0x1E00, 0x1FFF),
        (0xAC00, 0xAC40),
        (0xFB00, 0xFB06),
        (0xFF01, 0xFF5E),
    ]
    texts = [
        f"a{chr(code_point)}z"
        for first, last in blocks
        for code_point in range(first, last + 1)
    ]

    def strip_accents_reference(text):
        decomposed = unicodedata.normalize("NFKD", text)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    assert_column_results(
        spark,
        "x string",
        names.strip_accents("x"),
        {text: strip_accents_reference(text) for text in texts},
    )


def test_normalizes_and_formats_names(spark):
    assert_column_results(
        spark,
        "x string",
        names.plain_name("x"),
        {" Éloi J. Marić": " Eloi J Maric", None: None},
    )
    normalize_cases = {
        "\t T.J. Exämple\r\n": "tj example",
        "ŁUKASZ": "łukasz",
        "İﬁ Jr .": "ifi jr ",
    }
    assert_column_results(spark, "x string", names.normalize_name("x"), normalize_cases)
    display_cases = {
        "sam lee-ford iii": "Sam Lee-ford III",
        "ivy\t o'neil iv": "Ivy O'neil IV",
        None: None,
    }
    assert_column_results(spark, "x string", names.display_name("x"), display_cases)


def test_normalizes_headers_to_column_names(spark):
    cases = {
        "FG3_PCT": "fgthree__pct",
        "EFG%": "efg_pct",
        "TO": "turnovers",
        "TOV": "tov",
        None: None,
    }
    assert_column_results(spark, "x string", names.normalize_header("x"), cases)


def test_parses_and_formats_minutes(spark):
    invalid_cases = dict.fromkeys(
        ["", "DNP", "34", "1:2:3", "--:--", " 3:00", "3:00\n", None]
    )
    valid_cases = {"34:30": 34.5, "34.000000:30": 34.5, "0:90": 1.5}
    assert_column_results(
        spark,
        "x string",
        numbers.minutes_to_decimal("x"),
        {**valid_cases, **invalid_cases},
    )
    display_cases = {34.5: "34:30", 12.999: "13:00", 5 + 7 / 60: "5:07", None: None}
    assert_column_results(
        spark, "x double", display.decimal_to_minutes("x"), display_cases
    )


def test_parses_lines_and_american_odds(spark):
    invalid_cases = dict.fromkeys(
        ["", "OFF", "NaN", "12,5", "1e3", "5.", "--5", "\t5", None]
    )
    lines = {"20": 20.0, " 16.5 ": 16.5, "0": 0.0, "-1": None, ".5": None}
    assert_column_results(
        spark, "x string", numbers.parse_line("x"), {**lines, **invalid_cases}
    )
    prices = {"−110": -110, " +120 ": 120, "-110.0": -110, "007": 7, "999999": 999999}
    invalid_prices = dict.fromkeys(["0", "-00.0", "EVEN", "110.5", "1234567"])
    assert_column_results(
        spark,
        "x string",
        numbers.parse_american_odds("x"),
        {**prices, **invalid_prices, **invalid_cases},
    )


def test_non_finite_values_become_null(spark):
    non_finite_cases = dict.fromkeys([float("nan"), float("inf"), float("-inf"), None])
    assert_column_results(
        spark, "x double", numbers.finite_or_null("x"), {-1.5: -1.5, **non_finite_cases}
    )


def test_percentages_round_half_to_even(spark):
    cases = {
        (1, 800): 0.12,
        (3, 800): 0.38,
        (-1, 800): -0.12,
        (201, 20000): 1.0,
        (1, 0): None,
    }
    assert_column_results(
        spark, "a long, b long", numbers.exact_percent("a", "b"), cases
    )


def test_seasons_start_in_october(spark):
    seasons = {
        day("2024-09-30"): "2023-2024",
        day("2024-10-01"): "2024-2025",
        None: None,
    }
    assert_column_results(
        spark, "x date", dates.season_label(dates.season_of("x")), seasons
    )
    assert_column_results(
        spark,
        "x int",
        dates.season_label("x", short=True),
        {1999: "1999-00", 2024: "2024-25"},
    )


def test_parses_schedule_dates(spark):
    cases = {
        ("Tue, Oct 21", 2025): date(2025, 10, 21),
        ("Fri, Jan 2", 2025): date(2026, 1, 2),
        ("Mon, Feb 29", 2023): date(2024, 2, 29),
        ("Mon, Feb 29", 2024): None,
        ("DATE", 2025): None,
        (None, 2025): None,
    }
    assert_column_results(
        spark, "x string, y int", dates.parse_schedule_date("x", "y"), cases
    )


def test_local_day_handles_daylight_saving_time(spark):
    cases = {
        parse_timestamp("2024-01-02T07:30"): day("2024-01-01"),
        parse_timestamp("2024-07-02T07:30"): day("2024-07-02"),
    }
    assert_column_results(
        spark, "x timestamp_ntz", dates.local_day("x", "America/Los_Angeles"), cases
    )
    hour_cases = {
        parse_timestamp("2025-10-05T02:30:15"): parse_timestamp("2025-10-05T02:00")
    }
    assert_column_results(spark, "x timestamp_ntz", dates.hour_start("x"), hour_cases)


def test_day_ranges(spark):
    season = DayRange.season(2024)
    boundary_cases = {
        parse_timestamp("2024-09-30T23:59"): False,
        parse_timestamp("2024-10-01"): True,
        parse_timestamp("2025-09-30T23:59"): True,
    }
    assert_column_results(
        spark,
        "x timestamp_ntz",
        season.covers("x"),
        {**boundary_cases, parse_timestamp("2025-10-01"): False},
    )
    assert DayRange.single(day("2025-09-30")).from_season_start() == season
    assert (
        DayRange.spanning(create_small_dataframe(spark, [], "game_date date"))
        == EMPTY_DAY_RANGE
    )
    assert EMPTY_DAY_RANGE.from_season_start().is_empty and not ALL_DAYS.is_empty


def test_resize_image_url(spark):
    cases = {
        "a.png?w=110&h=80": "a.png?w=350&h=254",
        "a.png?w=96": "a.png?w=96",
        None: "",
    }
    assert_column_results(spark, "x string", display.resize_image_url("x"), cases)


@pytest.mark.parametrize("push", ["Over", "Under"])
def test_push_settles_as_configured_side(spark, push):
    cases = {(20, 21): "Over", (20, 19): "Under", (20, 20): push, (20, None): None}
    assert_column_results(
        spark, "line int, actual int", betting.settle("line", "actual", push), cases
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_probability_thresholds(spark, inclusive):
    boundary_cases = {0.8: "Over", 0.2: "Under"} if inclusive else {}
    cases = {
        **dict.fromkeys([0.8, 0.5, 0.2, None], betting.NO_BET),
        0.81: "Over",
        **boundary_cases,
    }
    side = betting.pick_by_probability("p", lit(80), lit(20), inclusive)
    assert_column_results(spark, "p double", side, cases)


def test_payouts(spark):
    schema = "won boolean, price int"
    bets = [
        (True, -110),
        (False, -110),
        (True, 150),
        (False, 150),
        (True, -128),
        (True, -3200),
    ]
    flat_stake_profits = [9091, -10000, 15000, -10000, 7812, 312]
    assert_column_results(
        spark,
        schema,
        betting.profit_flat_stake("won", "price"),
        dict(zip(bets, flat_stake_profits)),
    )
    assert_column_results(
        spark,
        schema,
        betting.profit_to_win("won", "price"),
        dict(zip(bets, [100, -110, 150, -100])),
    )
    assert_column_results(
        spark, schema, betting.bet_risk("price"), dict(zip(bets, [100, 100, 150, 150]))
    )


def test_strategy_score(spark):
    score = betting.strategy_score("roi", "profit", "bets")
    assert_column_results(
        spark,
        "roi int, profit int, bets int",
        score,
        {(5, 500, 100): pytest.approx(2.596048)},
    )
