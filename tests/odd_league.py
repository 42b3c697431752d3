"""A small league dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the intentionally malformed payloads.
"""

import json
from datetime import timedelta

from tests.tables import (
    parse_timestamp,
    bookmaker,
    day,
    make_payload,
    make_pick,
    make_player_game,
    make_quote,
    make_result_set,
    make_schedule_page,
    make_team_game,
)

NAN, INFINITY = float("nan"), float("inf")

# Players 3 and 4 share a name, and player 6's name is empty after normalization.
NAMES = {
    1: "Éloi Marić",
    2: "T.J. Ash III",
    3: "Sam Twin",
    4: "Sam Twin",
    5: "Łuk Roam",
    6: "..",
}
QUOTED_NAMES = {1: "\tELOI MARIC ", 2: "Tee Ash", 3: "sam twin", 5: "ŁUK ROAM", 6: "."}
GAME_DAYS = [
    str(day("2025-09-20") + timedelta(days=2 * number)) for number in range(16)
]
LANDED_DAY, TODAY = "2025-11-01", "2025-11-02"


def _points(player_id: int, number: int) -> int:
    return 4 * player_id + (7 * number + 3 * player_id) % 11


def _player_games() -> list[dict]:
    rows = [
        make_player_game(
            f"00{number:02}",
            player_id,
            game_day,
            _points(player_id, number),
            player=name,
            team="AAA" if player_id <= 3 or (player_id == 5 and number < 9) else "BBB",
        )
        for number, game_day in enumerate(GAME_DAYS)
        for player_id, name in NAMES.items()
    ]
    reloaded_at = parse_timestamp("2025-10-25T09:00")
    return [
        *rows,
        *rows[:7],
        {**rows[12], "pts": 40, "loaded_at": reloaded_at},
        {**rows[43], "mins": "DNP", "loaded_at": reloaded_at},
        {**rows[50], "fg_pct": NAN, "loaded_at": reloaded_at},
        {**rows[58], "plus_minus": INFINITY, "loaded_at": reloaded_at},
        {**rows[60], "game_date": None, "loaded_at": reloaded_at},
        {
            **rows[67],
            "mins": "31.000000:07",
            "game_date": day("2025-10-13"),
            "loaded_at": reloaded_at,
        },
        {**rows[70], "reb": None, "loaded_at": parse_timestamp("2020-01-01T00:00")},
        make_player_game("0099", 1, GAME_DAYS[12], 33, player=NAMES[1]),
        make_player_game("0098", 7, GAME_DAYS[13], 9, player=None),
        make_player_game("0097", 8, GAME_DAYS[13], 9, mins="12:30\n"),
    ]


def _team_games() -> list[dict]:
    rows = [
        make_team_game(
            f"00{number:02}", team_id, team, game_day, 90 + (number * team_id) % 23
        )
        for number, game_day in enumerate(GAME_DAYS)
        for team_id, team in ((10, "AAA"), (20, "BBB"))
        if (number, team) != (10, "BBB")
    ]
    return [
        *rows,
        *rows[:3],
        {
            **rows[16],
            "pts": None,
            "fg_pct": NAN,
            "wl": None,
            "loaded_at": parse_timestamp("2025-10-25T09:00"),
        },
        make_team_game("0013", 5, "CCC", GAME_DAYS[13], 70),
        make_team_game("0014", 9, "AAA", GAME_DAYS[14], 71),
    ]


def _build_prop_quotes() -> list[dict]:
    quotes = [
        make_quote(
            name,
            f"{game_day}T{hour}:00",
            f"{4 * player_id + hour % 3 + 4}{line_suffix}",
            market=market,
        )
        for game_day in [*GAME_DAYS, LANDED_DAY]
        for player_id, name in QUOTED_NAMES.items()
        for hour, line_suffix, market in (
            (15, ".5", "points"),
            (19, "", "points"),
            (16, "", "rebounds"),
        )
    ]
    quote_ts = f"{GAME_DAYS[12]}T20:00"
    return [
        *quotes,
        *quotes[:9],
        make_quote("Eloi Maric", quote_ts, " 7.5 ", over_price="−128.0"),
        make_quote("eloi maric", quote_ts, "8", under_price=" +120 "),
        make_quote(
            "Eloi Maric",
            f"{GAME_DAYS[12]}T21:00",
            "9",
            over_price="EVEN",
            under_price="-0",
        ),
        make_quote(
            "Eloi Maric", f"{GAME_DAYS[12]}T22:00", "12,5", under_price="1234567"
        ),
        make_quote("Eloi Maric", f"{GAME_DAYS[12]}T23:00", "NaN", over_price=None),
        make_quote("Eloi Maric", quote_ts, "2.5", market="steals"),
        make_quote("Eloi Maric", "2025-10-05T02:30", "6"),
        make_quote("Eloi Maric", "2025-11-03T07:30", None),
        make_quote("Eloi Maric", "2025-11-03T07:59", "6"),
        make_quote("No Body", quote_ts, "5"),
        *[make_quote(None, quote_ts, "5")] * 2,
    ]


def _build_pick_log() -> list[dict]:
    picks = [
        make_pick(
            name,
            f"{game_day}T15:00",
            4.0 * player_id + 5,
            ("Over", "Under")[(number + player_id) % 2],
            proba=(0.55, 0.2, 0.8, 0.45, 1.0)[(number + player_id) % 5],
            over_price=(-128, 140, -110)[number % 3],
        )
        for number, game_day in enumerate([*GAME_DAYS, LANDED_DAY, TODAY])
        for player_id, name in QUOTED_NAMES.items()
    ]
    return [
        *picks,
        *picks[:4],
        make_pick(
            "Eloi Maric",
            f"{GAME_DAYS[4]}T18:00",
            9.5,
            "No Bet Recommendation",
            proba=0.99,
        ),
        make_pick(
            "Eloi Maric", f"{GAME_DAYS[5]}T18:00", 9.5, "Over", proba=NAN, over_price=0
        ),
        make_pick("Eloi Maric", f"{GAME_DAYS[6]}T18:00", NAN, "Under"),
        make_pick("Eloi Maric", f"{GAME_DAYS[7]}T18:00", 9.5, None, proba=1.5),
        make_pick("Eloi Maric", f"{GAME_DAYS[8]}T18:00", 1.5, "Over", market="steals"),
        make_pick(
            "Eloi Maric",
            f"{GAME_DAYS[9]}T18:00",
            1.5,
            "Under",
            market="assists",
            proba=None,
        ),
        make_pick("no  body-else iv", f"{TODAY}T18:00", 1.5, "Over"),
    ]


def _build_league_payloads() -> list[dict]:
    team_log = make_result_set(
        "pts GAME_ID Team_Id TEAM_ABBREVIATION GAME_DATE PTS FG3_PCT EFG% TO",
        ["101", "0100", 10, "AAA", LANDED_DAY, 1, 0.5, None, 3],
        [55, "0100", 10, "AAA", LANDED_DAY, 1, 0.5, None, 3],
        [None, "0100", "20", "BBB", LANDED_DAY, 1, "-", 0.1, 3],
        [77, "0002", 10, "AAA", GAME_DAYS[2], 1, 0.5, None, 3],
        [77, "0050", None, "AAA", LANDED_DAY, 1, 0.5, None, 3],
        [77, "0051", 10, "AAA", "2025-02-30", 1, 0.5, None, 3],
        [77, "0052", 10, "AAA", LANDED_DAY],
        7,
    )
    scoreboard = make_result_set(
        "GAME_ID home_team_id VISITOR_TEAM_ID GAME_SEQUENCE",
        ["0100", 10, "20", "first"],
        [None, 10, 20, 2],
        ["0106", 10, 20, 3, "extra"],
    )
    return [
        *[
            make_payload(
                "log", LANDED_DAY, "2025-11-02T05:00", team_log, feed="team_log"
            )
        ]
        * 2,
        make_payload(
            "board", LANDED_DAY, "2025-11-01T12:00", scoreboard, feed="scoreboard"
        ),
        make_payload(
            "board",
            LANDED_DAY,
            "2025-11-01T13:00",
            {"message": "quota"},
            feed="scoreboard",
        ),
        make_payload(
            "quiet",
            TODAY,
            "2025-11-02T12:00",
            make_result_set("GAME_ID"),
            feed="scoreboard",
        ),
        make_payload("other", TODAY, "2025-11-02T12:00", scoreboard, feed="standings"),
        make_payload(
            "bare", TODAY, "2025-11-02T12:00", {"resultSets": []}, feed="team_log"
        ),
    ]


def _build_odds_payloads() -> list[dict]:
    first_bookmaker = bookmaker(
        "zeta",
        ("Under", "Eloi Maric", 9.5, 100),
        ("Over", "Tee Ash", 12, -105),
        ("Over", "Eloi Maric", 9.5, -120),
        ("Over", "Eloi Maric", 9.5, -115),
        ("Over", "Eloi Maric", 10.5, 110),
        ("Yes", "Eloi Maric", 9.5, 300),
        ("Over", None, 9.5, 300),
        ("Under", "Sam Twin", None, 300),
    )
    other_bookmakers = [
        bookmaker(
            "alpha", ("Over", "ÉLOI MARIĆ", 9.5, -115), ("Under", "Eloi Maric", 9.5, 0)
        ),
        bookmaker(None, ("Over", "Eloi Maric", 9.5, 500)),
        bookmaker("beta", ("Over", "Eloi Maric", 9.5, 500), market=None),
    ]
    odds_body = {"bookmakers": [first_bookmaker, *other_bookmakers]}
    times = [
        "2025-11-01T07:00:00Z",
        "2025-11-01T06:59:59Z",
        "2025-11-02T07:00:00Z",
        "soon",
        None,
    ]
    events = [
        {"id": f"e{number}", "commence_time": time} for number, time in enumerate(times)
    ]
    events += [
        {"id": "e0", "commence_time": "2025-11-02T01:00:00Z"},
        {"commence_time": times[0]},
    ]
    return [
        *[make_payload("e0", LANDED_DAY, "2025-11-01T18:00", odds_body, feed="odds")]
        * 2,
        make_payload(
            "e0",
            LANDED_DAY,
            "2025-11-01T17:00",
            {"bookmakers": other_bookmakers[1:]},
            feed="odds",
        ),
        make_payload(
            "e1", LANDED_DAY, "2025-11-01T18:00", {"bookmakers": []}, feed="odds"
        ),
        make_payload("e2", LANDED_DAY, "2025-11-01T18:00", events, feed="odds"),
        make_payload("list", LANDED_DAY, "2025-11-01T12:00", events, feed="events"),
        make_payload(
            "single", LANDED_DAY, "2025-11-01T12:00", events[0], feed="events"
        ),
    ]


def _build_schedule_pages() -> list[dict]:
    current_page = make_schedule_page(
        "AA",
        "2025-11-01T23:00",
        ("Thu, Oct 2", "vs", "BBB"),
        ("Thu, Oct 2", "vs", "vs BBB"),
        ("\n Fri, Oct 3 ", "@", " @ BBB "),
        ("DATE", "", None),
        ("Sat, Nov 1", "vs", "BBB"),
        ("Sun, Nov 2", "@", "CCC"),
        ("Sun, Nov 2", "@", "BBB"),
        ("Mon, Nov 3", "vs", None),
        ("Mon, Feb 30", "vs", "BBB"),
        ("Fri, Jan 2", "vs", "BBB"),
    )
    return [
        current_page,
        current_page,
        {
            **current_page,
            "fetched_at": parse_timestamp("2025-11-02T01:00"),
            "body": current_page["body"][:300],
        },
        make_schedule_page("AAA", "2025-10-01T00:00", ("Wed, Oct 1", "vs", "OLD")),
        make_schedule_page("BBB", "2025-10-01T00:00", ("Sun, Nov 2", "vs", "AA")),
    ]
