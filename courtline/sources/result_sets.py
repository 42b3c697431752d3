"""Parse the league's scoreboard and team game log feeds: result sets of headers and rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, size, transform

from courtline.functions.dates import parse_iso_date
from courtline.functions.names import normalize_header
from courtline.functions.numbers import finite_or_null
from courtline.operators.ranking import first_per_key
from courtline.sources.inputs import TEAM_LINE_TYPES
from courtline.sources.payloads import (
    FETCH_KEY,
    JsonFeed,
    deduplicate_fetches,
    evaluate_once,
    latest_readable_fetches,
    filter_readable,
)

RESULT_SETS_TYPE = "array<struct<headers: array<string>, rowSet: array<array<string>>>>"
SCOREBOARD_FEED = JsonFeed(
    "league_payloads", "scoreboard", "resultSets", RESULT_SETS_TYPE
)
TEAM_LOG_FEED = JsonFeed("league_payloads", "team_log", "resultSets", RESULT_SETS_TYPE)

MATCHUP_TYPES = {
    "game_id": "string",
    "game_sequence": "int",
    "home_team_id": "bigint",
    "visitor_team_id": "bigint",
    "game_status_text": "string",
}

# Source headers for the columns whose names differ from the feed's.
HEADER_BY_COLUMN = {
    "team": "team_abbreviation",
    "mins": "min",
    "fgthree_m": "fg3m",
    "fgthree_a": "fg3a",
    "fgthree__pct": "fg3_pct",
}


def read_result_set(
    fetches: DataFrame, columns: Mapping[str, str], index: int = 0
) -> DataFrame:
    """Flatten each fetch's result set into typed ``columns``, a mapping of name to SQL type.

    Cells are looked up by header, regardless of position and case. A missing header or a failed
    cast yields null. Rows whose length differs from the header count are skipped. The output also
    includes the fetch's requested date as ``asked_for`` and the row's position as ``listed_at``.
    """
    headers = ", ".join(
        f"'{HEADER_BY_COLUMN.get(column, column)}'" for column in columns
    )
    result_sets = fetches.selectExpr(
        *FETCH_KEY,
        "game_date AS asked_for",
        f"transform(get(content, {index}).headers, header -> lower(header)) AS headers",
        f"get(content, {index}).rowSet AS rows",
    )
    indexed = result_sets.selectExpr(
        "* EXCEPT (headers)",
        "size(headers) AS width",
        f"transform(array({headers}), name -> int(array_position(headers, name)) - 1) AS places",
    )
    exploded = indexed.selectExpr(
        "* EXCEPT (rows)", "posexplode(rows) AS (listed_at, cells)"
    )
    cells = exploded.filter("size(cells) = width").selectExpr(
        *FETCH_KEY,
        "asked_for",
        "listed_at",
        *(f"get(cells, places[{i}]) AS {column}" for i, column in enumerate(columns)),
    )
    casts = {
        column: _cast_cell(column, dtype)
        for column, dtype in columns.items()
        if dtype != "string"
    }
    return cells.withColumns(casts)


def _cast_cell(column: str, dtype: str) -> Column:
    if dtype == "date":
        return parse_iso_date(column)
    value = expr(f"try_cast({column} AS {dtype})")
    return finite_or_null(value) if dtype == "double" else value


def _latest_listing_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(
        df, keys, [desc("fetched_at"), desc("payload_id"), "listed_at"]
    )


def count_ragged_rows(fetches: DataFrame) -> int:
    """Count the ragged rows that ``read_result_set`` skips in the fetches' first result sets."""
    ragged = "filter(rowSet, cells -> NOT size(cells) <=> size(headers))"
    first_sets = fetches.selectExpr(*FETCH_KEY, "inline(slice(content, 1, 1))")
    counts = first_sets.selectExpr(
        *FETCH_KEY, f"array_size({ragged}) AS ragged"
    ).distinct()
    return counts.selectExpr("zeroifnull(sum(ragged))").first()[0]


def extract_matchups(scoreboards: DataFrame) -> DataFrame:
    """Extract each day's games from the latest readable version of each scoreboard."""
    games = (
        read_result_set(latest_readable_fetches(scoreboards), MATCHUP_TYPES)
        .withColumnRenamed("asked_for", "game_date")
        .filter("game_id IS NOT NULL")
    )
    return _latest_listing_per_key(games, ["game_date", "game_id"]).select(
        "game_date", *MATCHUP_TYPES
    )


def team_lines(team_logs: DataFrame, whole_season: bool = False) -> DataFrame:
    """Return the latest stat line for each team and game, with its ``fetched_at``.

    A log covers the season to date. Unless ``whole_season`` is set, only games on the fetch's
    requested date are kept.
    """
    lines = read_result_set(filter_readable(team_logs), TEAM_LINE_TYPES)
    if not whole_season:
        lines = lines.filter("game_date = asked_for")
    valid_lines = lines.dropna(subset=["game_id", "team_id", "team", "game_date"])
    return _latest_listing_per_key(valid_lines, ["team_id", "game_id"]).select(
        *TEAM_LINE_TYPES, "fetched_at"
    )


def profile_headers(fetches: DataFrame) -> DataFrame:
    """Profile frequency, null counts and first/last fetch time per feed, result set and column."""
    deduplicated = deduplicate_fetches(filter_readable(fetches).drop("body"))
    result_sets = evaluate_once(
        deduplicated.selectExpr(
            "feed", "fetched_at", "posexplode(content) AS (set_index, s)"
        ),
        names=transform("s.headers", normalize_header),
        rows=expr(
            "filter(coalesce(s.rowSet, array()), row -> size(row) = size(s.headers))"
        ),
    )
    null_count = "size(filter(rows, row -> row[place] IS NULL))"
    counts = evaluate_once(
        result_sets,
        headers=expr(
            f"transform(names, (name, place) -> struct(name, {null_count} AS nulls))"
        ),
        row_count=size("rows"),
    )
    exploded = counts.selectExpr(
        "*", "explode(array_distinct(array_compact(names))) AS column_name"
    )
    column_stats = exploded.selectExpr(
        "*", "filter(headers, h -> h.name = column_name) AS repeats"
    )
    return column_stats.groupBy("feed", "set_index", "column_name").agg(
        count("*").alias("payloads"),
        expr("sum(size(repeats) * row_count)").alias("cells"),
        expr("sum(aggregate(repeats.nulls, 0, (total, n) -> total + n))").alias(
            "null_cells"
        ),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
