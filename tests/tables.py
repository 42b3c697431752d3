"""Helpers for building small input tables. All names, scores, odds and payloads are synthetic."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from courtline.sources.inputs import SCHEMAS
from courtline.stats import FRACTIONAL_STATS, PLAYER_STATS, TEAM_STATS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def write_input_file(
    input_dir: Path | str,
    table_name: str,
    rows: list[dict] | pa.Table,
    days_old: int = 0,
) -> None:
    """Atomically add a Parquet file to an input table so streams never read a partial file."""
    if isinstance(rows, list):
        columns = (column.split() for column in SCHEMAS[table_name].split(","))
        rows = pa.Table.from_pylist(
            rows, pa.schema((n, ARROW_TYPES[t]) for n, t in columns)
        )
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f"_{uuid4().hex}.parquet"
    pq.write_table(rows, staging_path)
    mtime = staging_path.stat().st_mtime - timedelta(days_old).total_seconds()
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(table_dir / staging_path.name.removeprefix("_"))


def write_input_tables(input_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write all input tables, creating empty ones for any that are not provided."""
    for name in SCHEMAS:
        write_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def read_input_tables(input_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{input_dir}/{name}.parquet") for name in SCHEMAS}


def _make_stats(stat_names: tuple[str, ...], pts: int) -> dict:
    counts = {
        name: (pts * (index + 2)) % (index + 5) for index, name in enumerate(stat_names)
    }
    return {
        **counts,
        **{name: counts[name] / 32 for name in FRACTIONAL_STATS},
        "pts": pts,
    }


def _next_morning(game_day: str) -> datetime:
    return parse_timestamp(game_day) + timedelta(hours=30)


def make_player_game(
    game_id: str, player_id: int, game_day: str, pts: int, **overrides
) -> dict:
    return {
        "game_id": game_id,
        "player_id": player_id,
        "player": f"Player {player_id}",
        "team": "AAA",
        "game_date": day(game_day),
        **_make_stats(PLAYER_STATS, pts),
        "mins": f"{10 + pts}:{pts % 60:02}",
        "loaded_at": _next_morning(game_day),
        **overrides,
    }


def make_team_game(
    game_id: str, team_id: int, team: str, game_day: str, total_points: int, **overrides
) -> dict:
    return {
        "game_id": game_id,
        "team_id": team_id,
        "team": team,
        "team_name": f"The {team}",
        "game_date": day(game_day),
        "matchup": f"{team} vs. others",
        "wl": "W",
        **_make_stats(TEAM_STATS, total_points),
        "loaded_at": _next_morning(game_day),
        **overrides,
    }


def make_quote(
    player: str | None, timestamp: str, line: str | None, **overrides
) -> dict:
    prices = {"over_price": "-110", "under_price": "+105"}
    return {
        "player": player,
        "market": "points",
        "line": line,
        **prices,
        "quote_ts": parse_timestamp(timestamp),
        **overrides,
    }


def make_pick(
    player: str, timestamp: str, line: float, recommendation: str | None, **overrides
) -> dict:
    return {
        "player": player,
        "market": "points",
        "line": line,
        "over_price": -110,
        "under_price": 150,
        "quote_ts": parse_timestamp(timestamp),
        "recommendation": recommendation,
        "proba": 0.6,
        **overrides,
    }


def make_payload(
    payload_id: str, game_day: str, timestamp: str, body: object, **overrides
) -> dict:
    """Build a raw payload row, serializing the body as JSON unless it is a string or ``None``."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "game_date": day(game_day),
        "fetched_at": parse_timestamp(timestamp),
        "body": body_text,
        **overrides,
    }


def make_box_score(home_players: list, away_players: list) -> dict:
    teams = {
        "homeTeam": {"teamTricode": "AAA", "players": home_players},
        "awayTeam": {"teamTricode": "BBB", "players": away_players},
    }
    return {"boxScoreTraditional": teams}


def make_result_set(headers: str, *rows: list) -> dict:
    return {"resultSets": [{"headers": headers.split(), "rowSet": list(rows)}]}


def bookmaker(
    key: str | None, *outcomes: tuple, market: str | None = "player_points"
) -> dict:
    fields = ("name", "description", "point", "price")
    outcome_records = [dict(zip(fields, outcome)) for outcome in outcomes]
    return {"key": key, "markets": [{"key": market, "outcomes": outcome_records}]}


def make_schedule_page(
    team_code: str, timestamp: str, *games: tuple[str, str, str | None]
) -> dict:
    """Build a 2025 schedule page from ``(date, venue, opponent)`` tuples.

    Games without an opponent are marked as postponed.
    """
    rows = "".join(
        f'<tr class="r"><td><span>{date_text}</span></td><td><div><span>{venue}</span>'
        f'<span><a href="/logo@2x"><img src="x.png"></a></span><span>'
        + (f'<a href="/team">{opponent}</a>' if opponent else "Postponed")
        + "</span></div></td><td>7:30<br></td></tr>\n"
        for date_text, venue, opponent in games
    )
    header_rows = "<tr><td>Season</td></tr><tr><td><span>DATE</span></td></tr>"
    body = f'<html><table><tbody class="Table__TBODY">{header_rows}{rows}</tbody></table><p>more'
    return {
        "payload_id": team_code,
        "season_start_year": 2025,
        "fetched_at": parse_timestamp(timestamp),
        "body": body,
    }
