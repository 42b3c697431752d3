"""Deduplicate, filter, join and reconcile player and team stat lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnull, when, zeroifnull

from courtline.functions.betting import market_stat
from courtline.functions.dates import season_of
from courtline.functions.numbers import minutes_to_decimal
from courtline.operators.columns import suffix_columns
from courtline.operators.joins import having_keys, anti_join, lookup
from courtline.operators.ranking import first_n_per_key, first_per_key, latest_per_key
from courtline.operators.timeline import Timeline
from courtline.sources.inputs import PLAYER_LINE_TYPES
from courtline.stats import BET_STATS, PLAYER_DAY_KEY, TEAM_STATS

GAME_SIDE_KEY = ("game_id", "team")


def latest_player_lines(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded stat line for each player and game."""
    return latest_per_key(raw_df, ["player_id", "game_id"], ["loaded_at"])


def latest_team_lines(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded stat line for each team and game."""
    return latest_per_key(raw_df, ["team_id", "game_id"], ["loaded_at"])


def with_season(df: DataFrame, date_col: str = "game_date") -> DataFrame:
    return df.withColumn("season_start_year", season_of(date_col))


def mark_played(lines_df: DataFrame) -> DataFrame:
    """Parse ``mins`` as decimal minutes and flag rows as ``played`` if no field is then null."""
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in PLAYER_LINE_TYPES)
    parsed_df = lines_df.withColumn("mins", minutes_to_decimal("mins"))
    return parsed_df.withColumn("played", expr(not_null_sql))


def filter_played(flagged_df: DataFrame) -> DataFrame:
    """Keep the stat lines flagged as ``played`` and add their season."""
    return with_season(flagged_df.filter("played").drop("played"))


def played_games(raw_df: DataFrame, timeline: Timeline | None = None) -> DataFrame:
    """Return the latest stat lines of players who played, never falling back to an older version.

    Rows are flagged before the shuffle so that columns unused downstream can be pruned from it.
    If the player timeline is given, all windows over it reuse the same shuffle.
    """
    return latest_played_games(mark_played(raw_df), timeline)


def latest_played_games(
    flagged_df: DataFrame, timeline: Timeline | None = None
) -> DataFrame:
    """Return ``played_games`` for rows already flagged by ``mark_played``."""
    latest_df = latest_player_lines(
        timeline.gather(flagged_df) if timeline else flagged_df
    )
    return filter_played(latest_df).drop("loaded_at")


def select_game_per_player_day(games_df: DataFrame) -> DataFrame:
    """Select the game a quote refers to per name and day, resolving namesakes and doubleheaders."""
    return first_per_key(games_df, PLAYER_DAY_KEY, ["player_id", "game_id"])


def join_same_day_result(
    quotes_df: DataFrame,
    games_df: DataFrame,
    keep_cols: Sequence[str] = (),
    whole_log: bool = False,
) -> DataFrame:
    """Inner-join quotes or picks to their game, adding the market's ``actual`` and ``keep_cols``.

    Set ``whole_log`` unless there is one row per market, player and day, because star players
    skew the join key.
    """
    results_df = select_game_per_player_day(games_df).select(
        *PLAYER_DAY_KEY, *BET_STATS, *keep_cols
    )
    join_fn = lookup if whole_log else DataFrame.join
    return (
        join_fn(quotes_df, results_df, list(PLAYER_DAY_KEY))
        .withColumn("actual", market_stat().cast("double"))
        .filter("actual IS NOT NULL")
        .drop(*BET_STATS)
    )


def game_sides(team_lines_df: DataFrame) -> DataFrame:
    """Deduplicate team lines by game and team code, the join key used by player lines."""
    return first_per_key(team_lines_df, GAME_SIDE_KEY, ["team_id"])


def attach_opponent(team_lines_df: DataFrame) -> DataFrame:
    """Add the opponent's stats with an ``_opponent`` suffix, dropping games with only one team."""
    cols = ["team", "wl", *TEAM_STATS]
    opp_df = team_lines_df.selectExpr(
        "game_id", *suffix_columns(["team_id", *cols], "_opponent")
    )
    return (
        team_lines_df.join(opp_df, "game_id")
        .filter("team_id != team_id_opponent")
        .select(
            "game_id",
            "team_id",
            "team_id_opponent",
            "game_date",
            *cols,
            *opp_df.columns[2:],
        )
    )


def opponent_lines(team_lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``opponent_id`` and its ``columns`` (suffixed ``_opponent``) per game and team code.

    The opponent is the lowest team id with a different code. It is always one of the game's two
    lowest ids, which avoids a quadratic join explosion when many teams share a game id.
    """
    sides_df = game_sides(team_lines_df.select(*GAME_SIDE_KEY, "team_id", *columns))
    lowest_two_df = first_n_per_key(sides_df, ["game_id"], ["team_id"], 2, "_side")
    lowest_team = first("team").over(Window.partitionBy("game_id").orderBy("team_id"))
    candidates_df = lowest_two_df.withColumn("_lowest_team", lowest_team).selectExpr(
        "game_id",
        "_side",
        "_lowest_team",
        "team_id AS opponent_id",
        *suffix_columns(columns, "_opponent"),
    )
    return (
        team_lines_df.select(*GAME_SIDE_KEY)
        .distinct()
        .join(candidates_df, "game_id")
        .filter("_side = if(team = _lowest_team, 2, 1)")
        .drop("_side", "_lowest_team")
    )


def filter_new_lines(source_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return source rows whose key is not in ``keys_df``.

    Existing keys are filtered to the source's games first, so only those are shuffled.
    """
    return anti_join(
        source_df, having_keys(keys_df, source_df, ["game_id"]), keys_df.columns
    )


def detect_upserts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    only_if_changed: bool = False,
) -> DataFrame:
    """Return the source rows to upsert into the target, each with its ``action``.

    A row is ``inserted`` if its key is new, and ``updated`` if it was fetched after the target
    row was loaded. Its ``fetched_at`` becomes its ``loaded_at``.
    """
    value_cols = [
        column for column in target_df.columns if column not in (*keys, "loaded_at")
    ]
    should_update = "fetched_at > loaded_at_stored"
    if only_if_changed:
        should_update += (
            f" AND NOT ({' AND '.join(f'{c} <=> {c}_stored' for c in value_cols)})"
        )
    action_sql = f"if(loaded_at_stored IS NULL, 'inserted', if({should_update}, 'updated', null))"
    stored_df = target_df.selectExpr(
        *keys, *suffix_columns([*value_cols, "loaded_at"], "_stored")
    )
    return (
        source_df.join(stored_df, list(keys), "left")
        .selectExpr(
            *keys,
            *value_cols,
            "fetched_at AS loaded_at",
            f"{action_sql} AS action",
            "game_date_stored AS replaced_game_date",
        )
        .filter("action IS NOT NULL")
    )


def reconcile_totals(played_df: DataFrame, team_lines_df: DataFrame) -> DataFrame:
    """Compare summed player points with the team total per game and team, adding a ``status``."""
    players_df = played_df.groupBy(*GAME_SIDE_KEY).agg(
        count("*").alias("players"), F.sum("pts").alias("player_pts")
    )
    teams_df = game_sides(team_lines_df).selectExpr(
        *GAME_SIDE_KEY, "team_id", "pts AS team_pts"
    )
    status = (
        when(isnull("team_id"), "no_team_row")
        .when(isnull("players"), "no_players")
        .when(isnull("team_pts"), "no_total")
        .when(col("team_pts") != col("player_pts"), "mismatch")
        .otherwise("ok")
    )
    return players_df.join(teams_df, list(GAME_SIDE_KEY), "full").select(
        *GAME_SIDE_KEY,
        zeroifnull("players").alias("players"),
        "player_pts",
        "team_pts",
        status.alias("status"),
    )
