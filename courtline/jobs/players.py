"""Reports that join player names, quotes, games and slates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from courtline.days import ALL_DAYS, DayRange
from courtline.functions.betting import market_stat
from courtline.operators.form import SEASON, packed_form, with_next_game
from courtline.operators.joins import asof_join, having_keys, anti_join
from courtline.operators.ranking import last_n_per_key
from courtline.operators.timeline import repartition_by_key
from courtline.plans.games import attach_opponent, join_same_day_result, with_season
from courtline.plans.league import League
from courtline.plans.names import name_directory
from courtline.plans.quotes import HAS_LINE, latest_quote_per_day
from courtline.plans.slates import delivered_rosters, scoreboard_rosters, slate_form
from courtline.runtime.threads import run_concurrently
from courtline.stats import (
    BET_STATS,
    GAME_ORDER,
    OPPONENT_STATS,
    PLAYER_DAY_KEY,
    PLAYER_GAME_KEY,
    QUOTE_KEY,
    REGRESSOR_STATS,
)

# Maps each table that contains player names to its name column.
NAME_COLUMNS = {
    "player_games": "player",
    "prop_quotes": "player",
    "pick_log": "player",
    "player_images": "players",
}


def player_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every name variant across sources with its normalized form, key and display name."""
    league = League(spark, data_dir)
    names_by_table = {
        table: league.table(table).select(column)
        for table, column in NAME_COLUMNS.items()
    }
    return name_directory(names_by_table, league.aliases)


def unmatched_quoted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quoted names with no matching game that season (missing aliases or new players)."""
    league = League(spark, data_dir)
    join_keys = [SEASON, "player_key"]
    quoted_players = (
        with_season(league.quotes(distinct=True))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("quotes"),
            F.min("game_date").alias("first_day"),
            F.max("game_date").alias("last_day"),
            F.min("player").alias("spelling"),
        )
    )
    players_with_games = league.keyed(league.played.select(SEASON, "player").distinct())
    return anti_join(quoted_players, players_with_games, join_keys)


def quoted_players_last_games(
    spark: SparkSession, data_dir: str, *, games: int = 5
) -> DataFrame:
    """Return the most recent games for each player with at least one quote."""
    league = League(spark, data_dir)
    quoted_players = league.keyed(
        league.table("prop_quotes").select("player").distinct()
    )
    quoted_player_games = having_keys(
        league.keyed_games(), quoted_players, ["player_key"]
    )
    return last_n_per_key(
        quoted_player_games, ["player_id"], GAME_ORDER, games, "game_rank"
    ).select(
        "player_id",
        "game_rank",
        "player_key",
        "game_id",
        "game_date",
        "team",
        "mins",
        *BET_STATS,
    )


def quote_prior_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each quote to the player's latest game before that date and its market stat."""
    league = League(spark, data_dir)
    quotes, player_games = run_concurrently(
        spark, lambda: league.quotes(distinct=True), league.keyed_games
    )
    prior_games = player_games.selectExpr(
        *PLAYER_DAY_KEY,
        "player_id",
        "game_id AS prior_game_id",
        "game_date AS prior_game_date",
        *BET_STATS,
    )
    tie_breakers = ["player_id", desc("prior_game_id")]
    matched = asof_join(quotes, prior_games, ["player_key"], "game_date", tie_breakers)
    return matched.select(
        *QUOTE_KEY,
        "player_id",
        "prior_game_id",
        "prior_game_date",
        market_stat().alias("prior_actual"),
    )


def next_game_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each game to the player's next game, with the closing points line for both."""
    league = League(spark, data_dir)
    closing_quotes = latest_quote_per_day(league.quotes("points").filter(HAS_LINE))
    settled_quotes = join_same_day_result(
        closing_quotes, league.games_by_day(league.careers), PLAYER_GAME_KEY
    )
    closing_lines = repartition_by_key(
        settled_quotes, PLAYER_GAME_KEY, league.player_timeline.tasks
    )
    games = league.careers_with(
        closing_lines.select(*PLAYER_GAME_KEY, "line"), PLAYER_GAME_KEY
    )
    return with_next_game(
        games, league.player_timeline, ["game_id", "game_date", "line"]
    ).select(
        *PLAYER_GAME_KEY,
        "game_date",
        "pts",
        "next_game_id",
        "next_game_date",
        "line",
        "next_line",
    )


def team_opponent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's game stats to its opponent's stats for the same game."""
    return attach_opponent(League(spark, data_dir).team_lines)


def slate_from_scoreboards(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Infer the rosters for each scoreboard date from the team each player last played for.

    Like ``slate_rosters``, the result has one row per player and day, here using the day's first
    game. Scoring uses it as a fallback when no roster was delivered.
    """
    return scoreboard_rosters(League(spark, data_dir), days)


def slate_context(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Enrich each slate player with the latest player, team and opponent form before that date."""
    league = League(spark, data_dir)
    return slate_form(
        league, delivered_rosters(league, days), with_own_team=True
    ).select(
        "player_id",
        "game_date",
        "team_id",
        "opponent",
        "player_key",
        "last_game_id",
        *packed_form(REGRESSOR_STATS),
        *packed_form(["pts"], "_team", optional=True),
        *packed_form(OPPONENT_STATS, "_opponent", optional=True),
    )
