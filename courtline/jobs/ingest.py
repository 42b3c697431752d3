"""Ingestion jobs that parse raw payloads into typed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtline.days import ALL_DAYS, DayRange
from courtline.plans.league import League
from courtline.plans.schedule import latest_page_rows, scheduled_games
from courtline.runtime.reporting import log, report_counts
from courtline.runtime.scratch import materialize
from courtline.runtime.threads import map_concurrently
from courtline.sources import box_scores, odds, result_sets
from courtline.sources.payloads import materialize_fetches
from courtline.sources.warehouse import Warehouse


def ingest_matchups(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Extract each day's games from the latest readable scoreboards."""
    return result_sets.extract_matchups(
        League(spark, data_dir).fetches(result_sets.SCOREBOARD_FEED, days)
    )


def days_with_games(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> list[date]:
    """Return the game dates in the range for the daily jobs to process, in ascending order."""
    games = ingest_matchups(spark, data_dir, days=days)
    return sorted(report_counts("games per day", games, "game_date"))


def ingest_team_games(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = ALL_DAYS,
    whole_season: bool = False
) -> DataFrame:
    """Parse season logs into typed team stat lines for the date each log was fetched for.

    If a newer log moves a game to another date, the game is assigned to that date.
    """
    league = League(spark, data_dir)
    read_fetches = league.fetches if whole_season else league.deciding_fetches
    team_logs = materialize_fetches(
        read_fetches(result_sets.TEAM_LOG_FEED, days), "team logs", days
    )
    logs_in_range = team_logs.filter(days.covers("game_date"))
    log.info(
        "ragged rows in team logs: %d", result_sets.count_ragged_rows(logs_in_range)
    )
    stat_lines = result_sets.team_lines(team_logs, whole_season)
    return stat_lines if whole_season else stat_lines.filter(days.covers("game_date"))


def ingest_box_scores(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Parse each game's latest readable box score into one typed row per player and game.

    A game fetched for multiple dates is assigned to the date of its latest box score.
    """
    fetches = League(spark, data_dir).deciding_fetches(
        box_scores.BOX_SCORES, days, same_id=True
    )
    stat_lines = box_scores.player_lines(
        materialize_fetches(fetches, "box scores", days)
    )
    return stat_lines.filter(days.covers("game_date"))


def ingest_event_ids(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Extract the betting events to fetch odds for on each day."""
    return odds.extract_betting_day_events(
        League(spark, data_dir).fetches(odds.EVENTS_FEED, days)
    )


def ingest_prop_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    days: DayRange = ALL_DAYS
) -> DataFrame:
    """Append the first bookmaker's quotes to both quote tables, with over and under in one row."""
    store = Warehouse(spark, warehouse)
    store_quotes(store, read_landed_quotes(League(spark, data_dir), days), days)
    return store.quotes.read(days)


def read_landed_quotes(league: League, days: DayRange) -> DataFrame:
    """Read the first bookmaker's quotes from the odds payloads fetched on ``days``."""
    fetches = materialize_fetches(
        league.fetches(odds.ODDS_FEED, days, on="fetched_at"), "odds"
    )
    return odds.pivot_sides(odds.extract_offers(fetches, first_bookmaker_only=True))


def store_quotes(store: Warehouse, quotes: DataFrame, days: DayRange) -> None:
    """Append the quotes missing from each table, so a lagging table catches up on the next run."""
    tables = [store.quotes, store.quote_archive]
    map_concurrently(store.spark, lambda table: table.append(quotes, days), tables)


def ingest_schedule(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the schedule table with the games from each team's latest schedule pages."""
    league = League(spark, data_dir)
    schedule = Warehouse(spark, warehouse).schedule
    page_rows = materialize(
        latest_page_rows(league.table("schedule_pages"), league.aliases)
    )
    report_counts(
        "schedule rows that are no game",
        page_rows.filter("problem IS NOT NULL"),
        "problem",
    )
    schedule.replace(scheduled_games(page_rows, league.aliases))
    return schedule.read()
