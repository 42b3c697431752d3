"""Data quality checks for raw payloads and stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.audits import count_nulls, profile_table
from courtline.plans.games import reconcile_totals
from courtline.plans.league import League
from courtline.plans.schedule import coverage
from courtline.runtime.scratch import materialize, create_small_dataframe
from courtline.runtime.threads import run_concurrently
from courtline.sources import payloads
from courtline.sources.box_scores import BOX_SCORES
from courtline.sources.odds import EVENTS_FEED, ODDS_FEED
from courtline.sources.result_sets import (
    SCOREBOARD_FEED,
    TEAM_LOG_FEED,
    profile_headers,
    team_lines,
)
from courtline.sources.schedule import parse_pages
from courtline.sources.table import Table
from courtline.sources.warehouse import Warehouse
from courtline.stats import PLAYER_GAME_KEY, QUOTE_KEY, TEAM_GAME_KEY

JSON_FEEDS = (BOX_SCORES, SCOREBOARD_FEED, TEAM_LOG_FEED, EVENTS_FEED, ODDS_FEED)

# Maps each fact table to its key columns and date column.
FACT_TABLES = {
    "player_games": (PLAYER_GAME_KEY, "game_date"),
    "team_games": (TEAM_GAME_KEY, "game_date"),
    "prop_quotes": (QUOTE_KEY, "quote_ts"),
    "pick_log": (QUOTE_KEY, "quote_ts"),
}


def payload_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid fetches and flag those recovered by a valid fetch of the same request."""
    validated_fetches = materialize(_validate_fetches(League(spark, data_dir)))
    invalid_fetches = payloads.unreadable(validated_fetches)
    Warehouse(spark, warehouse).quarantine.append(invalid_fetches.drop("season"))

    join_keys = ["source_table", "payload_id", "season"]
    successful = (
        payloads.filter_readable(validated_fetches)
        .selectExpr(*join_keys, "true AS answered")
        .distinct()
    )
    return invalid_fetches.join(successful, join_keys, "left").selectExpr(
        "source_table",
        *payloads.FETCH_KEY,
        "reason",
        "bigint(zeroifnull(length(body))) AS body_chars",
        "answered IS NOT NULL AS recovered",
    )


def _validate_fetches(league: League) -> DataFrame:
    """Return all fetches with their failure ``reason``, if any. Only failures keep their body."""
    parsed_sources = [(feed.table, league.fetches(feed)) for feed in JSON_FEEDS]
    for table in sorted({feed.table for feed in JSON_FEEDS if feed.name}):
        known_feeds = [feed.name for feed in JSON_FEEDS if feed.table == table]
        parsed_sources.append(
            (table, payloads.unknown_feed_fetches(league.table(table), known_feeds))
        )
    parsed_sources.append(
        ("schedule_pages", parse_pages(league.table("schedule_pages")))
    )
    validated_dfs = (
        fetches.selectExpr(
            f"'{table}' AS source_table",
            *payloads.FETCH_KEY,
            f"{'season_start_year' if table == 'schedule_pages' else 0} AS season",
            "reason",
            "if(reason IS NULL, null, body) AS body",
        )
        for table, fetches in parsed_sources
    )
    return reduce(DataFrame.unionByName, validated_dfs)


def result_set_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns in the league's feeds to detect schema drift."""
    league = League(spark, data_dir)
    return profile_headers(
        league.fetches(SCOREBOARD_FEED).unionByName(league.fetches(TEAM_LOG_FEED))
    )


def table_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table's row count, duplicates, missing dates and freshness."""
    league = League(spark, data_dir)
    profiles = (
        profile_table(league.table(name), key_cols, date_col).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, (key_cols, date_col) in FACT_TABLES.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def null_column_audit(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Count nulls per column in the game tables and write copies with only null-free columns."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)

    def audit_table(table_name: str, df: DataFrame, target: Table) -> list[tuple]:
        row_count, null_counts = count_nulls(df)
        target.replace(
            df.select(*(column for column, count in null_counts.items() if not count))
        )
        return [
            (table_name, column, row_count, count, not count)
            for column, count in null_counts.items()
        ]

    player_audit, team_audit = run_concurrently(
        spark,
        lambda: audit_table(
            "player_games", league.player_lines, store.complete_player_columns
        ),
        lambda: audit_table(
            "team_games", league.team_lines, store.complete_team_columns
        ),
    )
    return create_small_dataframe(
        spark,
        player_audit + team_audit,
        "table_name string, column_name string, row_count long, null_rows long, kept boolean",
    )


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile player and team stats to find mismatched totals and rows training would drop."""
    league = League(spark, data_dir)
    return reconcile_totals(league.played, league.team_lines)


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled games per team and season as stored, landed but not loaded, or missing."""
    league = League(spark, data_dir)
    return coverage(
        league.schedule, league.team_lines, team_lines(league.fetches(TEAM_LOG_FEED))
    )
