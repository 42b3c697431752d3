"""Build the schedule table and measure how much of it the stored games cover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtline.operators.ranking import latest_per_key
from courtline.plans.games import with_season
from courtline.plans.names import normalize_team_code
from courtline.sources.payloads import FETCH_ORDER, filter_readable
from courtline.sources.schedule import parse_pages, schedule_rows


def latest_page_rows(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return all rows, including non-games, of the latest readable page per team and season."""
    team_pages = filter_readable(parse_pages(pages)).withColumn(
        "team", col("payload_id")
    )
    latest_pages = latest_per_key(
        normalize_team_code(team_pages, aliases, "team"),
        ["team", "season_start_year"],
        FETCH_ORDER,
    )
    return schedule_rows(latest_pages)


def scheduled_games(page_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each team's distinct games, flagging those played as of the page's fetch date."""
    return (
        normalize_team_code(page_rows.filter("problem IS NULL"), aliases, "opponent")
        .selectExpr(
            "team",
            "game_date",
            "opponent",
            "1 - away AS home",
            "away",
            "int(game_date <= date(fetched_at)) AS game_played",
            "fetched_at AS scrape_date",
        )
        .distinct()
    )


def coverage(schedule: DataFrame, stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Count the past game days that are stored, only landed, or missing, per team and season."""
    days_by_source = (
        schedule.filter("game_played = 1")
        .selectExpr("team", "game_date", "'schedule' AS source")
        .union(stored.selectExpr("team", "game_date", "'stored'"))
        .union(landed.selectExpr("team", "game_date", "'landed'"))
    )
    scheduled_days = (
        days_by_source.groupBy("team", "game_date")
        .agg(
            *(
                expr(f"any(source = '{s}') AS in_{s}")
                for s in ("schedule", "stored", "landed")
            )
        )
        .filter("in_schedule")
        .withColumn("missing", expr("NOT (in_stored OR in_landed)"))
    )
    return (
        with_season(scheduled_days)
        .groupBy("team", "season_start_year")
        .agg(
            expr("count(*) AS scheduled_days"),
            expr("count_if(in_stored) AS stored_days"),
            expr("count_if(in_landed AND NOT in_stored) AS landed_days"),
            expr("count_if(missing) AS missing_days"),
            expr("min(game_date) FILTER (WHERE missing) AS first_missing"),
        )
    )
