"""Streaming ingestion of box score and odds payloads."""

from pyspark.sql import DataFrame, SparkSession

from courtline.days import DayRange
from courtline.functions.names import plain_name
from courtline.plans.games import mark_played, filter_played
from courtline.plans.league import League
from courtline.runtime.reporting import report_counts
from courtline.runtime.scratch import cached
from courtline.sources import box_scores, odds, payloads
from courtline.sources.inputs import PLAYER_LINE_TYPES
from courtline.sources.table import Table
from courtline.sources.warehouse import Warehouse
from courtline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    filter_newer_than_stored,
)


def _quarantine_unreadable(fetches: DataFrame, quarantine_table: Table) -> None:
    unreadable_df = payloads.unreadable(fetches).select(
        *payloads.FETCH_KEY, "reason", "body"
    )
    if report_counts("unreadable documents", unreadable_df, "reason"):
        quarantine_table.append(unreadable_df)


def _extract_played_lines(fetches: DataFrame) -> DataFrame:
    played_df = filter_played(mark_played(box_scores.player_lines(fetches)))
    return played_df.withColumn("player", plain_name("player")).select(
        *PLAYER_LINE_TYPES, "fetched_at"
    )


def stream_box_score_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest stat lines of players who played. A newer box score replaces all rows for its game."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    lines_table = store.live_player_games
    versions_table = store.live_box_versions
    template_df = league.fetches(box_scores.BOX_SCORES)
    lines_table.create_like(_extract_played_lines(template_df))
    versions_table.create_like(template_df.select(*payloads.FETCH_KEY))

    def process_batch(batch: DataFrame) -> None:
        with (
            cached(box_scores.BOX_SCORES.parse(batch)) as fetches,
            cached(
                filter_newer_than_stored(
                    versions_table, payloads.filter_readable(fetches), ["fetched_at"]
                )
            ) as updates,
        ):
            _quarantine_unreadable(fetches, store.live_box_quarantine)
            lines_table.replace_groups(
                updates.selectExpr("payload_id AS game_id"),
                _extract_played_lines(updates),
            )
            versions_table.upsert(updates)

    pace.run(pace.read(league, "box_payloads"), store, "box_scores", process_batch)
    return lines_table.read()


def _extract_bookmaker_quotes(fetches: DataFrame) -> DataFrame:
    return odds.pivot_sides(odds.extract_offers(fetches)).select(
        "event_id",
        "quote_ts",
        "bookmaker",
        "market",
        "player",
        "line",
        "over_price",
        "under_price",
    )


def stream_odds_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each bookmaker quote exactly once as odds payloads arrive."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    quotes_table = store.live_book_quotes
    quotes_table.create_like(_extract_bookmaker_quotes(league.fetches(odds.ODDS_FEED)))

    def process_batch(batch: DataFrame) -> None:
        with cached(odds.ODDS_FEED.parse(batch)) as fetches:
            _quarantine_unreadable(fetches, store.live_odds_quarantine)
            quotes_table.append(
                _extract_bookmaker_quotes(fetches),
                DayRange.spanning(fetches, "fetched_at"),
            )

    pace.run(pace.read(league, "odds_payloads"), store, "odds", process_batch)
    return quotes_table.read()
