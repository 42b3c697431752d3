"""Parse the odds feeds: daily events, and each event's bookmakers, markets and outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, when

from courtline.functions.betting import OVER, UNDER, is_bet
from courtline.functions.dates import at_hour, parse_iso_timestamp
from courtline.functions.numbers import finite_or_null
from courtline.sources.payloads import FETCH_KEY, JsonFeed, filter_readable

EVENTS_FEED = JsonFeed(
    "odds_payloads", "events", None, "array<struct<id: string, commence_time: string>>"
)
ODDS_FEED = JsonFeed(
    "odds_payloads",
    "odds",
    "bookmakers",
    """array<struct<key: string, markets: array<struct<key: string, outcomes: array<
        struct<name: string, description: string, price: int, point: double>
    >>>>>""",
)

# A betting day starts at this UTC hour, so late games are grouped with the rest of their evening.
DAY_START_HOUR = 7

EVENT_QUOTE_KEY = ("event_id", "quote_ts", "market", "player", "line")


def extract_betting_day_events(event_lists: DataFrame) -> DataFrame:
    """Return the distinct events that start within the betting day their list was fetched for."""
    events = (
        filter_readable(event_lists)
        .selectExpr("game_date", "inline(content) AS (event_id, commence_time)")
        .withColumn("commence_ts", parse_iso_timestamp("commence_time"))
    )
    day_start, day_end = (
        at_hour("game_date", lit(DAY_START_HOUR + hours)) for hours in (0, 24)
    )
    commence_ts = col("commence_ts")
    return (
        events.filter(
            isnotnull("event_id") & (commence_ts >= day_start) & (commence_ts < day_end)
        )
        .groupBy("game_date", "event_id")
        .agg(F.min(commence_ts).alias("commence_ts"))
    )


def extract_offers(odds: DataFrame, first_bookmaker_only: bool = False) -> DataFrame:
    """Flatten the odds into one row per Over or Under outcome that has a player and a line.

    ``listed_at`` records each outcome's position in the source document.
    """
    outcomes = (
        filter_readable(odds)
        .selectExpr(*FETCH_KEY, "posexplode(content) AS (book_at, book)")
        .filter("book_at = 0" if first_bookmaker_only else "book.key IS NOT NULL")
        .selectExpr("*", "posexplode(book.markets) AS (market_at, listing)")
        .selectExpr("*", "posexplode(listing.outcomes) AS (outcome_at, outcome)")
        .selectExpr(
            "payload_id AS event_id",
            "fetched_at AS quote_ts",
            "book.key AS bookmaker",
            "regexp_replace(listing.key, '^player_', '') AS market",
            "outcome.description AS player",
            "outcome.point AS line",
            "outcome.name AS side",
            "outcome.price AS price",
            "struct(book_at, market_at, outcome_at) AS listed_at",
        )
    )
    offers = outcomes.filter(is_bet("side")).withColumn("line", finite_or_null("line"))
    return offers.dropna(subset=["market", "player", "line"])


def pivot_sides(offers: DataFrame) -> DataFrame:
    """Pivot each line's Over and Under offers into one quote; a missing side has a null price."""

    def aggregate_first_price(side: str) -> Column:
        return min_by("price", when(col("side") == side, col("listed_at")))

    return offers.groupBy(*EVENT_QUOTE_KEY, "bookmaker").agg(
        aggregate_first_price(OVER).alias("over_price"),
        aggregate_first_price(UNDER).alias("under_price"),
    )
