"""Parse quotes, track intraday line movement and compare prices across bookmakers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, struct, zeroifnull

from courtline.functions.betting import OVER, UNDER
from courtline.functions.dates import local_day
from courtline.functions.numbers import parse_american_odds, parse_line
from courtline.operators.ranking import latest_per_key
from courtline.operators.timeline import Timeline
from courtline.stats import MARKET_PLAYER_DAY_KEY, PLAYER_DAY_KEY, QUOTE_ORDER

HAS_LINE = "line IS NOT NULL"
HAS_PRICES = "over_price != 0 AND under_price != 0"
IS_COMPLETE = f"{HAS_LINE} AND {HAS_PRICES}"


def with_game_date(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``game_date``, taking the local date of ``quote_ts`` as the date of the game."""
    return df.withColumn("game_date", local_day("quote_ts", time_zone))


def typed_quotes(quote_log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``game_date`` and parse numeric columns; invalid lines become null, invalid prices 0."""
    prices = {
        c: zeroifnull(parse_american_odds(c)) for c in ("over_price", "under_price")
    }
    return with_game_date(quote_log, time_zone).withColumns(
        {"line": parse_line("line"), **prices}
    )


def filter_complete_quotes(df: DataFrame) -> DataFrame:
    """Keep the typed quotes that have a line and both prices.

    The numeric columns pass through a generator to block predicate pushdown. Otherwise Spark pushes
    the filter to the scan, where it cannot prune anything, and parses every string twice: once for
    the filter and once for the result.
    """
    numeric_cols = ["line", "over_price", "under_price"]
    parsed = df.select(
        *df.drop(*numeric_cols).columns, inline(array(struct(*numeric_cols)))
    )
    return parsed.filter(IS_COMPLETE)


def quote_order(df: DataFrame) -> list[str]:
    """Return the quote sort columns present in ``df``: timestamp, raw name, event and line."""
    return [name for name in (*QUOTE_ORDER, "event_id", "line") if name in df.columns]


def latest_quote_per_day(keyed_quotes: DataFrame) -> DataFrame:
    """Return the latest quote or pick for each market, player and day."""
    return latest_per_key(
        keyed_quotes, [*PLAYER_DAY_KEY, "market"], quote_order(keyed_quotes)
    )


def closing_quotes_with_counts(keyed_quotes: DataFrame) -> DataFrame:
    """Return each day's closing quote and its ``quotes`` count, given deduplicated quotes."""
    closing_quote = F.max(struct(*QUOTE_ORDER, "line", "over_price", "under_price"))
    return (
        keyed_quotes.groupBy(*MARKET_PLAYER_DAY_KEY)
        .agg(closing_quote.alias("last"), count("*").alias("quotes"))
        .select(*MARKET_PLAYER_DAY_KEY, "last.*", "quotes")
        .drop("player")
    )


def line_moves(keyed_quotes: DataFrame, timeline: Timeline) -> DataFrame:
    """Summarize the distinct quote count, line range and number of line moves per timeline key.

    Duplicate quotes are adjacent in the timeline, so they are detected without a hash table.
    """
    quote_struct = f"struct({', '.join(timeline.order)})"

    def add_lag_and_lead(df: DataFrame, window_timeline: Timeline) -> DataFrame:
        over_clause = window_timeline.over()
        return df.selectExpr(
            "*",
            f"lag(line) {over_clause} AS before",
            f"lead(line) {over_clause} AS after",
            f"{quote_struct} <=> lag({quote_struct}) {over_clause} AS is_copy",
        )

    windowed = timeline.with_neighbours(
        keyed_quotes, add_lag_and_lead, before=1, after=1
    )
    return windowed.groupBy(*timeline.keys).agg(
        expr("count_if(NOT is_copy) AS quotes"),
        expr("max(line) FILTER (WHERE before IS NULL) AS opening_line"),
        expr("max(line) FILTER (WHERE after IS NULL) AS closing_line"),
        expr("min(line) AS low_line"),
        expr("max(line) AS high_line"),
        expr("count_if(line != before) AS moves"),
    )


def best_prices(keyed_offers: DataFrame) -> DataFrame:
    """Return each side's best price and its bookmaker per event, market, player and line."""
    line_key = ["event_id", "market", "player_key", "line"]

    def aggregate_max_price(side: str) -> Column:
        return expr(f"max(price) FILTER (WHERE side = '{side}') AS {side}")

    def aggregate_best_offer(side: str) -> list[Column]:
        sort_key = f"if({side} IS NULL, null, struct(-bigint({side}), bookmaker))"
        return [
            expr(f"max({side}) AS best_{side.lower()}_price"),
            expr(f"min_by(bookmaker, {sort_key}) AS best_{side.lower()}_book"),
        ]

    per_bookmaker = (
        keyed_offers.filter("price != 0")
        .groupBy(*line_key, "bookmaker")
        .agg(aggregate_max_price(OVER), aggregate_max_price(UNDER))
    )
    return per_bookmaker.groupBy(*line_key).agg(
        expr("int(count(*)) AS bookmakers"),
        *aggregate_best_offer(OVER),
        *aggregate_best_offer(UNDER),
    )
