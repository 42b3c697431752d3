"""Jobs that clean the quote log and report on bookmaker odds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    sort_array,
    trunc,
    xxhash64,
)

from courtline.days import ALL_DAYS, DayRange
from courtline.operators.timeline import Timeline
from courtline.plans import quotes
from courtline.plans.games import join_same_day_result, with_season
from courtline.plans.league import League
from courtline.sources import odds
from courtline.sources.payloads import latest_readable_fetches
from courtline.sources.warehouse import Warehouse
from courtline.stats import MARKET_PLAYER_DAY_KEY, QUOTE_KEY, QUOTE_ORDER

LEAGUE_ZONE = "America/Los_Angeles"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def clean_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Append typed, deduplicated quotes to a table optimized for filtered reads."""
    table = Warehouse(spark, warehouse).clean_quotes
    typed_quotes = League(spark, data_dir).quotes(days=days, distinct=True)
    cleaned_quotes = typed_quotes.selectExpr(
        *QUOTE_KEY,
        "player_key",
        "game_date AS quote_day",
        "line",
        "over_price",
        "under_price",
        f"{quotes.IS_COMPLETE} AS valid",
    )
    table.append(cleaned_quotes, days)
    return table.read(days)


def read_clean_quotes(
    spark: SparkSession,
    warehouse: str,
    *,
    market: str | None = None,
    days: DayRange = ALL_DAYS,
    player_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Read clean quotes with optional filters. For a season, pass ``DayRange.season(year)``."""
    df = Warehouse(spark, warehouse).clean_quotes.read(days)
    if market is not None:
        df = df.filter(col("market") == market)
    if player_keys is not None:
        df = df.filter(col("player_key").isin(*player_keys))
    return df


def closing_quotes_local_day(
    spark: SparkSession, data_dir: str, *, zone: str = LEAGUE_ZONE
) -> DataFrame:
    """Return each player's closing quote per market and local date.

    Using the local date keeps evening quotes on the same day as their game.
    """
    lines = (
        League(spark, data_dir).quotes(distinct=True, zone=zone).filter(quotes.HAS_LINE)
    )
    return quotes.closing_quotes_with_counts(lines).withColumnRenamed(
        "game_date", "local_day"
    )


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's intraday line movement from the opening to the closing quote."""
    quote_log = League(spark, data_dir).quotes()
    timeline = Timeline.measure(
        quote_log, MARKET_PLAYER_DAY_KEY, [*QUOTE_ORDER, "line"]
    )
    lines = quote_log.filter(quotes.HAS_LINE).select(
        *MARKET_PLAYER_DAY_KEY, *QUOTE_ORDER, "line"
    )
    # Duplicates alone can cause a hot key, and splitting by time range would not fix that skew.
    lines = timeline.gather(lines) if timeline.hot_keys is None else lines.distinct()
    movements = quotes.line_moves(lines, timeline)
    return movements.withColumnRenamed("game_date", "quote_day")


def quoted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the players quoted each day, with their markets and quote counts."""
    return (
        League(spark, data_dir)
        .quotes(distinct=True)
        .groupBy(expr("game_date AS quote_day"), "player_key")
        .agg(
            array_join(sort_array(collect_set("market")), ",").alias("markets"),
            count("*").alias("quotes"),
        )
    )


def bookmaker_best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best price for each side of every line across all bookmakers' latest odds."""
    league = League(spark, data_dir)
    return quotes.best_prices(
        league.keyed(
            odds.extract_offers(latest_readable_fetches(league.fetches(odds.ODDS_FEED)))
        )
    )


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct quoted players and player-days per market and month with HyperLogLog."""

    def estimate_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    return (
        League(spark, data_dir)
        .quotes()
        .groupBy("market", trunc("game_date", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("player_key").alias("players"),
            estimate_distinct_count("player_key", "game_date").alias("player_days"),
        )
    )


def approx_line_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line error (actual - line) over all quotes, per market and season."""
    league = League(spark, data_dir)
    lines = league.quotes(distinct=True).filter(quotes.HAS_LINE)
    settled_quotes = with_season(
        join_same_day_result(lines, league.keyed_games(), whole_log=True)
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = percentile_approx(
        expr("actual - line"), probabilities, PERCENTILE_ACCURACY
    )
    return settled_quotes.groupBy("market", "season_start_year").agg(
        count("*").alias("quotes"),
        *(
            quantiles[index].alias(f"p{percentile:02}")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
