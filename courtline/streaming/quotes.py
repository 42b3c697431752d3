"""Streaming jobs on the live quote feed: closing lines, hourly activity and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, expr

from courtline.days import DayRange
from courtline.functions.betting import pick_by_prediction
from courtline.functions.dates import hour_start
from courtline.ml.bundle import score
from courtline.operators.joins import having_keys, anti_join
from courtline.plans.league import League
from courtline.plans.names import keyed_log, with_player_key
from courtline.plans.quotes import HAS_LINE, HAS_PRICES, typed_quotes
from courtline.plans.slates import current_rosters, quotable_slate, slate_form
from courtline.runtime.scratch import materialize
from courtline.runtime.threads import run_concurrently
from courtline.sources.warehouse import Warehouse
from courtline.stats import PLAYER_DAY_KEY, QUOTE_KEY, QUOTE_ORDER
from courtline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    filter_newer_than_stored,
)
from courtline.training.regression import RegressionExperiment


def stream_closing_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert the latest line per player, market and day, ignoring quotes older than the stored one."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    closing_table = store.live_closing
    quotes = (
        typed_quotes(pace.read(league, "prop_quotes"))
        .filter(HAS_LINE)
        .withColumnRenamed("game_date", "quote_day")
    )
    columns = [*closing_table.keys, *QUOTE_ORDER, "line", "over_price", "under_price"]
    closing_table.create_like(league.keyed(quotes).select(columns))

    def process_batch(batch: DataFrame) -> None:
        keyed_quotes = keyed_log(batch, league.aliases).select(columns)
        closing_table.upsert(
            filter_newer_than_stored(
                closing_table,
                keyed_quotes,
                QUOTE_ORDER,
                DayRange.spanning(batch, "quote_day"),
            )
        )

    pace.run(quotes, store, "closing_quotes", process_batch)
    return closing_table.read().drop("player")


def _aggregate_hourly_activity(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("market", "hour_start").agg(
        count("*").alias("quotes"),
        count_distinct("player_key").alias("players"),
        count_if("bad_line").alias("bad_lines"),
        count_if("bad_price").alias("bad_prices"),
    )


def stream_hourly_quote_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain exact, deduplicated counts of quotes, players and invalid values per market and hour."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    seen_table = store.live_seen_quotes
    activity_table = store.live_activity
    quotes = typed_quotes(pace.read(league, "prop_quotes")).select(
        *QUOTE_KEY,
        hour_start("quote_ts").alias("hour_start"),
        expr(f"NOT ({HAS_LINE}) AS bad_line"),
        expr(f"NOT ({HAS_PRICES}) AS bad_price"),
    )
    columns = [*QUOTE_KEY, "player_key", "hour_start", "bad_line", "bad_price"]
    seen_table.create_like(with_player_key(quotes, league.aliases).select(columns))
    activity_table.create_like(_aggregate_hourly_activity(seen_table.read()))

    def process_batch(batch: DataFrame) -> None:
        days = DayRange.spanning(batch, "quote_ts")
        seen_table.append(
            keyed_log(batch.distinct(), league.aliases, batch, "left"), days
        )
        activity_table.upsert(
            having_keys(
                _aggregate_hourly_activity(seen_table.read(days)),
                batch,
                activity_table.keys,
            )
        )

    pace.run(quotes, store, "quote_activity", process_batch)
    return activity_table.read()


def stream_score_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Score incoming points quotes with the stored ridge model, using form as of each quote's date.

    Slate predictions are computed at startup. Quotes that match no slate are saved to a pending
    table and scored by the first later run in which their slate is available.
    """
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    results_table = store.live_predictions
    pending_table = store.live_waiting_quotes
    model, slate = run_concurrently(
        spark,
        lambda: RegressionExperiment(league).load(store, ["ridge"])["ridge"],
        lambda: quotable_slate(slate_form(*current_rosters(league, store))),
    )
    slate_predictions = materialize(
        score(slate, model, "prediction").select(
            *PLAYER_DAY_KEY, "player_id", "prediction"
        )
    )

    def parse_points_quotes(raw_quotes: DataFrame) -> DataFrame:
        valid_quotes = typed_quotes(raw_quotes.filter("market = 'points'")).filter(
            HAS_LINE
        )
        return valid_quotes.select(*pending_table.keys, "game_date", "line")

    def score_quotes(keyed_quotes: DataFrame) -> DataFrame:
        return (
            keyed_quotes.join(slate_predictions, list(PLAYER_DAY_KEY))
            .withColumn("side", pick_by_prediction("prediction", "line"))
            .select(*results_table.keys, "player_id", "line", "prediction", "side")
        )

    def process_batch(batch: DataFrame) -> None:
        quotes = batch.distinct()
        days = DayRange.spanning(batch)
        results_table.append(
            score_quotes(keyed_log(quotes, league.aliases, batch)), days
        )
        pending_table.append(
            anti_join(quotes.dropna(), results_table.read(days), results_table.keys),
            days,
        )

    results_table.create_like(
        score_quotes(league.keyed(parse_points_quotes(league.table("prop_quotes"))))
    )
    if pending_table.exists():
        slate_days = DayRange.spanning(slate_predictions)
        backfilled_quotes = materialize(
            score_quotes(keyed_log(pending_table.read(slate_days), league.aliases))
        )
        results_table.append(backfilled_quotes, slate_days)
        pending_table.upsert(pending_table.read().limit(0), remove=backfilled_quotes)
    pace.run(
        parse_points_quotes(pace.read(league, "prop_quotes")),
        store,
        "scored_quotes",
        process_batch,
    )
    return results_table.read()
