"""Streaming bet settlement. Picks and box scores may arrive in either order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtline.days import DayRange
from courtline.functions.betting import is_bet
from courtline.jobs.settlement import record_accuracy
from courtline.operators.joins import having_keys, anti_join
from courtline.plans.games import mark_played
from courtline.plans.league import League
from courtline.plans.names import with_player_key
from courtline.plans.quotes import HAS_LINE, with_game_date
from courtline.plans.settlement import OUTCOME_COLUMNS, settle_picks
from courtline.runtime.scratch import cached
from courtline.runtime.threads import run_concurrently
from courtline.sources.table import Table
from courtline.sources.warehouse import Warehouse
from courtline.stats import (
    BET_STATS,
    MARKET_PLAYER_DAY_KEY,
    PLAYER_DAY_KEY,
    PLAYER_GAME_KEY,
    QUOTE_ORDER,
)
from courtline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    filter_newer_than_stored,
)

BET_COLUMNS = (*MARKET_PLAYER_DAY_KEY, *QUOTE_ORDER, "line", "recommendation", "proba")
LINE_COLUMNS = (*PLAYER_GAME_KEY, *PLAYER_DAY_KEY, *BET_STATS, "played", "loaded_at")


def stream_settle_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain bet outcomes and daily accuracy, updating them for newer bets and corrected games.

    Both inputs are unioned into one stream so that a single writer sees every bet and stat line.
    """
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    picks = (
        pace.read(league, "pick_log").filter(HAS_LINE).filter(is_bet("recommendation"))
    )
    bets = with_game_date(league.keyed(picks)).select(*BET_COLUMNS)
    player_games = mark_played(pace.read(league, "player_games"))
    lines = with_player_key(player_games, league.aliases).select(*LINE_COLUMNS)

    store.live_bets.create_like(bets)
    store.live_result_lines.create_like(lines)
    store.live_day_lines.create_like(lines)
    store.live_outcomes.create_like(
        _settle_bets(store.live_bets.read(), store.live_day_lines.read())
    )

    combined_stream = bets.unionByName(lines, allowMissingColumns=True)
    pace.run(
        combined_stream, store, "settlement", lambda batch: _settle_batch(store, batch)
    )
    return store.live_outcomes.read()


def _settle_bets(bets: DataFrame, lines: DataFrame) -> DataFrame:
    return settle_picks(bets, lines.filter("played")).select(*OUTCOME_COLUMNS)


def _settle_batch(store: Warehouse, batch: DataFrame) -> None:
    """Recompute outcomes for every player key and date affected by the batch.

    A correction can change a stat line's player key or date, so the old key is recomputed too.
    The old key is lost once the line is overwritten, so bets and lines are written last.
    Lines are stored both by player and by date, so a batch reads only its own players and dates.
    """
    bets_table = store.live_bets
    lines_table = store.live_result_lines
    day_lines_table = store.live_day_lines
    batch_bets = batch.filter("market IS NOT NULL").select(*BET_COLUMNS)
    batch_lines = batch.filter("game_id IS NOT NULL").select(*LINE_COLUMNS)
    with (
        cached(
            filter_newer_than_stored(
                bets_table, batch_bets, QUOTE_ORDER, DayRange.spanning(batch_bets)
            )
        ) as new_bets,
        cached(
            filter_newer_than_stored(lines_table, batch_lines, ["loaded_at"])
        ) as new_lines,
        cached(
            having_keys(lines_table.read(near=new_lines), new_lines, lines_table.keys)
        ) as replaced_lines,
    ):
        affected_keys = (
            new_bets.select(*PLAYER_DAY_KEY)
            .union(new_lines.select(*PLAYER_DAY_KEY))
            .union(replaced_lines.select(*PLAYER_DAY_KEY))
        )
        days = DayRange.spanning(affected_keys)

        def merge_changes(
            table: Table, changes: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            existing_df = having_keys(table.read(days), affected_keys, PLAYER_DAY_KEY)
            return anti_join(existing_df, changes, keys).unionByName(changes)

        outcomes = _settle_bets(
            merge_changes(bets_table, new_bets, bets_table.keys),
            merge_changes(day_lines_table, new_lines, lines_table.keys),
        )
        store.live_outcomes.replace_groups(affected_keys, outcomes, days)
        record_accuracy(store.live_outcomes, store.live_accuracy, days)
        day_lines_table.upsert(
            new_lines.filter("played"), remove=replaced_lines.filter("played")
        )
        run_concurrently(
            store.spark,
            lambda: bets_table.upsert(new_bets),
            lambda: lines_table.upsert(new_lines),
        )
