"""Streaming updates to each player's form features as stat lines arrive."""

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.form import current_form
from courtline.operators.joins import having_keys
from courtline.plans.games import mark_played, filter_played
from courtline.plans.league import League
from courtline.sources.warehouse import Warehouse
from courtline.stats import BET_STATS, PLAYER_GAME_KEY
from courtline.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    filter_newer_than_stored,
)

TRACKED_STATS = ("mins", *BET_STATS)


def stream_player_form(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain each player's form as of their latest game, handling late data and corrections."""
    league = League(spark, data_dir)
    store = Warehouse(spark, warehouse)
    lines_table = store.live_form_lines
    form_table = store.live_form
    lines_stream = mark_played(pace.read(league, "player_games")).select(
        *PLAYER_GAME_KEY, "game_date", *TRACKED_STATS, "played", "loaded_at"
    )

    def compute_form(stored_lines: DataFrame) -> DataFrame:
        return current_form(filter_played(stored_lines), "player_id", TRACKED_STATS)

    lines_table.create_like(lines_stream)
    form_table.create_like(compute_form(lines_table.read()))

    def process_batch(batch: DataFrame) -> None:
        lines_table.upsert(filter_newer_than_stored(lines_table, batch, ["loaded_at"]))
        player_ids = batch.select("player_id")
        player_lines = having_keys(
            lines_table.read(near=player_ids), player_ids, ["player_id"]
        )
        form_table.replace_groups(player_ids, compute_form(player_lines))

    pace.run(lines_stream, store, "player_form", process_batch)
    return form_table.read()
