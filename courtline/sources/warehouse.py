"""The catalogue of tables and artifacts that the jobs write."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from courtline.runtime.files import Folder
from courtline.runtime.scratch import create_scratch_dir
from courtline.sources.odds import EVENT_QUOTE_KEY
from courtline.sources.payloads import FETCH_KEY
from courtline.sources.table import Table
from courtline.stats import (
    MARKET_PLAYER_DAY_KEY,
    PLAYER_GAME_KEY,
    QUOTE_KEY,
    TEAM_GAME_KEY,
)

MARKET_DAY_KEY = ("market", "game_date")
MARKET_PLAYER_QUOTE_DAY_KEY = ("market", "player_key", "quote_day")


class Warehouse:
    """The tables, models and streaming checkpoints under one root directory.

    Without a ``root``, a temporary warehouse is created on shared scratch storage and deleted when
    the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_dir(spark)).rstrip("/")
        self.tables: dict[str, Table] = {}
        table = self._declare

        self.player_games = table("player_games", PLAYER_GAME_KEY, "game_date")
        self.team_games = table("team_games", TEAM_GAME_KEY, "game_date")
        self.player_features = table("player_features", PLAYER_GAME_KEY, "game_date")
        self.team_features = table("team_features", TEAM_GAME_KEY, "game_date")
        self.schedule = table("schedule", ("team", "game_date", "opponent", "home"))

        self.quotes = table("quotes", EVENT_QUOTE_KEY, "quote_ts")
        self.quote_archive = table("quote_archive", EVENT_QUOTE_KEY, "quote_ts")
        self.clean_quotes = table("clean_quotes", QUOTE_KEY, "quote_day")

        self.model_metrics = table("model_metrics", ("market", "model"))
        self.sweeps = table("sweeps", ("market", "model", "over_pct"))
        self.strategies = table("strategies", ("market",))
        self.logged_strategies = table("logged_strategies", ("market",))

        self.predictions = table("predictions", EVENT_QUOTE_KEY, "quote_ts")
        self.picks = table("picks", EVENT_QUOTE_KEY, "quote_ts")
        self.unscored_players = table(
            "unscored_players", MARKET_PLAYER_DAY_KEY, "game_date"
        )
        self.boards = table("boards", MARKET_PLAYER_DAY_KEY, "game_date")
        self.outcomes = table("outcomes", MARKET_PLAYER_DAY_KEY, "game_date")
        self.accuracy = table("accuracy", MARKET_DAY_KEY, "game_date")
        self.returns = table("returns", MARKET_DAY_KEY, "game_date")

        self.quarantine = table("quarantine", ("source_table", *FETCH_KEY))
        self.complete_player_columns = table("complete_player_columns", PLAYER_GAME_KEY)
        self.complete_team_columns = table("complete_team_columns", TEAM_GAME_KEY)

        self.live_box_versions = table("live_box_versions", ("payload_id",))
        self.live_player_games = table(
            "live_player_games", PLAYER_GAME_KEY, "game_date"
        )
        self.live_book_quotes = table(
            "live_book_quotes", (*EVENT_QUOTE_KEY, "bookmaker"), "quote_ts"
        )
        self.live_closing = table(
            "live_closing", MARKET_PLAYER_QUOTE_DAY_KEY, "quote_day"
        )
        self.live_seen_quotes = table("live_seen_quotes", QUOTE_KEY, "quote_ts")
        self.live_activity = table("live_activity", ("market", "hour_start"))
        self.live_predictions = table(
            "live_predictions", ("player", "quote_ts"), "quote_ts"
        )
        self.live_waiting_quotes = table(
            "live_waiting_quotes", ("player", "quote_ts"), "quote_ts"
        )
        self.live_form_lines = table(
            "live_form_lines", PLAYER_GAME_KEY, bucket_key="player_id"
        )
        self.live_form = table("live_form", ("player_id",), bucket_key="player_id")
        self.live_result_lines = table(
            "live_result_lines", PLAYER_GAME_KEY, bucket_key="player_id"
        )
        self.live_day_lines = table(
            "live_day_lines", (*PLAYER_GAME_KEY, "game_date"), "game_date"
        )
        self.live_bets = table("live_bets", MARKET_PLAYER_DAY_KEY, "game_date")
        self.live_outcomes = table("live_outcomes", MARKET_PLAYER_DAY_KEY, "game_date")
        self.live_accuracy = table("live_accuracy", MARKET_DAY_KEY, "game_date")
        self.live_box_quarantine = table("live_box_quarantine", FETCH_KEY)
        self.live_odds_quarantine = table("live_odds_quarantine", FETCH_KEY)

    def model_path(self, market: str, name: str) -> str:
        return f"{self.root}/models/{market}/{name}"

    def training_run(self, market: str, day: date) -> Warehouse:
        """Return the warehouse for a scheduled retraining run's models, metrics and threshold sweep."""
        return Warehouse(self.spark, f"{self.root}/training_runs/{market}/{day}")

    def training_days(self, market: str) -> list[date]:
        runs_dir = Folder(self.spark, f"{self.root}/training_runs/{market}")
        return sorted(map(date.fromisoformat, runs_dir.names()))

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def _declare(
        self,
        name: str,
        keys: Sequence[str],
        date_column: str | None = None,
        bucket_key: str | None = None,
    ) -> Table:
        path = f"{self.root}/tables/{name}"
        self.tables[name] = Table(self.spark, path, keys, date_column, bucket_key)
        return self.tables[name]
