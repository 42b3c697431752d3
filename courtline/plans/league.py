"""Access to a directory of input tables and the derived views shared by most jobs."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtline.days import ALL_DAYS, DayRange
from courtline.operators.joins import having_keys, anti_join, lookup
from courtline.operators.timeline import Timeline, repartition_by_key
from courtline.plans import games, names, quotes
from courtline.plans.features import PLAYERS, TEAMS
from courtline.plans.schedule import latest_page_rows, scheduled_games
from courtline.runtime.scratch import materialize
from courtline.sources.inputs import read_table
from courtline.sources.payloads import JsonFeed
from courtline.sources.warehouse import MARKET_DAY_KEY, Warehouse
from courtline.stats import PLAYER_DAY_KEY


class League:
    """The input tables under ``data_dir``. Any table can be overridden by passing a DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str, **tables: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @property
    def aliases(self) -> DataFrame:
        return self.table("name_aliases")

    def keyed(self, df: DataFrame, name_col: str = "player") -> DataFrame:
        """Add ``player_key`` and drop rows without one. Intended for streams and small inputs."""
        return names.with_valid_player_key(df, self.aliases, name_col)

    def keyed_games(self, df: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Join ``player_key`` to input of any size derived from ``careers``; default ``played``."""
        if df is None:
            return names.join_player_keys(self.played, self.game_spellings, how=how)
        is_partitioned = self.player_timeline.hot_keys is None
        return names.join_player_keys(df, self.game_spellings, is_partitioned, how)

    def games_by_day(self, df: DataFrame) -> DataFrame:
        """Return ``keyed_games`` in bounded partitions that a join on name and day can reuse."""
        return repartition_by_key(
            self.keyed_games(df), PLAYER_DAY_KEY, self.player_timeline.tasks
        )

    @cached_property
    def game_spellings(self) -> DataFrame:
        """Lookup table from each player's name variants in ``player_games`` to ``player_key``."""
        return names.build_player_key_lookup(self.table("player_games"), self.aliases)

    def narrowed(self, **key_dfs: DataFrame) -> Self:
        """Return a league with the named tables filtered to the given keys before any shuffle.

        All versions of a key are retained, so its latest row is the same as in the full table.
        Pass materialized keys so that Spark knows their size and can broadcast them if they fit.
        """
        subset = {
            name: having_keys(self.table(name), k, k.columns)
            for name, k in key_dfs.items()
        }
        return type(self)(self.spark, self.data_dir, **{**self._tables, **subset})

    def dated(self, days: DayRange) -> Self:
        """Return a league with only the raw player and team rows dated within ``days``."""
        in_range = days.covers("game_date")
        subset = {
            name: self.table(name).filter(in_range)
            for name in ("player_games", "team_games")
        }
        return type(self)(self.spark, self.data_dir, **{**self._tables, **subset})

    def within(self, days: DayRange) -> Self:
        """Return a league with only the games that have a raw player row dated within ``days``."""
        in_range_df = self.table("player_games").filter(days.covers("game_date"))
        game_ids_df = materialize(in_range_df.select("game_id").distinct())
        return self.narrowed(player_games=game_ids_df, team_games=game_ids_df)

    def fetches(
        self, feed: JsonFeed, days: DayRange = ALL_DAYS, on: str = "game_date"
    ) -> DataFrame:
        """Parse the feed's payloads whose ``on`` column falls within ``days``."""
        return feed.parse(self.table(feed.table).filter(days.covers(on)))

    def deciding_fetches(
        self, feed: JsonFeed, days: DayRange, same_id: bool = False
    ) -> DataFrame:
        """Parse the payloads for ``days`` and any fetched since, which may change a game's date.

        With ``same_id``, later fetches are included only if they have the same ``payload_id``.
        """
        payloads_df = self.table(feed.table)
        if days != ALL_DAYS:
            in_range_df = payloads_df.filter(days.covers("game_date"))
            fetch_range = DayRange.spanning(in_range_df, "fetched_at")
            since_first_fetch = (
                fetch_range if fetch_range.is_empty else DayRange(fetch_range.first)
            )
            payloads_df = payloads_df.filter(since_first_fetch.covers("fetched_at"))
            if same_id:
                payloads_df = having_keys(payloads_df, in_range_df, ["payload_id"])
        return feed.parse(payloads_df)

    @cached_property
    def player_lines(self) -> DataFrame:
        """The latest stat line per player and game, including benched and incomplete ones."""
        return games.latest_player_lines(self.table("player_games"))

    @cached_property
    def played(self) -> DataFrame:
        """The latest stat lines of players who played."""
        return games.played_games(self.table("player_games"))

    @cached_property
    def team_lines(self) -> DataFrame:
        """The latest stat line per team and game."""
        return games.latest_team_lines(self.table("team_games"))

    @cached_property
    def player_timeline(self) -> Timeline:
        return PLAYERS.timeline(self.table("player_games"))

    @cached_property
    def team_timeline(self) -> Timeline:
        return TEAMS.timeline(self.table("team_games"))

    @cached_property
    def careers(self) -> DataFrame:
        """``played``, partitioned for windows over ``player_timeline``."""
        return games.played_games(self.table("player_games"), self.player_timeline)

    def careers_with(self, details_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``careers`` with ``details_df`` left-joined before the window shuffle."""
        timeline = self.player_timeline
        if timeline.hot_keys is not None:
            return lookup(self.played, details_df, keys, "left")
        # mark_played reads every stat. Run it first so unused columns are pruned before the join.
        flagged_df = games.mark_played(self.table("player_games"))
        return games.latest_played_games(
            flagged_df.join(details_df, list(keys), "left"), timeline
        )

    @cached_property
    def team_histories(self) -> DataFrame:
        """``team_lines`` with null stats as 0, partitioned for windows over ``team_timeline``."""
        raw_df = self.team_timeline.gather(self.table("team_games"))
        return TEAMS.tidy(games.latest_team_lines(raw_df))

    @cached_property
    def schedule(self) -> DataFrame:
        """The games on each team's latest schedule pages."""
        page_rows_df = latest_page_rows(self.table("schedule_pages"), self.aliases)
        return scheduled_games(page_rows_df, self.aliases)

    def quotes(
        self,
        market: str | None = None,
        days: DayRange = ALL_DAYS,
        distinct: bool = False,
        zone: str = "UTC",
    ) -> DataFrame:
        """Return typed quotes that have a player key, deduplicated only if ``distinct`` is set."""
        log_df = self._log("prop_quotes", market, days)
        typed_df = quotes.typed_quotes(log_df, zone)
        if not distinct:
            return names.keyed_log(typed_df, self.aliases, log_df)
        keyed_df = names.keyed_log(log_df, self.aliases, distinct=True)
        return quotes.typed_quotes(keyed_df, zone).select(
            *typed_df.columns, "player_key"
        )

    def picks(
        self,
        market: str | None = None,
        days: DayRange = ALL_DAYS,
        store: Warehouse | None = None,
    ) -> DataFrame:
        """Return picks that have a betting line and a player key, including duplicates.

        Picks that scoring wrote to ``store`` replace the logged picks for the same market and day.
        """
        log_df = quotes.with_game_date(
            self._log("pick_log", market, days).filter(quotes.HAS_LINE)
        )
        if store and store.picks.exists():
            stored_df = quotes.with_game_date(store.picks.read(days)).select(
                *log_df.columns, "event_id"
            )
            stored_df = (
                stored_df.filter(col("market") == market) if market else stored_df
            )
            unmatched_df = anti_join(log_df, stored_df, MARKET_DAY_KEY)
            log_df = stored_df.unionByName(unmatched_df, allowMissingColumns=True)
        return names.keyed_log(log_df, self.aliases)

    def _log(self, table_name: str, market: str | None, days: DayRange) -> DataFrame:
        log_df = self.table(table_name).filter(days.covers("quote_ts"))
        return log_df.filter(col("market") == market) if market else log_df


class FeatureTableLeague(League):
    """A league backed by the feature tables, which hold deduplicated, typed played games."""

    @classmethod
    def of(cls, league: League, store: Warehouse) -> League:
        """Build a league from the daily load's feature tables, or return ``league`` if missing."""
        if not (store.player_features.exists() and store.team_features.exists()):
            return league
        return cls(
            league.spark,
            league.data_dir,
            player_games=store.player_features.read().select(*PLAYERS.game_columns),
            team_games=store.team_features.read().select(*TEAMS.game_columns),
        )

    @property
    def played(self) -> DataFrame:
        return self.table("player_games")

    @property
    def team_lines(self) -> DataFrame:
        return self.table("team_games")

    careers = played
    team_histories = team_lines
