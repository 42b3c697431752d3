"""Full backfills and incremental updates of the player and team feature tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtline.days import DayRange
from courtline.functions.dates import season_label
from courtline.functions.names import plain_name
from courtline.operators.form import RECENT_GAMES, SEASON, form_features, packed_form
from courtline.operators.joins import having_keys
from courtline.operators.ranking import last_n_per_key
from courtline.operators.timeline import Timeline
from courtline.plans.games import with_season
from courtline.stats import GAME_ORDER, PLAYER_STATS, TEAM_STATS, form_columns


@dataclass(frozen=True)
class FeatureSet:
    """A feature table definition: entity key, descriptive columns, stats and cleaning function."""

    entity: str
    labels: Sequence[str]
    stats: Sequence[str]
    tidy: Callable[[DataFrame], DataFrame]

    @property
    def game_columns(self) -> list[str]:
        return ["game_id", self.entity, *self.labels, SEASON, *self.stats]

    def timeline(self, df: DataFrame) -> Timeline:
        return Timeline.measure(df, [self.entity], [SEASON, *GAME_ORDER])

    def backfill(self, games_df: DataFrame, timeline: Timeline) -> DataFrame:
        """Compute point-in-time features for every game, using only data available before it."""
        features_df = form_features(self.tidy(games_df), timeline, self.stats)
        return features_df.select(*self.game_columns, *form_columns(self.stats))

    def extend(
        self,
        new_df: DataFrame,
        days: DayRange,
        read_history: Callable[[DayRange], DataFrame],
    ) -> DataFrame:
        """Incrementally compute features for the new games in ``days``, matching a full backfill.

        ``read_history`` returns the stored rows for a date range. Only entities with a new game
        are recomputed, using the affected seasons and the last three games before those seasons.
        """
        season_range = days.from_season_start()

        def read_stored_games(days: DayRange) -> DataFrame:
            return having_keys(
                read_history(days).select(*self.game_columns), new_df, [self.entity]
            )

        prior_df = read_stored_games(DayRange.before(season_range.first))
        lookback_df = last_n_per_key(
            prior_df, [self.entity], GAME_ORDER, RECENT_GAMES, "_rank"
        )
        history_df = read_stored_games(season_range).unionByName(
            lookback_df.drop("_rank")
        )
        games_df = history_df.selectExpr("*", "false AS is_new").unionByName(
            self.tidy(new_df).selectExpr(*self.game_columns, "true AS is_new")
        )
        keys_df = (
            read_history(season_range)
            .select(self.entity)
            .union(new_df.select(self.entity))
        )
        features_df = form_features(games_df, self.timeline(keys_df), self.stats)
        return features_df.filter("is_new").select(
            *self.game_columns, *form_columns(self.stats)
        )

    def packed(self, features_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Pack each stat's three features into one array column."""
        return features_df.select(
            *self.game_columns, *packed_form(self.stats), *extra_cols
        )


def _clean_player_games(played: DataFrame) -> DataFrame:
    return played.withColumns(
        {"player": plain_name("player"), "season": season_label(SEASON)}
    )


def _clean_team_games(lines: DataFrame) -> DataFrame:
    return with_season(lines.fillna(0, TEAM_STATS))


PLAYERS = FeatureSet(
    "player_id",
    ("player", "team", "game_date", "season"),
    PLAYER_STATS,
    _clean_player_games,
)
TEAMS = FeatureSet(
    "team_id",
    ("team", "team_name", "game_date", "matchup", "wl"),
    TEAM_STATS,
    _clean_team_games,
)
