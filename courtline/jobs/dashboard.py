"""Jobs that build the dashboard tables. ``day`` defaults to the latest date with picks.

If a warehouse is given, they read the picks and games that the daily jobs stored there.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from courtline.days import EMPTY_DAY_RANGE, DayRange
from courtline.functions.betting import is_bet
from courtline.functions.display import as_percent, decimal_to_minutes, resize_image_url
from courtline.operators.form import RECENT_GAMES
from courtline.operators.joins import having_keys
from courtline.operators.ranking import first_per_key, last_n_per_key
from courtline.plans.games import GAME_SIDE_KEY, game_sides
from courtline.plans.league import League, FeatureTableLeague
from courtline.plans.settlement import board
from courtline.runtime.scratch import materialize, create_small_dataframe
from courtline.sources.warehouse import Warehouse
from courtline.stats import GAME_ORDER, PLAYER_GAME_KEY


class _DayContext:
    """League data and picks as of the dashboard date."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str | None,
        day: date | None,
    ):
        self.store = Warehouse(spark, warehouse)
        self.league = FeatureTableLeague.of(League(spark, data_dir), self.store)
        self.today = DayRange.single(day or self._latest())

    def picks(self, market: str | None = None) -> DataFrame:
        return self.league.picks(market, self.today, self.store)

    @cached_property
    def players_with_bets(self) -> DataFrame:
        return (
            self.picks()
            .filter(is_bet("recommendation"))
            .select("player_key")
            .distinct()
        )

    def recent_games(self, num_games: int) -> DataFrame:
        """Return the last ``num_games`` games this season for each player with a bet.

        A correction may change a record's date or player name. Candidate keys are therefore taken
        from all loaded versions first, and the filter is reapplied to their current versions.
        """
        league = self.league

        def filter_games(df: DataFrame) -> DataFrame:
            season_games = df.filter(self.today.from_season_start().covers("game_date"))
            return having_keys(
                league.keyed(season_games), self.players_with_bets, ["player_key"]
            )

        keys = materialize(
            filter_games(league.table("player_games")).select(*PLAYER_GAME_KEY)
        )
        scoped_league = league.narrowed(
            player_games=keys, team_games=keys.select("game_id")
        )
        teams = game_sides(scoped_league.team_lines).select(
            *GAME_SIDE_KEY, "team_name", "matchup"
        )
        games = filter_games(scoped_league.played).join(teams, list(GAME_SIDE_KEY))
        return last_n_per_key(games, ["player_id"], GAME_ORDER, num_games, "game_rank")

    def _latest(self) -> date:
        table = self.store.picks
        days = (
            DayRange.spanning(table.read(), "quote_ts")
            if table.exists()
            else EMPTY_DAY_RANGE
        )
        if days.is_empty:
            days = DayRange.spanning(self.league.table("pick_log"), "quote_ts")
        return days.last


def picks_board(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    day: date | None = None,
    player: str | None = None,
    market: str | None = None,
) -> DataFrame:
    """Return the day's recommended bets, one per player and market, with line and prices."""
    context = _DayContext(spark, data_dir, warehouse, day)
    picks = context.picks(market)
    if player is not None:
        keys = context.league.keyed(
            create_small_dataframe(spark, [(player,)], "player string")
        )
        picks = having_keys(picks, keys, ["player_key"])
    return board(picks)


def recent_form(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the last three games this season for each player with a bet on the given day."""
    games = _DayContext(spark, data_dir, warehouse, day).recent_games(RECENT_GAMES)
    return games.select(
        *(
            "player_id",
            "game_rank",
            "player_key",
            "game_date",
            "team",
            "team_name",
            "matchup",
        ),
        decimal_to_minutes("mins").alias("mins"),
        *("pts", "reb", "ast"),
        *("fgm", "fga", as_percent("fg_pct").alias("fg_percent")),
        *(
            "fgthree_m",
            "fgthree_a",
            as_percent("fgthree__pct").alias("fgthree_percent"),
        ),
        *("ftm", "fta", as_percent("ft_pct").alias("ft_percent")),
        "plus_minus",
    )


def player_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the image, team, logo and matchup for each player with a bet on the given day."""
    context = _DayContext(spark, data_dir, warehouse, day)
    league = context.league
    today = context.today
    players = context.players_with_bets
    teams = first_per_key(context.recent_games(1), ["player_key"], ["player_id"])
    images = (
        league.keyed(league.table("player_images"), "players")
        .groupBy("player_key")
        .agg(F.min("images").alias("image"))
    )
    logos = (
        league.table("team_logos")
        .groupBy(expr("teams AS team"))
        .agg(F.min("images").alias("logo"))
    )
    games = first_per_key(
        league.schedule.filter(today.covers("game_date")),
        ["team"],
        ["opponent", "home"],
    ).selectExpr(
        "team", "concat(team, if(home = 1, ' vs ', ' @ '), opponent) AS next_game"
    )
    team_details = (
        teams.select("player_key", "team", "team_name")
        .join(logos, "team", "left")
        .join(games, "team", "left")
    )
    return (
        players.join(team_details, "player_key", "left")
        .join(images, "player_key", "left")
        .select(
            "player_key",
            "team",
            "team_name",
            resize_image_url("image").alias("image"),
            expr("coalesce(logo, '') AS logo"),
            "next_game",
        )
    )
