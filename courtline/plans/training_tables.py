"""Build the regression and labelled training tables without leakage from the target game."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, log1p

from courtline.days import DayRange
from courtline.functions.betting import over_outcome
from courtline.functions.numbers import difference
from courtline.operators.form import (
    with_momentum_and_defaults,
    drop_warmup_games,
    form_before_game_day,
    form_features,
)
from courtline.operators.joins import having_keys, anti_join
from courtline.operators.ranking import latest_per_key
from courtline.operators.splits import ChronologicalIndex, ordered_split
from courtline.operators.timeline import Timeline, repartition_by_key
from courtline.plans.games import GAME_SIDE_KEY, join_same_day_result, opponent_lines
from courtline.plans.league import League
from courtline.plans.quotes import filter_complete_quotes, quote_order
from courtline.runtime.scratch import materialize
from courtline.runtime.threads import run_concurrently
from courtline.stats import (
    BET_STATS,
    FORM_INPUTS,
    MARKET_STATS,
    OPPONENT_STATS,
    PLAYER_DAY_KEY,
    PLAYER_DAY_ORDER,
    PLAYER_GAME_KEY,
    PLAYER_GAME_ORDER,
    PLAYER_STATS,
    QUOTE_INPUTS,
    REGRESSOR_STATS,
    form_columns,
)


def opponent_form(league: League) -> DataFrame:
    """Return the opponent's pre-game form features for each game and team code."""
    team_form = form_features(
        league.team_histories, league.team_timeline, OPPONENT_STATS
    )
    return opponent_lines(team_form, form_columns(OPPONENT_STATS))


def regression_table(league: League) -> DataFrame:
    """Return played games with player and opponent form, market stats, a weight and a ``split``.

    Games without an opponent and each season's warm-up games are excluded. The table is
    materialized, because every fit reads it several times.
    """
    return _with_weights_and_split(_regression_rows(league))


def _regression_rows(league: League) -> DataFrame:
    def compute_form_after_warmup(rows: DataFrame, timeline: Timeline) -> DataFrame:
        form = form_features(rows, timeline, REGRESSOR_STATS)
        return drop_warmup_games(form, timeline, among="opponent_id IS NOT NULL")

    opponent_features, _ = run_concurrently(
        league.spark, lambda: opponent_form(league), lambda: league.player_timeline
    )
    joined = league.careers_with(opponent_features, GAME_SIDE_KEY)
    columns = [*PLAYER_GAME_KEY, "game_date", "opponent_id", *BET_STATS, *FORM_INPUTS]
    return materialize(
        league.player_timeline.apply(joined, compute_form_after_warmup).selectExpr(
            columns
        )
    )


def _with_weights_and_split(games: DataFrame) -> DataFrame:
    time_index = ChronologicalIndex(games, PLAYER_GAME_ORDER)
    weighted = with_time_decay_weights(games, max(time_index.days, default=None))
    return weighted.withColumn("split", ordered_split(time_index))


def with_time_decay_weights(games: DataFrame, reference_date: date | None) -> DataFrame:
    """Add ``days_ago`` relative to ``reference_date`` and a weight that decays slowly from 1."""
    return games.withColumn(
        "days_ago", datediff(lit(reference_date), "game_date")
    ).withColumn("time_decay_weight", 1 / (1 + log1p("days_ago")))


def labelled_table(
    league: League,
    market: str = "points",
    stats: Sequence[str] = PLAYER_STATS,
    sized_by_rows: bool = False,
) -> DataFrame:
    """Return each day's last complete quote with its ``outcome``, pre-game form and a ``split``.

    ``stats`` must include the market's stat. The table is materialized, because every fit reads it
    several times. With few stats, set ``sized_by_rows`` to size join partitions by row count:
    narrow rows compress so well that a task sized by bytes would sort millions of them.
    """
    return _split_by_day(_labelled_rows(league, market, stats, sized_by_rows))


def _labelled_rows(
    league: League,
    market: str,
    stats: Sequence[str] = PLAYER_STATS,
    sized_by_rows: bool = False,
) -> DataFrame:
    quotes, careers, _ = run_concurrently(
        league.spark,
        lambda: league.quotes(market),
        lambda: league.careers,
        lambda: league.game_spellings,
    )
    # Games with a null player key cannot match a quote, but still count towards the player's form.
    games = form_before_game_day(
        league.keyed_games(careers, "left"),
        league.player_timeline,
        stats,
        means_only=True,
        keep=[*PLAYER_DAY_KEY, *PLAYER_GAME_KEY, "team", *BET_STATS],
    ).filter("player_key IS NOT NULL")
    # With one market, both sides are aggregated by player and day, so the join needs no shuffle.
    closing = latest_per_key(
        filter_complete_quotes(quotes), PLAYER_DAY_KEY, quote_order(quotes)
    )
    mean_cols = [name for name in form_columns(stats) if name in games.columns]
    game_cols = [*PLAYER_GAME_KEY, "team", "prior_game_id", *mean_cols]
    num_partitions = league.player_timeline.tasks if sized_by_rows else None
    join_inputs = (
        repartition_by_key(df, PLAYER_DAY_KEY, num_partitions)
        for df in (closing, games)
    )
    settled = join_same_day_result(*join_inputs, game_cols)
    labelled = with_momentum_and_defaults(
        settled.filter("prior_game_id IS NOT NULL"), stats
    ).withColumns(
        {
            "outcome": over_outcome("line", "actual"),
            "edge": difference(f"{MARKET_STATS[market]}_season", "line"),
        }
    )
    id_cols = [*PLAYER_DAY_KEY, *PLAYER_GAME_KEY, "team", "prior_game_id", "quote_ts"]
    return materialize(
        labelled.select(*id_cols, *QUOTE_INPUTS, *form_columns(stats), "outcome")
    )


def _split_by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "split", ordered_split(ChronologicalIndex(rows, PLAYER_DAY_ORDER))
    )


class TrainingHistory:
    """Point-in-time training tables for one market, for any cutoff day up to ``last_day``.

    Form features only look backwards, so they are computed once and filtered by date for earlier
    cutoffs. The league must hold one row per player or team and game, as the stored tables do.
    """

    def __init__(self, league: League, market: str, last_day: date):
        self._league, self._last_day = league, last_day
        latest = self.league(last_day)
        self._team_games = latest.table("team_games")
        self._games, self._quotes = run_concurrently(
            league.spark,
            lambda: _regression_rows(latest),
            lambda: _labelled_rows(latest, market),
        )

    def league(self, day: date) -> League:
        """Return the league restricted to games before ``day``."""
        return self._league.dated(DayRange.before(day))

    def labelled_table(self, day: date) -> DataFrame:
        """Return the ``labelled_table`` for games before ``day``."""
        return _split_by_day(self._quotes.filter(col("game_date") < day))

    def regression_table(self, day: date) -> DataFrame:
        """Return the ``regression_table`` for games before ``day``.

        A game's team row may be dated later than its player rows, and so be unavailable at the
        cutoff. Affected players are recomputed, since such a game counts towards their warm-up.
        """
        games = self._games.filter(col("game_date") < day)
        if day < self._last_day:
            snapshot = self.league(day)
            future_games = self._team_games.filter(col("game_date") >= day)
            affected_games = having_keys(
                snapshot.table("player_games"), future_games, ["game_id"]
            )
            players = materialize(affected_games.select("player_id").distinct())
            if not players.isEmpty():
                recomputed = _regression_rows(snapshot.narrowed(player_games=players))
                games = materialize(
                    anti_join(games, players, ["player_id"]).unionByName(recomputed)
                )
        return _with_weights_and_split(games)
