"""Form features: the rolling mean, the season-to-date mean and their difference (momentum).

These operators expect one row per entity and game, with ``season_start_year`` and non-null stats.
By default, features use only earlier games to prevent target leakage. With ``include_current``,
they also include the current game and describe the entity's post-game form.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, zeroifnull

from courtline.functions.numbers import difference
from courtline.operators.columns import without_whole_stage_codegen
from courtline.operators.prior_means import mean_columns, prior_means
from courtline.operators.ranking import last_n_per_key
from courtline.operators.timeline import Timeline
from courtline.stats import GAME_ORDER, form_columns

RECENT_GAMES = 3
SEASON = "season_start_year"


def rolling_mean(
    games: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    include_current: bool = False,
) -> DataFrame:
    """Add ``<stat>_three_gm_avg``, a rolling mean across seasons; null with under three games."""
    frame = f"ROWS BETWEEN {RECENT_GAMES} PRECEDING AND 1 PRECEDING"
    if include_current:
        frame = f"ROWS {RECENT_GAMES - 1} PRECEDING"

    def add_means(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        window = local_timeline.over(frame)
        is_full = f"_games = {RECENT_GAMES}"
        means = {
            f"{stat}_three_gm_avg": expr(
                f"if({is_full}, sum({stat}) {window} / _games, null)"
            )
            for stat in stats
        }
        counted_df = df.withColumn("_games", expr(f"count(*) {window}"))
        return counted_df.withColumns(means).drop("_games")

    return timeline.with_neighbours(games, add_means, before=RECENT_GAMES)


def season_mean(
    games: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    include_current: bool = False,
) -> DataFrame:
    """Add the season-to-date mean ``<stat>_season`` and its game count, ``season_games``.

    The mean is null when the count is 0.
    """
    totals = {f"{stat}_season": stat for stat in stats}
    totals_df = timeline.with_running_sums(
        games, {**totals, "season_games": "1"}, [SEASON], include_current
    )
    means = {name: expr(f"{name} / season_games") for name in totals}
    return totals_df.withColumns({**means, "season_games": zeroifnull("season_games")})


def limited_season_mean(
    games: DataFrame, timeline: Timeline, stats: Sequence[str], lookback: int
) -> DataFrame:
    """Add ``<stat>_season`` as computed by a load limited to the previous ``lookback`` games.

    Only games from the same season as the most recent of those are averaged, so the first game of
    a season carries over the previous season's mean.
    """

    def add_means(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        window = local_timeline.over(
            f"ROWS {lookback - 1} PRECEDING", restart_on=[SEASON]
        )
        post_game = {f"{stat}_season": expr(f"avg({stat}) {window}") for stat in stats}
        pre_game = {
            name: expr(f"lag({name}) {local_timeline.over()}") for name in post_game
        }
        return df.withColumns(post_game).withColumns(pre_game)

    return timeline.with_neighbours(games, add_means, before=lookback)


def momentum(games: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Add ``<stat>_momentum``: season mean minus rolling mean, so positive means a recent drop."""
    return games.withColumns(
        {f"{s}_momentum": difference(f"{s}_season", f"{s}_three_gm_avg") for s in stats}
    )


def form_means(
    games: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    include_current: bool = False,
) -> DataFrame:
    """Add each stat's rolling and season means, which are null where there are too few games."""

    def add_means(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        df = rolling_mean(df, local_timeline, stats, include_current)
        return season_mean(df, local_timeline, stats, include_current)

    return timeline.apply(games, add_means)


def with_momentum_and_defaults(means_df: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Add momentum from each stat's two means, and fill nulls caused by too few games with 0."""
    features = form_columns(stats)
    codegen_barrier = {
        name: without_whole_stage_codegen(name) for name in features[-1:]
    }
    return momentum(means_df, stats).withColumns(codegen_barrier).fillna(0.0, features)


def form_features(
    games: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    include_current: bool = False,
) -> DataFrame:
    """Add all three form features for each stat, defaulting to 0 where there are too few games."""
    return with_momentum_and_defaults(
        form_means(games, timeline, stats, include_current), stats
    )


def limited_form_features(
    games: DataFrame, timeline: Timeline, stats: Sequence[str], lookback: int
) -> DataFrame:
    """Compute ``form_features`` using the season mean from ``limited_season_mean``."""

    def add_means(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        return rolling_mean(
            limited_season_mean(df, local_timeline, stats, lookback),
            local_timeline,
            stats,
        )

    means_df = timeline.with_neighbours(
        games, add_means, before=max(lookback, RECENT_GAMES)
    )
    return with_momentum_and_defaults(means_df, stats)


def current_form(games: DataFrame, entity: str, stats: Sequence[str]) -> DataFrame:
    """Return one row per entity with its form after its latest game, using only aggregations."""
    recent = (
        last_n_per_key(games, [entity], GAME_ORDER, RECENT_GAMES, "_rank")
        .groupBy(entity)
        .agg(
            expr("min_by(game_id, _rank) AS last_game_id"),
            expr("max(game_date) AS last_game_date"),
            expr(f"max({SEASON}) AS {SEASON}"),
            *(
                expr(
                    f"if(count(*) = {RECENT_GAMES}, avg({stat}), null) AS {stat}_three_gm_avg"
                )
                for stat in stats
            ),
        )
    )
    seasons = games.groupBy(entity, SEASON).agg(
        expr("count(*) AS season_games"),
        *(expr(f"avg({s}) AS {s}_season") for s in stats),
    )
    form = momentum(recent.join(seasons, [entity, SEASON]), stats).fillna(
        0.0, form_columns(stats)
    )
    return form.select(
        entity,
        "last_game_id",
        "last_game_date",
        SEASON,
        "season_games",
        *form_columns(stats),
    )


def form_between_games(
    games: DataFrame, timeline: Timeline, stats: Sequence[str]
) -> DataFrame:
    """Return the form after each game day's last game, valid until ``next_game_date``, if any."""

    def add_form(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        with_next_df = with_next_game(df, local_timeline, ["game_date"])
        return form_features(with_next_df, local_timeline, stats, include_current=True)

    return timeline.apply(games, add_form).filter("NOT next_game_date <=> game_date")


def form_before_game_day(
    games: DataFrame,
    timeline: Timeline,
    stats: Sequence[str],
    means_only: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``prior_game_id``, the latest game on an earlier date, and the form after that game.

    Both games of a double-header get the same values, and games on an entity's first day get nulls.
    ``means_only`` keeps rows a third narrower until ``with_momentum_and_defaults`` is applied.
    Spark cannot prune the input columns afterwards, so pass ``keep`` if only some are needed.
    """
    keep = games.columns if keep is None else keep

    def add_previous_form(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        post_game = (
            f"struct(game_id AS prior_game_id, {', '.join(mean_columns(stats))})"
        )
        return df.withColumn(
            "_previous", expr(f"lag({post_game}) {local_timeline.over()}")
        )

    def add_means(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        if not local_timeline.all_hot:
            return prior_means(df, local_timeline, stats, keep, RECENT_GAMES)
        form = form_means(df, local_timeline, stats, include_current=True)
        day_window = local_timeline.over(
            "ROWS UNBOUNDED PRECEDING", restart_on=[SEASON, "game_date"]
        )
        return (
            local_timeline.with_neighbours(form, add_previous_form, before=1)
            .withColumn("_prior", expr(f"nth_value(_previous, 1) {day_window}"))
            .selectExpr(*keep, "_prior.*")
        )

    means_df = timeline.apply(games, add_means)
    if means_only:
        return means_df
    features = (
        f"if(prior_game_id IS NULL, null, {c}) AS {c}" for c in form_columns(stats)
    )
    return with_momentum_and_defaults(means_df, stats).selectExpr(
        *keep, "prior_game_id", *features
    )


def drop_warmup_games(
    games: DataFrame, timeline: Timeline, among: str = "true"
) -> DataFrame:
    """Filter games by the SQL predicate ``among``, then drop the first three of each season."""
    numbered_df = timeline.with_running_sums(
        games, {"_game_number": f"int({among})"}, [SEASON]
    )
    return (
        numbered_df.filter(among)
        .filter(f"_game_number > {RECENT_GAMES}")
        .drop("_game_number")
    )


def with_next_game(
    games: DataFrame, timeline: Timeline, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the entity's next game, or null for its last game."""

    def add_lead_columns(df: DataFrame, local_timeline: Timeline) -> DataFrame:
        return df.selectExpr(
            "*", *(f"lead({c}) {local_timeline.over()} AS next_{c}" for c in columns)
        )

    return timeline.with_neighbours(games, add_lead_columns, after=1)


def packed_form(
    stats: Sequence[str], suffix: str = "", optional: bool = False
) -> list[Column]:
    """Pack each stat's three features into one array column, ``<stat>_form``, for compact output.

    With ``optional``, the array itself is null when all three features are null.
    """
    packed_cols = []
    for stat in stats:
        features = ", ".join(form_columns([stat], suffix))
        array_expr = f"array({features})"
        if optional:
            array_expr = f"if(coalesce({features}) IS NULL, null, {array_expr})"
        packed_cols.append(expr(f"{array_expr} AS {stat}_form{suffix}"))
    return packed_cols
