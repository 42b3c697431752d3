"""Backtests and baselines that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rint, when

from courtline.functions import betting
from courtline.functions.numbers import difference
from courtline.ml.ensembles import smoothed_outcome
from courtline.ml.logistic import LogisticProblem, fit_logistics
from courtline.ml.models import LinearModel
from courtline.operators import metrics
from courtline.operators.form import RECENT_GAMES, SEASON, rolling_mean, season_mean
from courtline.plans.games import join_same_day_result
from courtline.plans.league import League
from courtline.plans.quotes import (
    HAS_LINE,
    HAS_PRICES,
    latest_quote_per_day,
    filter_complete_quotes,
)
from courtline.plans.settlement import label_picks
from courtline.runtime.scratch import materialize, create_small_dataframe
from courtline.runtime.threads import run_concurrently
from courtline.sources.warehouse import Warehouse
from courtline.stats import BET_STATS, MARKET_STATS, QUOTE_KEY

EQUAL_WEIGHT_BLEND = LinearModel(("recent_mean", "season_mean"), (0.5, 0.5))
FORM_PREDICTORS = ("three_gm_avg", "season")


def _games_with_means(league: League) -> DataFrame:
    """Return played games with rolling and season means of the betting stats, null if missing."""
    games = rolling_mean(league.careers, league.player_timeline, BET_STATS)
    return season_mean(games, league.player_timeline, BET_STATS)


def _with_result_and_means(
    quotes: DataFrame, league: League, whole_log: bool = False
) -> DataFrame:
    mean_cols = [
        f"{stat}_{predictor}" for stat in BET_STATS for predictor in FORM_PREDICTORS
    ]
    games = league.keyed_games(_games_with_means(league))
    return join_same_day_result(
        quotes, games, [SEASON, *mean_cols], whole_log
    ).withColumns(
        {
            "recent_mean": betting.market_stat("_three_gm_avg"),
            "season_mean": betting.market_stat("_season"),
        }
    )


def form_vs_line_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest betting the three-game average against the closing line, by market and season."""
    league = League(spark, data_dir)
    quotes, *_ = run_concurrently(
        spark,
        league.quotes,
        lambda: league.player_timeline,
        lambda: league.game_spellings,
    )
    settled = _with_result_and_means(
        latest_quote_per_day(filter_complete_quotes(quotes)), league
    )
    recent_total = rint(col("recent_mean") * RECENT_GAMES)
    bets = settled.filter("recent_mean IS NOT NULL").withColumns(
        {
            "side": betting.pick_by_prediction(
                recent_total, col("line") * RECENT_GAMES
            ),
            "outcome": betting.over_outcome("line", "actual"),
        }
    )
    push_count = expr("count_if(actual = line) AS pushes")
    return metrics.flat_stake_results(bets, ["market", SEASON], push_count)


def blend_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's edge and side from an equal-weight blend of recent and season means."""
    league = League(spark, data_dir)
    quotes = league.quotes(distinct=True).filter(HAS_LINE)
    settled = _with_result_and_means(quotes, league, whole_log=True)
    return (
        EQUAL_WEIGHT_BLEND.predict(
            settled.dropna(subset=EQUAL_WEIGHT_BLEND.inputs), "blend"
        )
        .withColumn("edge", difference("blend", "line"))
        .withColumn("side", betting.pick_by_prediction("edge", lit(0.0)))
        .select(*QUOTE_KEY, "line", *EQUAL_WEIGHT_BLEND.inputs, "blend", "edge", "side")
    )


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the rolling mean, season mean and closing line baselines."""
    league = League(spark, data_dir)
    games = _games_with_means(league)
    estimate_structs = ", ".join(
        f"struct('{market}' AS market, '{predictor}' AS predictor, "
        f"double({stat}) AS actual, {stat}_{predictor} AS estimate)"
        for market, stat in MARKET_STATS.items()
        for predictor in FORM_PREDICTORS
    )
    form_estimates = games.selectExpr(
        SEASON, "season_games", f"inline(array({estimate_structs}))"
    )
    closing = latest_quote_per_day(league.quotes().filter(HAS_LINE))
    settled = join_same_day_result(
        closing, league.games_by_day(games), [SEASON, "season_games"]
    )
    line_estimates = settled.selectExpr(
        SEASON,
        "season_games",
        "market",
        "'line' AS predictor",
        "actual",
        "line AS estimate",
    )
    estimates = form_estimates.unionByName(line_estimates).filter(
        f"season_games >= {RECENT_GAMES}"
    )
    return metrics.regression_metrics(
        estimates, "estimate", "actual", by=["market", "predictor", SEASON]
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bets, accuracy, profit and score for six threshold pairs on logged probabilities."""
    league = League(spark, data_dir)
    labelled = _labelled_picks(league, f"proba IS NOT NULL AND {HAS_PRICES}")
    return metrics.sweep_thresholds(labelled, ["market"])


def _labelled_picks(league: League, condition: str) -> DataFrame:
    picks, games = run_concurrently(league.spark, league.picks, league.keyed_games)
    return label_picks(picks.filter(condition), games)


def best_strategy(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Select and store each market's best threshold pair for the logged probabilities."""
    table = Warehouse(spark, warehouse).logged_strategies
    table.replace(
        metrics.choose_strategy(threshold_backtest(spark, data_dir), ["market"])
    )
    return table.read()


def _labelled_probabilities(league: League) -> DataFrame:
    return _labelled_picks(league, "proba BETWEEN 0 AND 1").select(
        "market", "proba", "outcome"
    )


def probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with the observed Over rate in ten calibration bins."""
    return metrics.calibration_table(
        _labelled_probabilities(League(spark, data_dir)), ["market"]
    )


def recalibrate_logged_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid calibration (Platt scaling) to each market's logged probabilities."""
    picks = materialize(_labelled_probabilities(League(spark, data_dir)))
    market_counts = (
        picks.groupBy("market")
        .agg(count("*"), F.sum("outcome"), expr("min(proba) < max(proba) AS varies"))
        .filter("varies")
        .drop("varies")
        .collect()
    )
    targets = (
        when(
            col("market") == market,
            smoothed_outcome(pick_count - over_count, over_count),
        )
        for market, pick_count, over_count in market_counts
    )
    fits = fit_logistics(
        picks, [LogisticProblem(["proba"], target) for target in targets], penalty=0.0
    )
    return create_small_dataframe(
        spark,
        [
            (*row, *fit.model.coefficients, fit.model.intercept, fit.mean_loss)
            for row, fit in zip(market_counts, fits)
        ],
        "market string, picks long, overs long, slope double, intercept double, log_loss double",
    )
