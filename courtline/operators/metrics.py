"""Evaluation metrics for predictions and betting strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    try_divide,
    var_pop,
)

from courtline.functions import ColumnOrName, as_column, betting
from courtline.operators.ranking import first_per_key

# Confidence thresholds (Over, Under) as integer percentages, from narrowest to widest.
THRESHOLD_PAIRS = ((55, 45), (60, 40), (65, 35), (70, 30), (75, 25), (80, 20))
MIN_BETS = 25


def mean_squared_error(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    return avg(F.pow(as_column(prediction) - as_column(target), 2))


def r_squared(prediction: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute R-squared as 1 - MSE / target variance, or null if the target is constant."""
    return 1 - try_divide(mean_squared_error(prediction, target), var_pop(target))


def regression_metrics(
    scored_df: DataFrame, prediction: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``games``, ``mse`` and ``r2`` per group, ignoring null predictions and targets."""
    return (
        scored_df.dropna(subset=[prediction, target])
        .groupBy(*by)
        .agg(
            count("*").alias("games"),
            mean_squared_error(prediction, target).alias("mse"),
            r_squared(prediction, target).alias("r2"),
        )
    )


def flat_stake_results(
    bets_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the results of staking 100 on each row's ``side``, using prices and ``outcome``."""
    is_win = betting.encode_side("side") == col("outcome")
    priced_df = bets_df.withColumns(
        {"won": is_win, "price": betting.price_for_side("side")}
    )
    totals_df = priced_df.groupBy(*by).agg(
        count("*").alias("bets"),
        count_if("won").alias("wins"),
        *extra_aggs,
        F.sum(betting.profit_flat_stake("won", "price")).alias("profit_cents"),
    )
    return totals_df.withColumns(
        {
            "accuracy": col("wins") / col("bets"),
            "roi": 100 * col("profit_cents") / (col("bets") * betting.STAKE_CENTS),
        }
    )


def sweep_thresholds(
    scored_df: DataFrame,
    by: Sequence[str],
    pairs: Sequence[tuple[int, int]] = THRESHOLD_PAIRS,
    min_bets: int = MIN_BETS,
) -> DataFrame:
    """Backtest every threshold pair in one pass over rows with ``proba``, prices and ``outcome``.

    Pairs with fewer than ``min_bets`` bets are excluded because the sample is too small.
    """
    grid = ", ".join(
        f"struct({over} AS over_pct, {under} AS under_pct)" for over, under in pairs
    )
    side = betting.pick_by_probability("proba", "over_pct", "under_pct", inclusive=True)
    bets_df = (
        scored_df.selectExpr("*", f"inline(array({grid}))")
        .withColumn("side", side)
        .filter(betting.is_bet("side"))
    )
    keys = [*by, "over_pct", "under_pct"]
    score = betting.strategy_score("roi", col("profit_cents") / 100, "bets")
    return (
        flat_stake_results(bets_df, keys)
        .filter(col("bets") >= min_bets)
        .select(
            *keys,
            "bets",
            "wins",
            "accuracy",
            "profit_cents",
            "roi",
            score.alias("score"),
        )
    )


def choose_strategy(
    df: DataFrame, by: Sequence[str], tiebreakers: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return each group's highest-scoring sweep result, with the number of ``candidates``.

    Ties are broken by ``tiebreakers``, then in favour of the narrower threshold pair.
    """
    counted_df = df.withColumn(
        "candidates", count("*").over(Window.partitionBy(*by)).cast("int")
    )
    return first_per_key(counted_df, by, [desc("score"), *tiebreakers, "over_pct"])


def calibration_table(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the observed rate of ``outcome`` = 1 and the Brier score per ``proba`` bin."""
    bin_index = least(floor(num_bins * col("proba")), lit(num_bins - 1)).cast("int")
    return scored_df.groupBy(*by, bin_index.alias("bin")).agg(
        count("*").alias("picks"),
        avg("proba").alias("mean_proba"),
        avg("outcome").alias("over_rate"),
        mean_squared_error("proba", "outcome").alias("brier"),
    )
