"""Column expressions for bet selection, settlement and payouts.

Prices are American odds: +120 wins 120 on a stake of 100, and -120 requires 120 to win 100.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, log1p, rint, try_divide, when

from courtline.functions import ColumnOrName, as_column
from courtline.stats import MARKET_STATS

OVER = "Over"
UNDER = "Under"
NO_BET = "No Bet Recommendation"

STAKE = 100
STAKE_CENTS = 100 * STAKE

# Strategy score weights for ROI (in percent), profit (in thousands) and log bet volume.
ROI_WEIGHT = 0.1
PROFIT_WEIGHT = 0.5
VOLUME_WEIGHT = 0.4


def market_stat(suffix: str = "") -> Column:
    """Select the stat that the row's ``market`` is settled on, or null for unknown markets.

    A suffix such as ``_season`` selects the corresponding feature column instead.
    """
    cases = " ".join(
        f"WHEN '{market}' THEN {s}{suffix}" for market, s in MARKET_STATS.items()
    )
    return expr(f"CASE market {cases} END")


def is_bet(recommendation: ColumnOrName) -> Column:
    return as_column(recommendation).isin(OVER, UNDER)


def settle(line: ColumnOrName, actual: ColumnOrName, push: str) -> Column:
    """Return the winning side, or the side given by ``push`` if the result equals the line.

    Training and backtests settle a push as Under; the outcome table settles it as Over.
    """
    if push not in (OVER, UNDER):
        raise ValueError(f"a push goes to {OVER} or {UNDER}, not {push!r}")
    line, actual = as_column(line), as_column(actual)
    return (
        when(actual > line, OVER).when(actual < line, UNDER).when(actual == line, push)
    )


def encode_side(side: ColumnOrName) -> Column:
    """Encode Over as 1, Under as 0 and anything else as null."""
    side = as_column(side)
    return when(side == OVER, 1).when(side == UNDER, 0)


def over_outcome(line: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the classification label: 1 if the result exceeds the line, else 0."""
    return (as_column(actual) > as_column(line)).cast("int")


def pick_by_prediction(prediction: ColumnOrName, line: ColumnOrName) -> Column:
    """Pick Over if the prediction is strictly above the line, else Under."""
    return settle(line, prediction, push=UNDER)


def pick_by_probability(
    proba: ColumnOrName,
    over_pct: ColumnOrName,
    under_pct: ColumnOrName,
    inclusive: bool,
) -> Column:
    """Pick Over above ``over_pct``, Under below ``under_pct``, and no bet in between.

    Thresholds are integer percentages. They are inclusive in backtests and exclusive in live picks.
    """
    proba = as_column(proba)
    high = as_column(over_pct) / 100
    low = as_column(under_pct) / 100
    is_over, is_under = (
        (proba >= high, proba <= low) if inclusive else (proba > high, proba < low)
    )
    return when(is_over, OVER).when(is_under, UNDER).otherwise(NO_BET)


def price_for_side(side: ColumnOrName) -> Column:
    """Select ``over_price`` if the side is Over, else ``under_price``."""
    return when(as_column(side) == OVER, col("over_price")).otherwise(
        col("under_price")
    )


def profit_flat_stake(won: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the profit in cents on a flat stake of 100, rounding winnings half to even."""
    price = as_column(price).cast("long")
    favourite_winnings = rint(try_divide(lit(STAKE_CENTS * 100), -price)).cast("long")
    winnings = when(price > 0, price * 100).otherwise(favourite_winnings)
    return when(as_column(won), winnings).otherwise(-STAKE_CENTS)


def profit_to_win(won: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the profit from betting to win 100 at negative odds, or staking 100 otherwise."""
    won = as_column(won)
    price = as_column(price).cast("long")
    favourite_profit = when(won, STAKE).otherwise(price)
    underdog_profit = when(won, price).otherwise(-STAKE)
    return when(price < 0, favourite_profit).otherwise(underdog_profit)


def bet_risk(price: ColumnOrName) -> Column:
    """Return the denominator of the tracked ROI: the ``profit_to_win`` of a winning bet."""
    return profit_to_win(lit(True), price)


def strategy_score(
    roi: ColumnOrName, profit: ColumnOrName, bet_count: ColumnOrName
) -> Column:
    """Compute a weighted sum of ROI, profit and log bet volume for ranking strategies."""
    return (
        ROI_WEIGHT * as_column(roi)
        + PROFIT_WEIGHT * as_column(profit) / 1000
        + VOLUME_WEIGHT * log1p(bet_count)
    )
