"""Shared constants: box-score stats, markets, key columns and model feature names."""

from collections.abc import Iterable

PLAYER_STATS = (
    "mins",
    "fgm",
    "fga",
    "fg_pct",
    "fgthree_m",
    "fgthree_a",
    "fgthree__pct",
    "ftm",
    "fta",
    "ft_pct",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)
TEAM_STATS = tuple("tov" if stat == "turnovers" else stat for stat in PLAYER_STATS)
FRACTIONAL_STATS = ("fg_pct", "fgthree__pct", "ft_pct", "plus_minus")

# The stat on which each market is settled.
MARKET_STATS = {
    "points": "pts",
    "rebounds": "reb",
    "assists": "ast",
    "threes_made": "fgthree_m",
}
BET_STATS = tuple(MARKET_STATS.values())

PLAYER_GAME_KEY = ("game_id", "player_id")
TEAM_GAME_KEY = ("game_id", "team_id")
PLAYER_DAY_KEY = ("player_key", "game_date")
MARKET_PLAYER_DAY_KEY = ("market", *PLAYER_DAY_KEY)
QUOTE_KEY = ("player", "market", "quote_ts")

GAME_ORDER = ("game_date", "game_id")
PLAYER_GAME_ORDER = (*GAME_ORDER, "player_id")
PLAYER_DAY_ORDER = ("game_date", "player_key")
QUOTE_ORDER = ("quote_ts", "player")

FORM_KINDS = ("three_gm_avg", "season", "momentum")


def form_columns(stats: Iterable[str], suffix: str = "") -> list[str]:
    """Return the three form feature names for each stat, e.g. ``pts_season_opponent``."""
    return [f"{stat}_{kind}{suffix}" for stat in stats for kind in FORM_KINDS]


# The player and opponent stats whose form features are inputs to the regressors.
REGRESSOR_STATS = tuple(
    s for s in PLAYER_STATS if s not in ("oreb", "dreb", "stl", "blk")
)
OPPONENT_STATS = ("pts", "fga", "fg_pct", "fgthree_a", "fta", "reb", "plus_minus")

FORM_INPUTS = (
    *form_columns(REGRESSOR_STATS),
    *form_columns(OPPONENT_STATS, "_opponent"),
)
BOOSTED_INPUTS = (*FORM_INPUTS, "days_ago")
QUOTE_INPUTS = ("line", "over_price", "under_price", "edge")
CLASSIFIER_INPUTS = (*QUOTE_INPUTS, *form_columns(PLAYER_STATS))
