"""Jobs for training tables, train/test splits, scaling, leakage audits and feature ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtline.functions.numbers import minutes_to_decimal
from courtline.ml import selection
from courtline.ml.learners import LABEL
from courtline.operators import splits
from courtline.operators.audits import audit_split
from courtline.operators.form import SEASON, packed_form
from courtline.operators.information import mutual_information, rank_features
from courtline.operators.scaling import impute_mean, standardize
from courtline.plans.league import League
from courtline.plans.quotes import HAS_LINE, IS_COMPLETE, typed_quotes
from courtline.plans.training_tables import labelled_table, regression_table
from courtline.runtime.reporting import log, report_counts
from courtline.runtime.scratch import materialize, create_small_dataframe
from courtline.runtime.threads import run_concurrently
from courtline.sources.table import export_csv
from courtline.sources.warehouse import Warehouse
from courtline.stats import (
    CLASSIFIER_INPUTS,
    FORM_INPUTS,
    OPPONENT_STATS,
    PLAYER_DAY_KEY,
    PLAYER_GAME_KEY,
    PLAYER_GAME_ORDER,
    PLAYER_STATS,
    QUOTE_INPUTS,
    REGRESSOR_STATS,
)


def regression_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table for predicting points.

    Includes player and opponent form features, time decay weights and a chronological split.
    """
    league = League(spark, data_dir)
    table, raw_count, distinct_count = run_concurrently(
        spark,
        lambda: regression_table(league),
        league.table("player_games").count,
        league.table("player_games").select(*PLAYER_GAME_KEY).distinct().count,
    )
    log.info(
        "player lines: %d loaded, %d without repeats, %d kept",
        raw_count,
        distinct_count,
        table.count(),
    )
    return table.select(
        *PLAYER_GAME_KEY,
        "game_date",
        "opponent_id",
        "pts",
        *packed_form(REGRESSOR_STATS),
        *packed_form(OPPONENT_STATS, "_opponent"),
        "days_ago",
        "time_decay_weight",
        "split",
    )


def labelled_odds_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    market: str = "points",
) -> DataFrame:
    """Build the classifier's table of closing quotes, labels and prior form; export it as CSV."""
    league = League(spark, data_dir)
    invalid_quotes = (
        typed_quotes(league.table("prop_quotes").filter(col("market") == market))
        .filter(f"NOT ({IS_COMPLETE})")
        .selectExpr(f"if({HAS_LINE}, 'price', 'line') AS unreadable")
    )
    table, _ = run_concurrently(
        spark,
        lambda: labelled_table(league, market),
        lambda: report_counts(
            "quotes with an unreadable part", invalid_quotes, "unreadable"
        ),
    )
    export_dir = export_csv(
        table, Warehouse(spark, warehouse).export_path(f"labelled_{market}")
    )
    log.info("exported the labelled table to %s", export_dir)
    return table.select(
        *PLAYER_DAY_KEY,
        *PLAYER_GAME_KEY,
        "prior_game_id",
        "quote_ts",
        *QUOTE_INPUTS,
        *packed_form(PLAYER_STATS),
        LABEL,
        "split",
    )


def _load_played_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        League(spark, data_dir).played.select(*PLAYER_GAME_KEY, "game_date")
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number played games chronologically and split them 80/20, both by row and by whole day."""
    return splits.numbered_split(
        _load_played_game_keys(spark, data_dir), PLAYER_GAME_ORDER
    )


def seeded_holdout_split(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SEED
) -> DataFrame:
    """Split played games 80/20 into train and test sets using a reproducible random holdout."""
    split = splits.split_label(~splits.random_holdout(PLAYER_GAME_KEY, seed=seed))
    return League(spark, data_dir).played.select(
        *PLAYER_GAME_KEY, SEASON, split.alias("split")
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds, each training on all games before its test block."""
    games = _load_played_game_keys(spark, data_dir)
    windows = splits.expanding_windows(
        splits.ChronologicalIndex(games, PLAYER_GAME_ORDER)
    )
    return splits.with_fold_roles(games, windows).select(
        "fold", *PLAYER_GAME_KEY, "role"
    )


def impute_stat_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing player stats with training set means instead of dropping incomplete rows."""
    player_games = materialize(
        League(spark, data_dir)
        .player_lines.withColumn("mins", minutes_to_decimal("mins"))
        .dropna(subset=["game_date", "mins"])
        .select(*PLAYER_GAME_ORDER, *PLAYER_STATS)
    )
    split = splits.ordered_split(
        splits.ChronologicalIndex(player_games, PLAYER_GAME_ORDER)
    )
    table = player_games.select(*PLAYER_GAME_KEY, split.alias("split"), *PLAYER_STATS)
    return impute_mean(table, PLAYER_STATS, fit_on=splits.train_rows(table))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the classifier's features to z-scores using training set statistics only."""
    table = labelled_table(League(spark, data_dir))
    scaled = standardize(table, CLASSIFIER_INPUTS, fit_on=splits.train_rows(table))
    return scaled.select(
        *PLAYER_DAY_KEY, "split", *QUOTE_INPUTS, *packed_form(PLAYER_STATS)
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the classifier's splits for temporal overlap, shared rows and label drift."""
    table = labelled_table(League(spark, data_dir), stats=["pts"], sized_by_rows=True)
    return audit_split(table, PLAYER_GAME_KEY, LABEL)


def mutual_info_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score form features by mutual information with points and flag those above the threshold."""
    train = splits.train_rows(regression_table(League(spark, data_dir)))
    scores = mutual_information(train, FORM_INPUTS, "pts")
    return create_small_dataframe(
        spark,
        [
            (name, score, score > selection.MIN_MUTUAL_INFORMATION)
            for name, score in scores.items()
        ],
        "feature string, mutual_info double, selected boolean",
    )


def mutual_info_over_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classifier's candidate features by mutual information with the label."""
    train = splits.train_rows(labelled_table(League(spark, data_dir)))
    scores = mutual_information(train, CLASSIFIER_INPUTS, LABEL)
    return create_small_dataframe(
        spark,
        [
            (name, scores[name], rank, rank <= selection.CLASSIFIER_INPUT_COUNT)
            for rank, name in enumerate(rank_features(scores), start=1)
        ],
        "feature string, mutual_info double, feature_rank int, selected boolean",
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag selected features whose mutual information with the test labels suggests leakage."""
    table = labelled_table(League(spark, data_dir))
    features = selection.select_classifier_inputs(splits.train_rows(table))
    scores = mutual_information(splits.holdout_rows(table), features, LABEL)
    return create_small_dataframe(
        spark,
        [
            (name, score, score > selection.LEAKAGE_LIMIT)
            for name, score in scores.items()
        ],
        "feature string, mutual_info double, flagged boolean",
    )
