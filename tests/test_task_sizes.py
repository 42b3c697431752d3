"""Test that rows sorted or hashed per task stay bounded regardless of shuffle partition config."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from courtline.jobs.backtests import baseline_regression_metrics
from courtline.jobs.datasets import split_leakage_audit
from courtline.jobs.players import next_game_links
from courtline.jobs.quotes import line_movement
from courtline.operators.joins import having_keys
from courtline.plans import training_tables
from courtline.plans.league import League
from courtline.runtime.scratch import materialize
from courtline.stats import PLAYER_DAY_KEY, PLAYER_GAME_KEY
from courtline.streaming import quotes as live_quotes
from tests.checks import assert_same_rows, settings
from tests.tables import make_player_game, make_quote, write_input_tables

PLAYERS, ROWS_PER_TASK = 1000, 10
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def wide_league(tmp_path_factory) -> str:
    player_games = [make_player_game("01", p, "2026-01-05", 10) for p in range(PLAYERS)]
    quotes = [
        make_quote(f"Player {p}", "2026-01-05T10:00", "9.5") for p in range(PLAYERS)
    ]
    input_dir = tmp_path_factory.mktemp("wide")
    return write_input_tables(
        input_dir, player_games=player_games, prop_quotes=quotes + quotes[:5]
    )


@pytest.fixture
def cramped(spark, monkeypatch):
    monkeypatch.setattr("courtline.operators.timeline.ROWS_PER_TASK", ROWS_PER_TASK)
    session = spark.newSession()
    with settings(session, SINGLE_PARTITION_CONF):
        yield session


def get_max_partition_size(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_career_partitions_are_sized_by_row_count(cramped, wide_league):
    league = League(cramped, wide_league)
    assert get_max_partition_size(league.careers) <= 3 * ROWS_PER_TASK
    assert_same_rows(league.careers, league.played)


def test_name_join_partitions_are_sized_by_quote_count(cramped, wide_league):
    assert (
        get_max_partition_size(League(cramped, wide_league).quotes())
        <= 3 * ROWS_PER_TASK
    )


def test_line_movement_deduplicates_without_hashing_every_quote(
    spark, wide_league, capsys
):
    movement_df = line_movement(spark, wide_league)
    movement_df.explain()
    assert "functions=[]" not in capsys.readouterr().out
    assert [row.quotes for row in movement_df.collect()] == [1] * PLAYERS


def test_hourly_activity_is_aggregated_before_join(spark, wide_league, monkeypatch):
    join_input_counts = []

    def having_keys_spy(df, other_df, join_keys):
        join_input_counts.append(df.count())
        return having_keys(df, other_df, join_keys)

    monkeypatch.setattr(live_quotes, "having_keys", having_keys_spy)
    (activity,) = live_quotes.stream_hourly_quote_activity(spark, wide_league).collect()
    assert (activity.quotes, activity.players, join_input_counts) == (
        PLAYERS,
        PLAYERS,
        [1],
    )


def test_large_log_is_repartitioned_even_with_broadcast_name_join(cramped, wide_league):
    cramped.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert (
        get_max_partition_size(League(cramped, wide_league).quotes())
        <= 3 * ROWS_PER_TASK
    )


def test_deduplication_reuses_name_join_partitioning(cramped, wide_league, capsys):
    league = League(cramped, wide_league)
    deduplicated_df = league.quotes(distinct=True)
    deduplicated_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert_same_rows(deduplicated_df, league.quotes().distinct())


def get_shuffle_partition_counts(plan: str, keys) -> list[int]:
    """Return the partition count of each shuffle on exactly these keys, in top-down plan order."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)
    ]


def test_baseline_line_join_partitions_are_sized_by_row_count(
    cramped, wide_league, capsys
):
    baseline_regression_metrics(cramped, wide_league).explain()
    assert set(
        get_shuffle_partition_counts(capsys.readouterr().out, PLAYER_DAY_KEY)
    ) == {PLAYERS // ROWS_PER_TASK}


def test_game_line_join_partitions_are_sized_by_row_count(cramped, wide_league, capsys):
    links_df = next_game_links(cramped, wide_league)
    links_df.explain()
    assert set(
        get_shuffle_partition_counts(capsys.readouterr().out, PLAYER_GAME_KEY)
    ) == {PLAYERS // ROWS_PER_TASK}
    assert [row.line for row in links_df.collect()] == [9.5] * PLAYERS


def test_leakage_audit_join_partitions_are_sized_by_row_count(
    cramped, wide_league, capsys, monkeypatch
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(training_tables, "materialize", explain_and_materialize)
    split_leakage_audit(cramped, wide_league)
    assert (
        get_shuffle_partition_counts(capsys.readouterr().out, PLAYER_DAY_KEY).count(
            PLAYERS // ROWS_PER_TASK
        )
        == 2
    )


def test_careers_join_prunes_unused_columns_before_shuffle(
    cramped, wide_league, capsys
):
    league = League(cramped, wide_league)
    details_df = league.table("player_games").selectExpr(
        *PLAYER_GAME_KEY, "1 AS detail"
    )
    league.careers_with(details_df, PLAYER_GAME_KEY).select("pts", "detail").explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any("blk#" in columns for columns in exchange_inputs)
