"""Test that a skewed player name is spread across partitions when joining logs to player keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from courtline.plans.league import League
from courtline.plans.names import keyed_log, with_player_key
from courtline.streaming import quotes as live_quotes
from tests.checks import assert_same_rows, run_reference_sql, settings
from tests.tables import parse_timestamp, make_quote, write_input_tables

HOT_KEY_QUOTE_COUNT = 2000
SMALL_PARTITIONS_CONF = {
    "spark.courtline.maxRowsPerKey": 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def star_league(tmp_path_factory) -> str:
    quotes = [make_quote(f"Player {p}", "2026-01-05T10:00", "9.5") for p in range(50)]
    for player, count in (
        ("Player 0", HOT_KEY_QUOTE_COUNT),
        ("PLAYER 0", 150),
        (None, 150),
        (" ", 150),
    ):
        timestamps = (
            parse_timestamp(f"2026-01-05T11:00:00.{n:06}") for n in range(count)
        )
        quotes += [quotes[0] | {"player": player, "quote_ts": ts} for ts in timestamps]
    return write_input_tables(
        tmp_path_factory.mktemp("star"), prop_quotes=quotes + quotes[:60]
    )


def get_max_partition_size(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_hot_key_quotes_are_spread_across_partitions(spark, star_league):
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert (
            get_max_partition_size(League(spark, star_league).quotes())
            < HOT_KEY_QUOTE_COUNT / 2
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_name_join_matches_unsalted_join(spark, star_league, how):
    league = League(spark, star_league)
    quotes_df = league.table("prop_quotes")
    expected_df = (
        league.keyed(quotes_df)
        if how == "inner"
        else with_player_key(quotes_df, league.aliases)
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_same_rows(keyed_log(quotes_df, league.aliases, how=how), expected_df)


@pytest.mark.parametrize(
    "name", ["stream_closing_quotes", "stream_hourly_quote_activity"]
)
def test_micro_batch_spreads_hot_key_across_partitions(
    spark, star_league, monkeypatch, name
):
    max_partition_sizes = []

    def keyed_log_spy(*args):
        keyed_df = keyed_log(*args)
        max_partition_sizes.append(get_max_partition_size(keyed_df))
        return keyed_df

    monkeypatch.setattr(live_quotes, "keyed_log", keyed_log_spy)
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_same_rows(
            getattr(live_quotes, name)(spark, star_league),
            run_reference_sql(name, star_league),
        )
    assert 0 < max(max_partition_sizes) < HOT_KEY_QUOTE_COUNT / 2
