"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from courtline.jobs import backtests, players, quotes
from courtline.operators.form import form_features
from tests.checks import settings
from tests.tables import (
    parse_timestamp,
    make_player_game,
    make_quote,
    write_input_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_scan_stage_plans(plan: str, table_name: str) -> list[str]:
    """Return the plan fragment between each scan of the table and the nearest Exchange above it."""
    scans = re.finditer(rf"FileScan.*/{table_name}\.parquet.*", plan)
    return [plan[: scan.end()].rpartition("Exchange")[2] for scan in scans]


def test_aqe_skew_join_splits_hot_player_key(spark, tmp_path, plan_of):
    player_games = [
        make_player_game(f"0{n}", p, f"2026-01-0{n}", 10)
        for n in range(1, 6)
        for p in range(200)
    ]
    prop_quotes = [
        make_quote(f"Player {p}", "2026-01-05T10:00", "9.5") for p in range(200)
    ]
    prop_quotes += [
        prop_quotes[0] | {"quote_ts": parse_timestamp(f"2026-01-05T11:00:00.{n:06}")}
        for n in range(20_000)
    ]
    skew_join_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, skew_join_conf):
        edges_df = backtests.blend_edge(
            spark,
            write_input_tables(
                tmp_path, player_games=player_games, prop_quotes=prop_quotes
            ),
        )
        assert len(edges_df.collect()) == len(prop_quotes)
        assert re.search(
            r"SortMergeJoin\(skew=true\) \[player_key#\d+, game_date", plan_of(edges_df)
        )
