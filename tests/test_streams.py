"""Test that streams reach the same final state regardless of row order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from courtline.sources.warehouse import Warehouse
from courtline.streaming.form import stream_player_form
from courtline.streaming.quotes import stream_closing_quotes, stream_score_quotes
from courtline.streaming.runner import TriggerConfig
from courtline.streaming.settlement import stream_settle_picks
from tests.checks import collect_sorted_tuples
from tests.tables import (
    parse_timestamp,
    write_input_file,
    make_player_game,
    make_quote,
    write_input_tables,
)

# Job name -> (source tables, last table written by each micro-batch).
STREAMS = {
    "stream_box_score_ingest": (["box_payloads"], "live_box_versions"),
    "stream_odds_ingest": (["odds_payloads"], "live_book_quotes"),
    "stream_closing_quotes": (["prop_quotes"], "live_closing"),
    "stream_hourly_quote_activity": (["prop_quotes"], "live_activity"),
    "stream_player_form": (["player_games"], "live_form"),
    "stream_settle_picks": (["pick_log", "player_games"], "live_result_lines"),
}


def split_into_random_thirds(table: pa.Table) -> list[pa.Table]:
    shuffled_indices = np.random.default_rng(4).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    landing_dir = write_input_tables(
        tmp_path / "in", prop_quotes=[make_quote("A B", "2026-01-01T10:00", "9")]
    )
    run_stream = partial(stream_closing_quotes, spark, landing_dir, warehouse=warehouse)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_stream, pace=TriggerConfig(interval="1 second"))
        while not spark.streams.active:
            assert not future.done(), future.exception()
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_file(
                landing_dir,
                "prop_quotes",
                [make_quote("a b", "2026-01-01T11:00", "10.5")],
            )
            # A micro-batch already listing files can miss the new file; the next one picks it up.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "player_key", "line") == [
        ("a b", 10.5)
    ]


@pytest.mark.parametrize("job", [stream_player_form, stream_settle_picks])
def test_single_player_batch_reads_only_one_bucket(spark, tmp_path, warehouse, job):
    player_games = [
        make_player_game("01", player_id, "2026-01-01", 20) for player_id in range(60)
    ]
    landing_dir = write_input_tables(tmp_path / "in", player_games=player_games)
    job(spark, landing_dir, warehouse=warehouse)
    files = Path(warehouse).rglob("stored_bucket=*/*.parquet")
    other_bucket_files = [
        f for f in files if 7 not in pq.ParquetFile(f).read()["player_id"].to_pylist()
    ]
    assert len(other_bucket_files) > 20
    for file in other_bucket_files:
        file.write_bytes(b"corrupted on purpose, so that any read of this bucket fails")
    write_input_file(
        landing_dir,
        "player_games",
        [player_games[7] | {"pts": 3, "loaded_at": parse_timestamp("2026-02-01")}],
    )
    job(spark, landing_dir, warehouse=warehouse)
    store = Warehouse(spark, warehouse)
    state_table = (
        store.live_form_lines if job is stream_player_form else store.live_result_lines
    )
    assert collect_sorted_tuples(
        state_table.read(near=spark.sql("SELECT 7L AS player_id")), "pts"
    ) == [(3,)]


def test_retracting_only_game_removes_player_form(spark, tmp_path, warehouse):
    player_games = [
        make_player_game("01", player_id, "2026-01-01", 20) for player_id in (1, 2)
    ]
    landing_dir = write_input_tables(tmp_path / "in", player_games=player_games)
    assert stream_player_form(spark, landing_dir, warehouse=warehouse).count() == 2
    write_input_file(
        landing_dir,
        "player_games",
        [player_games[0] | {"mins": "", "loaded_at": parse_timestamp("2026-02-01")}],
    )
    assert collect_sorted_tuples(
        stream_player_form(spark, landing_dir, warehouse=warehouse), "player_id"
    ) == [(2,)]
