"""Test parsing of edge-case payloads against hand-written expected results."""

import logging
from courtline.jobs import quality
from courtline.jobs.quotes import bookmaker_best_prices
from tests.checks import collect_sorted_tuples
from tests.odd_league import TODAY
from tests.tables import parse_timestamp, make_payload, write_input_tables


def test_json_with_trailing_content_is_quarantined_as_malformed(spark, tmp_path):
    # These payload bodies are intentionally malformed.
    bodies = [
        '{"bookmakers":[]}, "error": {"code":500}',
        '"error","code":500',
        '{"bookmakers":[]},"seal":1}',
        '1,"body":{"bookmakers":[]}',
    ]
    payloads = [
        make_payload(str(n), TODAY, TODAY, body, feed="odds")
        for n, body in enumerate(bodies)
    ]
    quarantine_df = quality.payload_quarantine(
        spark, write_input_tables(tmp_path, odds_payloads=payloads)
    )
    assert collect_sorted_tuples(quarantine_df, "reason") == [("malformed",)] * len(
        bodies
    )
