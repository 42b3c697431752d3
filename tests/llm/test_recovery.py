"""Shuffle output recomputed after executor loss must be consistent with the surviving output."""

import pytest
from pyspark.sql.functions import lit

from courtline.llm import bpe
from courtline.llm.jobs import load_encoder
from courtline.llm.mixing import mix_sources
from courtline.llm.repeated_bytes import remove_repeated_bytes
from courtline.llm.repeated_windows import remove_repeated_windows
from courtline.llm.simhash import drop_near_duplicates
from tests.llm.corpus import skewed_rows, make_df, to_sorted_tuples

OPERATORS = {
    "windows": lambda docs: remove_repeated_windows(docs, block_bytes=40_000),
    "bytes": lambda docs: remove_repeated_bytes(docs, block_bytes=40_000, max_fanout=3),
    "tokens": lambda docs: bpe.encode(docs, load_encoder(), block_bytes=40_000),
    "mixing": lambda docs: mix_sources(docs.withColumn("source", lit("web"))),
    "simhash": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_output_loss(spark, name):
    scala_sc = spark.sparkContext._jsc.sc()
    tracker = scala_sc.env().mapOutputTracker()
    result = OPERATORS[name](make_df(spark, skewed_rows()))
    first_shuffle_id = scala_sc.newShuffleId()
    expected = to_sorted_tuples(result.collect())
    shuffle_ids = list(
        filter(
            tracker.containsShuffle, range(first_shuffle_id, scala_sc.newShuffleId())
        )
    )

    n_recomputed = 0
    for lost_ids in [*([shuffle_id] for shuffle_id in shuffle_ids), shuffle_ids]:
        for shuffle_id in lost_ids:
            tracker.unregisterAllMapAndMergeOutput(shuffle_id)
        assert not any(map(tracker.getNumAvailableOutputs, lost_ids))
        assert to_sorted_tuples(result.collect()) == expected
        n_recomputed += sum(map(tracker.getNumAvailableOutputs, lost_ids))
    assert n_recomputed
