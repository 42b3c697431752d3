import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import jobs
from courtline.llm.count_min import MergedSketch, PartitionSketch, sketch_keys
from courtline.llm.repeated_windows import remove_repeated_windows
from tests.llm.corpus import (
    skewed_rows,
    make_df,
    to_sorted_tuples,
    edge_case_rows,
    stored,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    def nulls_last_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, float("inf")), nulls_last_key(doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, ngram in enumerate_ngrams(words)
            if min_doc_ids[ngram] < nulls_last_key(doc_id)
        ]
        removed = {pos + offset for pos in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def outcome(result):
    rows = result.collect()
    return to_sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in rows
    )


@pytest.mark.parametrize("block_bytes", [20_000, 2**23])
def test_edge_case_rows_match_brute_force(spark, block_bytes):
    result = remove_repeated_windows(
        make_df(spark, edge_case_rows()), block_bytes=block_bytes
    )
    assert outcome(result) == to_sorted_tuples(brute_force(edge_case_rows(), 13))


def test_duplicate_rows_across_blocks_match_brute_force(spark):
    result = remove_repeated_windows(make_df(spark, skewed_rows()), block_bytes=20_000)
    assert outcome(result) == to_sorted_tuples(brute_force(skewed_rows(), 13))


@pytest.mark.parametrize(("window", "max_fanout"), [(1, 99), (6, 99), (6, 2)])
def test_dense_duplicates_match_brute_force_regardless_of_hop_count(
    spark, window, max_fanout
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abcd", k=rng.randrange(40)))) for n in range(200)]
    result = remove_repeated_windows(make_df(spark, rows), window, 3000, max_fanout)
    assert outcome(result) == to_sorted_tuples(brute_force(rows, window))


def test_preserves_nulls_and_whitespace_in_retained_text(spark):
    rows = [(1, " a  b\tc\n"), (2, "x\n\ny a b c\nz  w"), (3, None)]
    result = (
        remove_repeated_windows(make_df(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a  b\tc\n", "x\n\ny z  w", None]
    assert [row.removed_spans for row in result] == [[], [(2, 5)], []]


def test_job_matches_brute_force(spark, twenty_teams):
    expected = [
        (*fields, sha256(" ".join(retained_words).encode()).hexdigest())
        for *fields, retained_words in brute_force(
            stored(twenty_teams, "documents", "doc_id", "text"), 13
        )
    ]
    result = jobs.substring_dedup(spark, twenty_teams)
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)


def test_job_scans_documents_once(spark, two_teams):
    result = jobs.substring_dedup(spark, two_teams).agg(F.sum("n_removed"))
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 50_000, np.uint64)
    keys = sketch_keys(rng.permutation(np.append(hashes, hashes[:5000])), shards=1)
    merged = MergedSketch(len(keys))
    for partition in np.split(keys, 10):
        merged.merge(PartitionSketch.of(partition))
    estimates = merged.estimate(sketch_keys(hashes, shards=1))
    assert estimates[:5000].min() >= 2
    assert estimates.min() == 1
    assert (estimates[5000:] > 1).mean() < 0.07
