from collections import Counter
from math import exp, factorial

import numpy as np
import pytest

from courtline.llm import jobs
from courtline.llm.mixing import mix_sources, poisson_cdf, repetition_rates
from tests.llm.corpus import make_df, edge_case_rows

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 9000 + ["books"] * 1000 + [None] * 250
    return make_df(
        spark,
        [(n, f"text {n}", source) for n, source in enumerate(sources)],
        SOURCED_DOCUMENTS_SCHEMA,
    )


def test_source_proportions_match_target_weights(skewed):
    mixed = mix_sources(
        skewed, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    ).collect()
    expected = {"web": 4100, "books": 10_250, None: 6150}
    assert Counter(row.source for row in mixed) == pytest.approx(expected, rel=0.04)


def test_default_weight_is_square_root_of_source_size(skewed):
    shares = {row.source: row.share for row in repetition_rates(skewed).collect()}
    assert shares == pytest.approx({"web": 6 / 9, "books": 2 / 9, None: 1 / 9})


def test_copies_are_poisson_distributed_and_numbered(skewed):
    mixed = mix_sources(skewed, {"web": 1}, epochs=18_000 / 10_250).collect()
    counts = Counter(row.doc_id for row in mixed)
    histogram = Counter(counts[doc_id] for doc_id in range(9000))
    for count in range(6):
        probability = exp(-2) * 2**count / factorial(count)
        assert histogram[count] / 9000 == pytest.approx(probability, abs=0.015)
    expected = sorted(
        (doc_id, copy, n) for doc_id, n in counts.items() for copy in range(n)
    )
    assert sorted((row.doc_id, row["copy"], row.copies) for row in mixed) == expected


def test_output_order_is_shuffled_and_depends_only_on_seed(skewed):
    mixed = mix_sources(skewed).collect()
    assert mixed == mix_sources(skewed.repartition(7)).collect()
    assert mixed != mix_sources(skewed, seed=1).collect()
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 40.0, 1e6])
def test_poisson_mean_equals_rate(rate):
    min_count, cdf = poisson_cdf(rate)
    assert min_count + (1 - cdf).sum() == pytest.approx(rate, rel=1e-6)


def test_upsamples_single_document_to_target_size(spark):
    mixed = mix_sources(
        make_df(spark, [(1, "a", "tiny")], SOURCED_DOCUMENTS_SCHEMA), epochs=10_000
    ).collect()
    assert sorted(row["copy"] for row in mixed) == list(range(len(mixed)))
    assert len(mixed) == pytest.approx(10_000, abs=400)


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [(*row, None) for row in edge_case_rows()]
    mixed = mix_sources(
        make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA), epochs=20
    ).collect()
    assert {tuple(row[:3]) for row in mixed} == set(rows)


def test_duplicate_rows_are_sampled_independently_and_deterministically(spark):
    rows = [(n, f"text {n}", "web") for n in range(4000)]
    rows += [(7, "spam", "feed")] * 2000 + [
        (7, "spam", None),
        (None, None, None),
    ] * 1000
    docs = make_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    weights = {"web": 1, "feed": 2, None: 1}
    mixed = mix_sources(docs, weights).collect()
    expected = {"web": 2000, "feed": 4000, None: 2000}
    assert Counter(row.source for row in mixed) == pytest.approx(expected, rel=0.07)
    assert len({row.shuffle_key for row in mixed}) == len(mixed)
    assert mixed == mix_sources(docs.repartition(7), weights).collect()


def test_zero_weights_return_no_rows_and_negative_weights_raise(skewed):
    assert mix_sources(skewed, {"web": 0}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(skewed, {"web": -1})


def test_job_approximately_preserves_corpus_size(spark, twenty_teams):
    assert jobs.source_mixture(spark, twenty_teams).count() == pytest.approx(
        1000, abs=100
    )
