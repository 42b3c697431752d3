from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm import jobs
from courtline.llm.quality import MIN_VARIANCE, fit_quality, score_quality
from courtline.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import make_df, edge_case_rows, random_text, stored

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["go", "go go Élan.\n7 #\n7 #"]))[1])
    )
    ratios = {name: np.sin(value) ** 2 for name, value in list(stats.items())[4:]}
    assert stats["log_words"] == pytest.approx(np.log(8))
    assert ratios == pytest.approx(
        {
            "lower_case": 7 / 13,
            "upper_case": 1 / 13,
            "digits": 2 / 13,
            "punctuation": 1 / 13,
            "symbols": 2 / 13,
            "short_words": 6 / 7,
            "commonest_word": 1 / 7,
            "echoed_words": 1 / 7,
            "repeated_lines": 1 / 3,
        }
    )


def test_scores_match_reference_regularized_discriminant_analysis(spark):
    texts = [
        random_text(n, 20 + n % 30, "abcdeF" if n % 3 else "abcdEF") for n in range(300)
    ]
    is_positive = np.arange(300) % 3 > 0
    docs = make_df(spark, enumerate(texts)).repartition(5)
    model = fit_quality(
        docs, make_df(spark, enumerate(map(int, is_positive)), LABELS_SCHEMA), 0.4, 0.2
    )
    scores = [
        row.score for row in score_quality(docs, model).orderBy("doc_id").collect()
    ]

    features = text_statistics(pa.array(texts))
    discriminants = []
    pooled_cov = sum(
        np.cov(features[mask].T, bias=True) * mask.mean()
        for mask in (is_positive, ~is_positive)
    )
    for mask in (~is_positive, is_positive):
        blended_cov = 0.6 * np.cov(features[mask].T, bias=True) + 0.4 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(
            0.2 * blended_cov.diagonal() + MIN_VARIANCE
        )
        centred = features - features[mask].mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        discriminants.append(
            np.log(mask.sum() + 1)
            - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert scores == pytest.approx(
        1 / (1 + np.exp(discriminants[0] - discriminants[1])), abs=1e-8
    )


def test_edge_case_scores_depend_only_on_text(spark):
    docs = make_df(spark, edge_case_rows())
    model = fit_quality(
        docs, make_df(spark, [(7, 1), (8, 1), (9, 0), (1, 0), (None, 1)], LABELS_SCHEMA)
    )
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(r.text or "", r.score) for r in scored}) == len(
        {r.text or "" for r in scored}
    )


def test_scores_equal_smoothed_prior_with_single_valid_class(spark):
    docs = make_df(spark, edge_case_rows())
    labels = make_df(
        spark, [(7, 1), (7, 1), (8, 1), (8, 0), (9, None), (4, 1)], LABELS_SCHEMA
    )
    scores = [
        row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()
    ]
    assert scores == pytest.approx([3 / 4] * len(scores))


def test_job_predicts_held_out_labels(spark, twenty_teams):
    rows = {
        row.doc_id: row for row in jobs.quality_scores(spark, twenty_teams).collect()
    }
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = stored(twenty_teams, "labels", "doc_id", "quality")
    for expected in (0, 1):
        held_out = [
            rows[doc_id]
            for doc_id, label in labels
            if label == expected and rows[doc_id].held_out
        ]
        assert np.mean([row.predicted == expected for row in held_out]) > 0.95
