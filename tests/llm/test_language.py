import numpy as np
import pytest

from courtline.llm import jobs
from courtline.llm.language import (
    fit_mixture,
    identify_languages,
    filter_known_languages,
    fit_language_model,
)
from tests.llm.corpus import make_df, edge_case_rows, random_text, stored

LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "jkléñöa"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 2000, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 5)
    ]
    rows += [
        (20, random_text(1, 500, "xyz"), None),
        (21, None, "aa"),
        (22, "xyz", "und"),
    ]
    return fit_language_model(make_df(spark, rows, LABELLED_DOCUMENTS_SCHEMA))


def collect_language_predictions(spark, model, *texts):
    return (
        identify_languages(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_em_recovers_known_proportions():
    likelihoods = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    proportions, _ = fit_mixture(likelihoods, 1000 * likelihoods @ [0.25, 0.75])
    assert proportions == pytest.approx([0.25, 0.75], abs=0.005)


def test_detects_only_languages_present_in_text(spark, model):
    aa_text = random_text(50, 700, ALPHABETS["aa"])
    cc_text = random_text(51, 300, ALPHABETS["cc"])
    monolingual, mixed, unknown = collect_language_predictions(
        spark, model, aa_text.upper(), f"{cc_text} {aa_text}", "漢字 слово " * 9
    )
    assert (monolingual.lang_pred, monolingual.score, monolingual.languages) == (
        "aa",
        1.0,
        {"aa": 1.0},
    )
    assert mixed.languages == pytest.approx({"aa": 0.7, "cc": 0.3}, abs=0.03)
    assert (mixed.lang_pred, mixed.score) == ("aa", mixed.languages["aa"])
    assert unknown.lang_pred in ALPHABETS and (unknown.score, unknown.languages) == (
        0,
        {"und": 1.0},
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_language_predictions(spark, model, None, "", " 12 ½ !? 🏀")
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 3


def test_predictions_are_independent_of_partitioning(spark, model):
    docs = make_df(spark, edge_case_rows())
    coalesced = identify_languages(docs.coalesce(1), model).collect()
    repartitioned = identify_languages(docs.repartition(8), model).collect()
    assert sorted(coalesced, key=repr) == sorted(repartitioned, key=repr)
    assert all(0 <= row.score <= 1 for row in coalesced)


def test_filter_keeps_multilingual_texts_and_fills_missing_labels(spark, model):
    mixed_text = " ".join(
        random_text(60, 100, alphabet) for alphabet in ALPHABETS.values()
    )
    valid_rows = [
        (1, mixed_text, "bb"),
        (2, random_text(61, 50, ALPHABETS["cc"]), None),
    ]
    invalid_rows = [
        (3, None, "aa"),
        (4, "1 2 3", "aa"),
        (5, "совсем другой язык", "aa"),
    ]
    filtered = filter_known_languages(
        make_df(spark, valid_rows + invalid_rows, LABELLED_DOCUMENTS_SCHEMA), model
    )
    assert sorted(filtered.collect()) == [valid_rows[0], (*valid_rows[1][:2], "cc")]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = fit_language_model(
        make_df(spark, [(1, "abc", None)], LABELLED_DOCUMENTS_SCHEMA)
    )
    assert collect_language_predictions(spark, empty_model, "abc")[0].lang_pred == "und"


def test_job_predicts_held_out_languages(spark, twenty_teams):
    labels = dict(stored(twenty_teams, "documents", "doc_id", "lang"))
    held_out = jobs.document_languages(spark, twenty_teams).filter("held_out").collect()
    assert len(held_out) > 300
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.99
