import pytest

import corpus_pipeline
from courtline.llm.jobs import load_encoder
from courtline.llm.tables import SCHEMAS
from courtline.runtime.scratch import materialize
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def documents(spark, rows):
    full_rows = [
        (doc_id, text, "aa", f"s{n % 2}", len(text or ""))
        for n, (doc_id, text) in enumerate(rows)
    ]
    return make_df(spark, full_rows, SCHEMAS["documents"])


def stage_results(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        yield docs


def test_applies_every_stage_and_leaves_clean_documents_unchanged(spark):
    clean = {n: random_text(n, 200).replace(" ", "\n ", 3) for n in range(60)} | {
        60: random_text(60, 4000)
    }
    passage = " ".join(clean[1].split()[20:80])
    unique_text = random_text(99, 40)
    dirty = {
        70: "1234",
        71: clean[0],
        72: f"{clean[60]} a",
        73: f"{passage} {unique_text}",
        74: passage,
    }
    results = stage_results(spark, documents(spark, (clean | dirty).items()))
    filtered, deduplicated, trimmed, mixed, encoded = (
        result.collect() for result in results
    )

    assert {row.doc_id for row in filtered} == {*clean, 71, 72, 73, 74}
    assert {row.doc_id for row in deduplicated} == {*clean, 73, 74}
    assert {row.doc_id: row.text for row in trimmed} == clean | {73: unique_text}
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) < set(trimmed) and len(mixed) > len(set(mixed))
    encoder = load_encoder()
    expected = sorted((row.doc_id, encoder.encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert all(
        [encoder.ids[token] for token in row.decoded.split()] == row.ids
        for row in encoded
    )
    assert [row.doc_id for row in encoded] == [row.doc_id for row in mixed]


def test_every_stage_handles_edge_case_rows_and_clashing_columns(spark):
    null_metadata_docs = make_df(
        spark, [(None, random_text(77, 99), None, None, None)], SCHEMAS["documents"]
    )
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()).union(null_metadata_docs)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes, name
        assert {row[-len(CLASHING_COLUMNS) :] for row in result.collect()} == {
            ("mine",) * len(CLASHING_COLUMNS)
        }
    assert corpus_pipeline.tokenize(spark, docs, "").count() == docs.count()


def test_empty_input_returns_no_rows(spark):
    assert [
        result.count() for result in stage_results(spark, documents(spark, []))
    ] == [0] * 5


def test_end_to_end_run_retains_most_of_corpus(spark, two_teams):
    assert corpus_pipeline.run(spark, two_teams).count() == pytest.approx(185, abs=40)
