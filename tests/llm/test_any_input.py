"""Contract tests shared by all document operators."""

import pytest
from pyspark.sql.functions import lit

from courtline.llm import bpe
from courtline.llm.fingerprints import fit_entropy_ranks, with_fingerprints
from courtline.llm.jobs import load_encoder
from courtline.llm.language import identify_languages, fit_language_model
from courtline.llm.mixing import mix_sources
from courtline.llm.quality import fit_quality, score_quality
from courtline.llm.repeated_bytes import remove_repeated_bytes
from courtline.llm.repeated_windows import remove_repeated_windows
from courtline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from courtline.llm.tables import SCHEMAS
from tests.llm.corpus import CLASHING_COLUMNS, make_df, with_clashing_columns

OPERATORS = {
    "windows": (remove_repeated_windows, {"n_words", "n_removed"}),
    "bytes": (remove_repeated_bytes, {"n_removed", "kept"}),
    "simhash": (drop_near_duplicates, set()),
    "mixing": (lambda docs: mix_sources(docs, epochs=9), {"copy", "copies"}),
    "language": (
        lambda docs: identify_languages(docs, fit_language_model(docs)),
        {"score"},
    ),
    "digests": (
        lambda docs: with_fingerprints(docs, fit_entropy_ranks(docs)),
        {"fingerprint"},
    ),
    "quality": (
        lambda docs: score_quality(
            docs, fit_quality(docs, docs.withColumn("quality", lit(1)))
        ),
        {"score"},
    ),
    "tokens": (
        lambda docs: bpe.decode(bpe.encode(docs, load_encoder()), load_encoder()),
        {"ids"},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, _ = OPERATORS[name]
    assert operator(make_df(spark, [], SCHEMAS["documents"])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_on_null_row(spark, name):
    operator, overwritten_columns = OPERATORS[name]
    result = operator(
        with_clashing_columns(make_df(spark, [(None,) * 5], SCHEMAS["documents"]))
    )
    row = result.first().asDict()
    assert len(row) == len(result.columns)
    assert {
        name for name in CLASHING_COLUMNS if row.get(name) != "mine"
    } == overwritten_columns


def test_near_duplicate_groups_handles_empty_input_with_clashing_columns(spark):
    assert (
        near_duplicate_groups(with_clashing_columns(make_df(spark, []))).collect() == []
    )
