import os
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtline.llm import bpe, jobs
from courtline.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    skewed_rows,
    make_df,
    to_sorted_tuples,
    edge_case_rows,
    stored,
)

EDGE_CASE_TEXTS = [
    "It's 12,345.6 <|endoftext|>they'LL<|startoftext|> <|ENDOFTEXT|>",
    "é ́e ΟΔΟΣ İstanbul ﬁ a b\x85c\x1cd",
]


@pytest.fixture(scope="module")
def encoder():
    return jobs.load_encoder()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aben's<|> "))
def test_word_encoding_matches_reference_tokenizer(encoder, library, word):
    assert encoder.encode(word) == reference_token_ids(library, word)


def test_edge_case_round_trip_matches_reference_tokenizer(spark, encoder, library):
    rows = edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS))
    encoded = bpe.encode(
        make_df(spark, rows), encoder, block_bytes=40_000, max_fanout=5
    )
    decoded = bpe.decode(encoded.withColumn("copy", encoded.ids), encoder)
    expected = [
        (
            doc_id,
            ids := reference_token_ids(library, text),
            library.decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(decoded.collect()) == to_sorted_tuples(expected)


def test_encodes_every_duplicate_row_across_blocks(spark, encoder, library):
    encoded = bpe.encode(make_df(spark, skewed_rows()), encoder, block_bytes=40_000)
    expected = [
        (doc_id, reference_token_ids(library, text)) for doc_id, text in skewed_rows()
    ]
    assert to_sorted_tuples(encoded.collect()) == to_sorted_tuples(expected)


def test_decode_skips_null_and_unknown_ids(spark, encoder, library):
    rows = [(None,), ([],), ([None, 10**6],), ([-1, 320, None, 321],)]
    decoded = bpe.decode(make_df(spark, rows, "ids array<int>"), encoder).collect()
    assert sorted(row.decoded for row in decoded) == [
        "",
        "",
        "",
        library.decode([320, 321]),
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="drops white space"):
        WordEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_job_matches_reference_tokenizer(spark, twenty_teams, library):
    expected = []
    for doc_id, text in stored(twenty_teams, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    result = jobs.bpe_round_trip(spark, twenty_teams)
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
