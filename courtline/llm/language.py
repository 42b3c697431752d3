"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, 2014).

A text's letter n-grams are modelled as a mixture of the known languages and a uniform background
that represents all other languages. Expectation-maximisation estimates the proportions, and a
language is retained only if it improves the likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from courtline.llm.arrays import offsets, run_bounds
from courtline.llm.tasks import (
    iter_chunks,
    alias_passthrough_columns,
    restore_passthrough_columns,
    with_computed_columns,
)
from courtline.llm.texts import as_bytes, map_characters

UNDETERMINED = "und"
NGRAM_SIZE = 4
BUCKET_BITS = 17
NUM_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 256
UNSEEN_MASS = 0.01
HASH_MULTIPLIER = 0x9E3779B1
TOLERANCE = 1e-3
MAX_ITERATIONS = 100
PENALTY_PER_NGRAM = 0.02
MIN_KNOWN_SHARE = 0.5


class LanguageModel(NamedTuple):
    """A hashed n-gram model that takes half a megabyte per language, regardless of corpus size."""

    languages: list[str]
    chances: np.ndarray
    """Probability of each hashed n-gram (row) per language (column), with the background last."""
    log_priors: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram counts per ``lang``, ignoring rows labelled null or ``und``."""
    labelled_df = docs.filter(col("lang") != UNDETERMINED).select("text", "lang")
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    count_ngrams = partial(_count_ngrams, number=lang_to_index)
    totals = (
        labelled_df.mapInArrow(count_ngrams, "language int, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((NUM_BUCKETS, len(languages) + 1), np.float32)
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    counts[:, -1] = 1
    counts *= (1 - UNSEEN_MASS) / np.maximum(counts.sum(axis=0, dtype=float), 1)
    counts += UNSEEN_MASS / NUM_BUCKETS
    return LanguageModel(
        languages, counts, np.log([*map(doc_counts.get, languages), 1])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score``, using only each row's full ``text``.

    ``languages`` maps the selected languages to their proportions, with ``und`` for the background.
    ``lang_pred`` is the known language with the largest proportion, with ties broken by name.
    ``score`` is that proportion times its probability relative to the unselected languages.
    Null texts, texts without letters and models without languages yield ``und`` with a score of 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return with_computed_columns(
        docs,
        [col("text")],
        partial(_predict_batch, shared=broadcast_model),
        "lang_pred string, score double, languages map<string, double>",
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = MIN_KNOWN_SHARE
) -> DataFrame:
    """Keep rows where known languages together make up at least ``min_share`` of the text.

    Null texts and texts without letters are dropped. A null ``lang`` is filled with the prediction.
    """
    predictions_df = identify_languages(
        alias_passthrough_columns(docs, "text", "lang"), model
    )
    unknown_share = coalesce(try_element_at("languages", lit(UNDETERMINED)), lit(0.0))
    filtered_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (1 - unknown_share >= min_share)
    )
    return restore_passthrough_columns(
        filtered_df.withColumn("lang", coalesce("lang", "lang_pred")), docs
    )


def fit_mixture(probs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the columns of ``probs`` by EM and return the mixture proportions and log-likelihood."""
    proportions = np.full(probs.shape[1], 1 / probs.shape[1], probs.dtype)
    frequencies = counts / counts.sum()
    for _ in range(MAX_ITERATIONS):
        previous = proportions
        proportions = previous * (frequencies / probs.dot(previous)).dot(probs)
        if max((previous - proportions).tolist()) < TOLERANCE:
            break
    return proportions, float(counts.dot(np.log(probs.dot(proportions))))


def choose_languages(
    probs: np.ndarray, counts: np.ndarray, log_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions of the best language set and each language's individual log-odds.

    The candidate sets are the best single language and the top k of the full mixture for k >= 2.
    Each additional language incurs the BIC (Schwarz) penalty, scaled by the number of n-grams each
    letter appears in, plus a per-n-gram margin to prevent spurious languages in long texts.
    """
    num_ngrams = float(counts.sum())
    single_log_likelihoods = counts.dot(np.log(probs))
    log_odds = single_log_likelihoods / NGRAM_SIZE + log_priors
    selected = log_odds.argmax()
    shares = 1.0
    best_score = single_log_likelihoods[log_odds.argmax()]
    penalty = NGRAM_SIZE * log(num_ngrams) / 2 + PENALTY_PER_NGRAM * num_ngrams
    full_shares, max_log_likelihood = fit_mixture(probs, counts)
    for k in range(2, len(single_log_likelihoods) + 1):
        total_penalty = penalty * (k - 1)
        if max_log_likelihood - total_penalty <= best_score:
            break
        top_k = np.argsort(-full_shares, kind="stable")[:k]
        fitted_shares, log_likelihood = fit_mixture(probs[:, top_k], counts)
        if log_likelihood - total_penalty > best_score:
            selected = top_k
            shares = fitted_shares
            best_score = log_likelihood - total_penalty
    proportions = np.zeros(len(single_log_likelihoods))
    proportions[selected] = shares
    return proportions / proportions.sum(), log_odds


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield, per text, the hash buckets of the n-grams ending at each letter and each word end.

    Words are runs of letters, and an n-gram never extends back past the start of its word.
    """
    codes, bounds = map_characters(as_bytes(texts), _letter_code)
    mask = (codes != 0) | (np.roll(codes, 1) != 0)
    codes, bounds = codes[mask], offsets(
        np.add.reduceat(mask, bounds[:-1], dtype=np.int32)
    )
    follows_letter = np.roll(codes, 1) != 0
    hashes = codes * HASH_MULTIPLIER
    for _ in range(NGRAM_SIZE - 1):
        hashes = (
            np.roll(hashes ^ hashes >> 15, 1) * follows_letter + codes
        ) * HASH_MULTIPLIER
    buckets = hashes >> 32 - BUCKET_BITS
    return (buckets[start:stop] for start, stop in pairwise(bounds.tolist()))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], number: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(NUM_BUCKETS, np.int64))
    for chunk in iter_chunks(batches):
        for lang, buckets in zip(
            chunk["lang"].to_pylist(), _hash_ngrams(chunk["text"])
        ):
            np.add.at(counts[number[lang]], buckets, 1)
    for lang_index, totals in counts.items():
        nonzero = totals.nonzero()[0].astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(nonzero, lang_index),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
        )


def _predict_batch(texts: pa.Array, shared: Broadcast) -> list[list]:
    model = LanguageModel(*shared.value)
    return [
        list(values)
        for values in zip(
            *(_predict_language(buckets, model) for buckets in _hash_ngrams(texts))
        )
    ]


def _predict_language(
    buckets: np.ndarray, model: LanguageModel
) -> tuple[str, float, list]:
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0, [(UNDETERMINED, 1.0)]
    buckets = np.sort(buckets)
    bounds = run_bounds(buckets)
    probs = model.chances.take(buckets[bounds[:-1]], axis=0)
    counts = (bounds[1:] - bounds[:-1]).astype(np.float32)
    proportions, log_odds = choose_languages(probs, counts, model.log_priors)
    primary = (proportions if proportions[-1] < 1 else log_odds)[:-1].argmax()
    log_normalizer = np.logaddexp.reduce(
        log_odds[proportions == 0] - log_odds[primary], initial=0
    )
    shares = zip([*model.languages, UNDETERMINED], proportions.tolist())
    score = float(proportions[primary] * np.exp(-log_normalizer))
    return model.languages[primary], score, [entry for entry in shares if entry[1]]
