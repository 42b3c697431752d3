"""Jobs that run the text operators with default settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from courtline.llm import bpe
from courtline.llm.chat import format_chats, message_events
from courtline.llm.fingerprints import fit_entropy_ranks, with_fingerprints
from courtline.llm.language import identify_languages, fit_language_model
from courtline.llm.mixing import mix_sources
from courtline.llm.neighbours import nearest_neighbours
from courtline.llm.quality import fit_quality, score_quality
from courtline.llm.repeated_bytes import remove_repeated_bytes
from courtline.llm.repeated_windows import remove_repeated_windows
from courtline.llm.simhash import near_duplicate_groups
from courtline.llm.tables import read_table
from courtline.llm.word_encoder import WordEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.3
QUERY_ID_STRIDE = 50
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and cleaned text hashes."""
    deduplicated_df = remove_repeated_windows(_read_texts(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return byte counts and cleaned text hashes."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and mixture, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_language_model(docs.filter(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        to_json("languages").alias("languages"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    encoder = load_encoder(tokenizer_dir)
    encoded_df = bpe.encode(_read_texts(spark, data_dir), encoder).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    decoded_df = bpe.decode(encoded_df, encoder)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is a multiple of 50."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's similarity digest using entropy ranks fitted on the same corpus."""
    docs = _read_texts(spark, data_dir)
    return with_fingerprints(docs, fit_entropy_ranks(docs)).drop("text")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the stored conversations as training texts with loss masks."""
    return format_chats(message_events(read_table(spark, data_dir, "conversations")))


def load_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Load the word-level encoder from a directory on the driver, by default ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return WordEncoder.load(os.path.join(directory, TOKENIZER_FILE))


def _assign_fold(folds: int) -> Column:
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % folds


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
