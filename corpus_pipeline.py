"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, size, when

from courtline.llm import bpe
from courtline.llm.jobs import load_encoder
from courtline.llm.language import filter_known_languages, fit_language_model
from courtline.llm.mixing import mix_sources
from courtline.llm.repeated_windows import remove_repeated_windows
from courtline.llm.simhash import drop_near_duplicates
from courtline.llm.tables import read_table
from courtline.llm.tasks import alias_passthrough_columns, restore_passthrough_columns
from courtline.runtime.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is mostly in an unlabelled language."""
    return filter_known_languages(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ``doc_id`` in each SimHash cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and drop documents this leaves empty.

    ``n_chars`` is recomputed for modified text. All other rows, including those with null or
    empty text, pass through unchanged.
    """
    cleaned = remove_repeated_windows(
        alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return restore_passthrough_columns(filtered.withColumn("n_chars", n_chars), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size.

    Null counts as its own source. A document sampled more than once appears as duplicate rows.
    """
    return restore_passthrough_columns(
        mix_sources(alias_passthrough_columns(docs, "doc_id", "text", "source")), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ``ids``, ``n_tokens`` and the ``decoded`` text.

    Null text has no tokens. Rows are partitioned by their ``position`` in the stored mixture,
    because partitioning by document ID would regroup the copies of a document.
    """
    indexed = docs.withColumn("position", monotonically_increasing_id())
    encoder = load_encoder()
    encoded = bpe.encode(indexed, encoder, key="position")
    decoded = bpe.decode(encoded, encoder, keep_ids=True)
    return decoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
