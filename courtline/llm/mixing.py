"""Mix sources to target weights by Poisson replication."""

from collections.abc import Mapping
from math import isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from courtline.llm.tasks import column, with_computed_columns
from courtline.operators.timeline import running_sums
from courtline.runtime.scratch import materialize, create_small_dataframe

SMOOTHING = 0.5
SEED = 42
TAIL_STDDEVS = 10
COPY_BATCH_SIZE = 4096


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return the ``documents`` count, target ``share`` and repetition ``rate`` per ``source``.

    The target size is ``epochs`` times the row count of ``docs``. ``weights`` are normalized over
    the sources present, and omitted sources get zero. By default, each source is weighted by its
    document count to the power ``smoothing``. Null is treated as a separate source.
    """
    if not all(
        isfinite(value) and value >= 0 for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("weights and epochs are finite and not negative")
    sources_df = docs.groupBy("source").agg(count("*").alias("documents"))
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.pow("documents", smoothing))
    else:
        weights_df = create_small_dataframe(
            docs.sparkSession, weights.items(), "named string, weight double"
        )
        sources_df = sources_df.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        )
    sources_df = materialize(sources_df)
    total_docs, total_weight = sources_df.agg(
        F.sum("documents"), F.sum("weight")
    ).first()
    share = coalesce(try_divide("weight", lit(total_weight or 0.0)), lit(0.0))
    rate = share * (epochs * (total_docs or 0)) / col("documents")
    return sources_df.select(
        "source", "documents", share.alias("share"), rate.alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's ``rate`` as the mean.

    Adds ``copies``, ``copy`` (zero-based) and ``shuffle_key``, and sorts globally by that key.
    Counts and order are derived from hashes of the seed, ``doc_id`` and ``text``, so they are
    deterministic across partitionings and retries. Null ids and texts hash like any other value,
    duplicate rows are sampled independently, and sources without a rate are dropped.
    """
    column_names = docs.drop("copies", "copy", "shuffle_key").columns
    hashed_df = docs.select(
        col("source").alias("origin"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        struct(*map(column, column_names)).alias("row"),
    )
    positive_rates_df = rates.filter(col("rate") > 0).select("source", "rate")
    # Materialize so that Spark knows the table's size when deciding whether to broadcast it.
    cdfs_df = materialize(
        with_computed_columns(
            positive_rates_df,
            [col("rate")],
            _poisson_cdfs,
            "fewest long, cdf array<double>",
        )
    )
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    copies = col("fewest") + size(F.filter("cdf", lambda prob: prob <= uniform))
    joined_df = _disambiguate_draws(hashed_df).join(
        cdfs_df, col("origin").eqNullSafe(col("source"))
    )
    return (
        _explode_copies(joined_df.select("row", "draw", copies.alias("copies")))
        .select(
            "row.*", "copies", "copy", xxhash64("draw", "copy").alias("shuffle_key")
        )
        .orderBy("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return a shuffled mixture whose sources match the target shares in expectation.

    See ``repetition_rates`` for targets and ``replicate`` for output. Empty input yields no rows.
    """
    return replicate(docs, repetition_rates(docs, weights, epochs), seed)


def poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest count with non-negligible float64 probability and the CDF from there.

    Probabilities are computed from successive ratios in log space, because ``exp(-rate)``
    underflows for a small source with a large weight.
    """
    half_width = TAIL_STDDEVS * (np.sqrt(rate) + 1)
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width) + 1)
    log_weights = np.concatenate([[0], np.cumsum(np.log(rate / counts[1:]))])
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return int(counts[0]), cumulative_weights / cumulative_weights[-1]


def _disambiguate_draws(df: DataFrame) -> DataFrame:
    """Salt duplicate ``draw`` values with an occurrence number so that each row has its own.

    Otherwise a large group of duplicates would be kept or dropped together, miss its source's
    target share, and skew the sort into one task. Duplicates are numbered by content across range
    partitions, so position only breaks ties between rows that are identical in every column.
    """
    duplicate_keys_df = materialize(
        df.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_keys_df.isEmpty():
        return df
    sort_keys = {
        "content": xxhash64(to_json("row")),
        "position": monotonically_increasing_id(),
    }
    duplicates_df = materialize(
        df.join(duplicate_keys_df, "draw", "left_semi").withColumns(sort_keys)
    )
    numbered_df = running_sums(
        duplicates_df, ["draw"], list(sort_keys), {"occurrence": "1"}
    )
    salted_df = numbered_df.withColumn("draw", xxhash64("draw", "occurrence")).select(
        df.columns
    )
    return df.join(duplicate_keys_df, "draw", "left_anti").unionByName(salted_df)


def _poisson_cdfs(rates: pa.Array) -> list[list]:
    return [list(values) for values in zip(*map(poisson_cdf, rates.to_pylist()))]


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode to one row per copy, in two steps to limit array size for very large counts."""

    def explode_range(first: Column, last: Column, step: int = 1) -> Column:
        return explode(
            when(first <= last, sequence(first, last, lit(step).cast("long")))
        )

    last, first = col("copies") - 1, col("first")
    batches_df = df.withColumn(
        "first", explode_range(lit(0).cast("long"), last, COPY_BATCH_SIZE)
    )
    return batches_df.withColumn(
        "copy", explode_range(first, least(last, first + COPY_BATCH_SIZE - 1))
    )
