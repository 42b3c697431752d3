"""Cosine nearest-neighbour search using learned binary codes and multi-index hashing.

Vectors are hash-partitioned into shards of bounded byte size, each with one or more indexes. Every
shard makes one pass over the queries, retrieves all codes within a Hamming radius and reranks them
using the original vectors. Only the rotation matrix and its training sample are held on the driver.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from courtline.llm.arrays import iter_runs
from courtline.llm.multi_index import MultiIndex

NUM_NEIGHBOURS = 5
CODE_BITS = 256
SHORTLIST_SIZE = 512
INDEX_ROWS = 2**15
INDEX_BYTES_PER_ROW = 512
SHARD_BYTES = 128 * 2**20
SAMPLE_ROWS = 4096
ROTATION_ITERATIONS = 20
SEED = 42

# Takes a shard's unit vectors and returns a function mapping a query to candidate row indices.
Indexer = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    shortlist: int = SHORTLIST_SIZE,
    index_rows: int = INDEX_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. The output has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the exact cosine similarity.

    The rotation is fitted on at most ``sample_rows`` vectors, but every vector is indexed. Each
    index holds up to ``index_rows`` vectors and expands its search radius until it covers
    ``shortlist`` codes. All codes within that radius are reranked, with no upper limit.

    A query never matches its own id, and ties are broken by the smaller id. Rows with a null id or
    a null, zero or non-finite vector are ignored. Duplicate rows count once, an id with multiple
    vectors gets its highest score, and shorter vectors are zero-padded.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_rows, width = _get_count_and_dimension(vectors, queries)
    sample = (
        vectors.orderBy(xxhash64("vec_id"), "embedding").limit(sample_rows).toArrow()
    )
    rotation = fit_rotation(_l2_normalize(sample["embedding"].combine_chunks(), width))
    indexer = partial(
        _build_hash_index,
        rotation=rotation,
        shortlist=max(shortlist, k + 1),
        most=index_rows,
    )
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return _search_top_k(
        vectors,
        queries,
        k,
        shard_count(num_rows, width, cores, index_rows),
        width,
        indexer,
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the brute-force ground truth for measuring the recall of ``nearest_neighbours``."""
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_rows, width = _get_count_and_dimension(vectors, queries)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return _search_top_k(
        vectors,
        queries,
        k,
        shard_count(num_rows, width, cores),
        width,
        _build_brute_force_index,
    )


def shard_count(
    num_rows: int, width: int, cores: int, index_rows: int = INDEX_ROWS
) -> int:
    """Return the fewest shards that each fit in memory and together keep the cores busy.

    The count is kept low because every query is replicated to every shard.
    """
    total_bytes = num_rows * (8 * width + INDEX_BYTES_PER_ROW)
    return max(ceil(total_bytes / SHARD_BYTES), min(cores, ceil(num_rows / index_rows)))


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left").fillna(0.0, "hit")
    return joined.agg(coalesce(avg("hit"), lit(1.0))).first()[0]


def fit_rotation(sample: np.ndarray, steps: int = ROTATION_ITERATIONS) -> np.ndarray:
    """Fit an orthonormal projection into code space that minimises binary quantisation error.

    Uses iterative quantisation (ITQ; Gong and Lazebnik, 2011), which alternates between taking the
    signs of the projected sample and solving for the rotation that best fits them.
    """
    target = np.random.default_rng(SEED).standard_normal((sample.shape[1], CODE_BITS))
    for _ in range(steps + 1):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        # Adding the current rotation constrains directions that a small sample leaves undetermined.
        target = sample.T @ np.sign(sample @ rotation) + rotation
    return rotation


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return typed.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda v: v != 0)
    )


def _get_count_and_dimension(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension of any vector or query, both at least 1."""
    combined = vectors.unionByName(queries.drop("vec_id"), allowMissingColumns=True)
    num_rows, width = combined.agg(count("vec_id"), F.max(size("embedding"))).first()
    return num_rows or 1, width or 1


def _l2_normalize(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_hash_index(
    units: np.ndarray, rotation: np.ndarray, shortlist: int, most: int
) -> Callable:
    def encode(vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ rotation > 0, axis=-1).view(np.uint64)

    chunks = np.array_split(np.arange(len(units)), ceil(len(units) / most))
    indexes = [(rows, MultiIndex(encode(units[rows]))) for rows in chunks]

    def get_candidates(query: np.ndarray) -> np.ndarray:
        code = encode(query)
        return np.concatenate(
            [rows[index.nearest(code, shortlist)] for rows, index in indexes]
        )

    return get_candidates


def _build_brute_force_index(units: np.ndarray) -> Callable:
    return lambda query: np.arange(len(units))


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shards: int,
    width: int,
    indexer: Indexer,
) -> DataFrame:
    shard = pmod(F.hash("vec_id", "embedding"), lit(shards))
    vector_rows = vectors.distinct().withColumn("shard", shard)
    query_rows = queries.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
    combined = vector_rows.withColumn("asks", lit(0)).union(
        query_rows.withColumn("asks", lit(1))
    )
    search = partial(_search_shards, k=k, width=width, indexer=indexer)
    matches = (
        combined.repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "asks", "vec_id", "embedding")
        .mapInArrow(search, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, width: int, indexer: Indexer
) -> Iterator[pa.RecordBatch]:
    """Index each shard's vectors, which must precede its queries, then search batch by batch."""
    slices = (
        (divmod(key, 2), batch[run])
        for batch in batches
        for key, run in iter_runs(
            batch["shard"].to_numpy() * 2 + batch["asks"].to_numpy()
        )
    )
    indexed_shard = None
    for (shard, is_query), group in groupby(slices, itemgetter(0)):
        if not is_query:
            rows = pa.concat_batches([batch for _, batch in group])
            ids = rows["vec_id"].to_numpy()
            units = _l2_normalize(rows["embedding"], width)
            indexed_shard = shard
            get_candidates = indexer(units)
        elif shard == indexed_shard:
            for _, queries in group:
                yield _rerank(queries, ids, units, get_candidates, k)


def _rerank(
    queries: pa.RecordBatch,
    ids: np.ndarray,
    units: np.ndarray,
    get_candidates: Callable,
    k: int,
) -> pa.RecordBatch:
    results = []
    unit_queries = _l2_normalize(queries["embedding"], units.shape[1])
    for query_id, query in zip(queries["vec_id"].to_numpy(), unit_queries):
        rows = get_candidates(query)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (units[rows] * query).sum(axis=1).clip(-1, 1)
        order = np.argsort(-scores, kind="stable")
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    columns = map(np.concatenate, zip(*results))
    return pa.record_batch(list(columns), names=["query_id", "vec_id", "score"])
