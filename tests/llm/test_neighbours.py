import numpy as np
import pytest

from courtline.llm import jobs
from courtline.llm.multi_index import MultiIndex
from courtline.llm.neighbours import (
    INDEX_ROWS,
    SHARD_BYTES,
    exact_neighbours,
    fit_rotation,
    nearest_neighbours,
    recall,
    shard_count,
)
from courtline.llm.tables import SCHEMAS
from tests.llm.corpus import make_df, stored

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]


@pytest.mark.parametrize("radius", [0, 7, 8, 50, 64, 128])
def test_multi_index_retrieves_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    flip_masks = np.packbits(
        rng.random((3000, 128)) < rng.random((3000, 1)), axis=1
    ).view(np.uint64)
    query = rng.integers(0, 2**64, 2, np.uint64)
    distances = np.bitwise_count(flip_masks).sum(axis=1)
    index = MultiIndex(flip_masks ^ query)
    expected = np.flatnonzero(distances <= radius).tolist()
    assert index.within(query, radius).tolist() == expected
    assert index.nearest(query, len(expected)).tolist() == expected


def test_fitted_rotation_is_orthonormal_and_reduces_quantization_loss():
    sample = np.random.default_rng(0).standard_normal((500, 16)) * np.arange(1, 17)
    initial = fit_rotation(sample, steps=0)
    fitted = fit_rotation(sample)
    assert fitted @ fitted.T == pytest.approx(np.eye(16))
    assert np.abs(sample @ fitted).sum() > np.abs(sample @ initial).sum()


def test_shard_size_adapts_to_vector_dimension():
    n_rows = 10**9
    assert n_rows / shard_count(n_rows, 64, cores=1000) > 3 * INDEX_ROWS
    assert n_rows / shard_count(n_rows, 4096, cores=1000) * 4096 * 8 < SHARD_BYTES


@pytest.mark.parametrize(("index_rows", "shortlist"), [(3000, 150), (300, 15)])
def test_recall_across_shards_with_heavily_duplicated_vector(
    spark, index_rows, shortlist
):
    embeddings = np.random.default_rng(0).standard_normal((9000, 32))
    embeddings[::3] = embeddings[0]
    vectors = make_df(spark, enumerate(embeddings.tolist()), EMBEDDINGS_SCHEMA)
    queries = vectors.filter("vec_id % 100 = 0")
    neighbours = nearest_neighbours(
        vectors, queries, shortlist=shortlist, index_rows=index_rows
    ).cache()
    assert recall(neighbours, exact_neighbours(vectors, queries)) > 0.95
    duplicates = neighbours.filter("query_id = 300").orderBy("rank").collect()
    assert [row.vec_id for row in duplicates] == [0, 3, 6, 9, 12]
    neighbours.unpersist()


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1e300]),
        (3, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = make_df(
        spark, [(*row, "x") for row in rows], f"{EMBEDDINGS_SCHEMA}, shard string"
    )
    neighbours = sorted(
        nearest_neighbours(vectors, vectors.filter("vec_id in (1, 10, 12)")).collect()
    )
    assert neighbours == [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, pytest.approx(0.6))]


def test_deduplicates_ids_across_shards_keeping_highest_similarity(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        *((2, [3.0, 4.0 + n]) for n in range(200)),
    ]
    vectors = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1"), index_rows=50
    )
    assert sorted(neighbours.collect()) == [
        (1, 1, 2, pytest.approx(0.6)),
        (1, 2, 3, 0.0),
    ]


def test_empty_vector_table_returns_no_neighbours(spark):
    queries = make_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    assert (
        nearest_neighbours(make_df(spark, [], EMBEDDINGS_SCHEMA), queries).count() == 0
    )


def test_job_matches_brute_force(spark, twenty_teams):
    ids, embeddings = map(
        np.array, zip(*stored(twenty_teams, "embeddings", "vec_id", "embedding"))
    )
    unit_vectors = dict(
        zip(ids, embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True))
    )
    expected = []
    for query_id in ids[ids % 50 == 0]:
        ranked = sorted(
            (-unit_vectors[query_id] @ vec, vec_id)
            for vec_id, vec in unit_vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, pytest.approx(-neg_sim))
            for rank, (neg_sim, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert sorted(jobs.embedding_neighbours(spark, twenty_teams).collect()) == expected
