import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from gridshare.llm.jobs import find_nearest_neighbours
from gridshare.llm.neighbours import (
    CrossPolytopeHashing,
    _find_top_k_matches,
    hadamard_transform,
    search_nearest_neighbours,
)
from tests.llm.corpora import read_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_ids, k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    top_k_scores = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][
            :k
        ]
        top_k_scores |= {(query_id, int(ids[row])): scores[row] for row in nearest}
    return top_k_scores


def recall(retrieved, ground_truth):
    hits = [row for row in retrieved if (row.query_id, row.vec_id) in ground_truth]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], abs=1e-12)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(np.kron(h2, h2), h2) / np.sqrt(8)
    )


def test_probing_starts_at_query_bucket_and_can_cover_all_buckets():
    hashing = CrossPolytopeHashing(width=6, bits=6, tables=2)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    probed_buckets = hashing.probe(vectors, 1, hashing.buckets)
    assert (probed_buckets[:, :1] == hashing.probe(3 * vectors, 1, 1)).all()
    assert (np.sort(probed_buckets) == np.arange(64, 128)).all()


def test_recall_on_sample_embeddings(spark, large_region):
    rows = read_rows(large_region, "embeddings", "vec_id", "embedding")
    result = find_nearest_neighbours(spark, large_region).collect()
    ground_truth = brute_force(rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0])
    assert len(result) == len(ground_truth) and recall(result, ground_truth) >= 0.9


def test_recall_holds_beyond_tuning_sample_and_with_skewed_buckets(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 12))
    matrix[::3] = matrix[0] + 0.01 * matrix[::3]
    rows = list(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = vectors.filter("vec_id % 5 = 0")
    result = search_nearest_neighbours(
        vectors, queries, tables=3, tuning_queries=100, bucket_rows=32, tile_rows=150
    ).collect()
    assert recall(result, brute_force(rows, range(0, 3000, 5))) >= 0.9


def test_ranks_tile_of_tied_vectors_in_bounded_memory():
    # Scaling a vector by powers of two gives exactly equal cosine similarities.
    scaled_vectors = np.ldexp(
        np.random.default_rng(0).normal(size=256), np.arange(5000)[:, None] % 500
    )
    tile = pa.table({"vec_id": np.arange(5000), "embedding": list(scaled_vectors)})
    tracemalloc.start()
    _, neighbour_ids, _ = _find_top_k_matches(tile.slice(4900), tile, 256, 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert neighbour_ids.tolist() == [0, 1, 2, 3, 4] * 100 and peak_bytes < 128e6


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(20)] + list(
        enumerate(invalid_vectors, -6)
    )
    rows += [
        (None, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (30, [-1e300, -2e300]),
        (31, [-1e-300]),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS bucket", "3 AS rank"
    )
    result = search_nearest_neighbours(
        vectors, vectors.filter("vec_id < 0 OR vec_id IN (1, 19, 30)"), k=3
    )
    assert [
        (row.query_id, row.rank, row.vec_id) for row in sorted(result.collect())
    ] == [
        (query_id, rank, vec_id)
        for query_id, neighbour_ids in (
            (1, (0, 2, 3)),
            (19, (0, 1, 2)),
            (30, (31, 0, 1)),
        )
        for rank, vec_id in enumerate(neighbour_ids, 1)
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0])][:count], SCHEMA
    )
    assert search_nearest_neighbours(vectors, vectors).count() == count * (count - 1)


def test_outlier_query_still_returns_k_neighbours(spark):
    matrix = 1 + 1e-3 * np.random.default_rng(2).normal(size=(200, 16))
    matrix[0] *= -1
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    result = (
        search_nearest_neighbours(vectors, vectors).select("query_id", "rank").collect()
    )
    assert sorted(result) == [
        (query_id, rank) for query_id in range(200) for rank in range(1, 6)
    ]
