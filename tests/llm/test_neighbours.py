import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.llm import queries
from tillhouse.llm.dimension_scan import DimensionScan
from tillhouse.llm.neighbours import (
    IndexConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)


def to_embedding_table(rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows))
            for name in ("vector", "rank", "score", "list")
        }
    )


def cosine(a, b):
    a = np.float64(np.float32(a))
    b = np.float64(np.float32(b))
    return float(a @ b / math.sqrt(a @ a) / math.sqrt(b @ b))


def brute_force(vectors, query_id, k=5):
    candidates = sorted(
        (-cosine(vectors[query_id], vector), n)
        for n, vector in vectors.items()
        if n != query_id
    )
    return [(query_id, rank + 1, n) for rank, (_, n) in enumerate(candidates[:k])]


def test_recall_on_random_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            np.float32(rng.normal(size=(3000, 64)) * rng.lognormal(size=(3000, 1)))
        )
    )
    pq.write_table(
        to_embedding_table(list(vectors.items())), tmp_path / "embeddings.parquet"
    )
    actual = (
        queries.similar_embeddings(spark, str(tmp_path))
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [
        hit for query_id in range(0, 3000, 50) for hit in brute_force(vectors, query_id)
    ]
    assert [row[:2] for row in actual] == [hit[:2] for hit in expected]
    assert len(
        {(row.query_id, row.vec_id) for row in actual} & {hit[::2] for hit in expected}
    ) >= 0.95 * len(expected)
    exact_scores = [
        cosine(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-14)


def test_splits_skewed_inverted_lists_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 20))
    matrix[::3] = matrix[0]
    matrix[1::3] = matrix[1] + 0.05 * matrix[1::3]
    embeddings = spark.createDataFrame(
        to_embedding_table(list(enumerate(np.float32(matrix))))
    )
    query_df = embeddings.filter("vec_id % 10 = 0")
    approximate = nearest_neighbours(
        embeddings, query_df, tuning=IndexConfig(block_rows=16)
    )
    exact = exact_neighbours(embeddings, query_df)
    expected = [
        hit
        for query_id in range(0, 900, 10)
        for hit in brute_force(dict(enumerate(matrix)), query_id)
    ]
    assert sorted(row[:3] for row in exact.collect()) == expected
    assert recall(approximate, exact) >= 0.95
    assert [
        row.vec_id
        for row in approximate.filter("query_id = 0").orderBy("rank").collect()
    ] == [3, 6, 9, 12, 15]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1, 0], 1: [-3e38, 0], 2: [1e-40, 1e-40], 3: [0, 2]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, math.inf],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        (3, [0, 2]),
        (3, [5, 5]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings = spark.createDataFrame(to_embedding_table(rows))
    actual = sorted(
        row[:3] for row in nearest_neighbours(embeddings, embeddings).collect()
    )
    assert actual == [
        hit
        for query_id in valid_vectors
        for hit in brute_force(valid_vectors, query_id)
    ]


def test_searches_remaining_lists_when_probed_lists_have_too_few_candidates(spark):
    embeddings = spark.createDataFrame(
        to_embedding_table(
            list(enumerate(np.float32(np.random.default_rng(2).normal(size=(200, 8)))))
        )
    )
    neighbours = nearest_neighbours(
        embeddings,
        embeddings.filter("vec_id < 3"),
        k=60,
        tuning=IndexConfig(list_recall=0),
    )
    assert neighbours.count() == 180


def test_dimension_scan_prunes_distant_vectors_early_and_keeps_the_nearest():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(50, 128)), 20, axis=0) + 0.3 * rng.normal(
        size=(1000, 128)
    )
    points = np.float32(points / np.linalg.norm(points, axis=1, keepdims=True))
    query_vectors = points[::20]
    candidate_mask = np.ones((50, 1000), bool)
    query_idx, point_idx, fraction_scanned = DimensionScan().survivors(
        query_vectors, points, candidate_mask, np.full(50, np.inf), 5
    )
    nearest = np.argsort(-query_vectors @ points.T, axis=1)[:, :5]
    assert all(set(nearest[n]) <= set(point_idx[query_idx == n]) for n in range(50))
    assert fraction_scanned < 0.2
