"""Vector searches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenalytics.llm.exact_search import exact_top_k
from arenalytics.llm.permutation_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9000, None, 1), (9050, [0.5, None] * 6, 1), (9100, [float("nan")] * 12, 1), (9150, [float("inf")] * 12, 1), (9200, [], 1)]


def vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    rows = (rng.normal(size=(8, 12))[rng.integers(0, 8, n)] + 0.5 * rng.normal(size=(n, 12))).astype("f4")
    rows[n // 2 : n // 2 + n // 5] = rows[0]  # a large group of equal vectors
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best(scores, ids, k):
    return np.lexsort((ids, -scores))[:k]


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 100, "block_queries": 7}])
def test_exact_search_equals_brute_force(spark, blocks):
    x = vectors(700)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD, SCHEMA)
    rows = exact_top_k(frame, F.col("vec_id") % 50 == 0, 5, **blocks).collect()
    whole, ids, expected = np.floor(256 * x.astype("f8")).astype(int), np.arange(len(x)), set()
    for q in range(0, len(x), 50):
        scores = whole @ whole[q]
        scores[q] = -(10**9)
        expected |= {(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best(scores, ids, 5))}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == expected


def test_permutation_index_recall_and_scores(spark):
    x = vectors(3000, 2)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + [*ODD, (9250, [0.0] * 12, 1)], SCHEMA)
    rows = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20, block_rows=1000).collect()
    exact, found = x.astype("f8"), {}
    for r in rows:
        assert r.score == pytest.approx(float(exact[r.query_id] @ exact[r.vec_id]), abs=1e-12)
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20)) and all(len(v) == 20 and q not in v for q, v in found.items())
    hits = 0
    for q, got in found.items():
        scores = (exact * exact[q]).sum(1)
        scores[q] = -9
        hits += len(set(got) & set(best(scores, np.arange(len(x)), 20).tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_recall_with_vectors_of_unequal_length(spark):
    x = vectors(2000, 3) * np.random.default_rng(3).uniform(0.2, 3, (2000, 1)).astype("f4")
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    hits, exact = 0, x.astype("f8")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20).collect()}
    for q in range(0, 2000, 20):
        scores = (exact * exact[q]).sum(1)
        scores[q] = -(10**9)
        hits += sum((q, i) in found for i in best(scores, np.arange(2000), 20).tolist())
    assert hits / len(found) >= 0.9


def test_each_repeated_query_row_has_its_own_hits(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [0.5, 0.0], 0), (2, [0.25, 0.0], 0), (3, [0.125, 1.0], 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    for search in (exact_top_k, nearest_neighbours):
        found = sorted((r.query_id, r["rank"], r.vec_id) for r in search(frame, F.col("vec_id") == 0, 3).collect())
        assert found == [(0, 1, 0), (0, 1, 0), (0, 2, 1), (0, 2, 1), (0, 3, 2), (0, 3, 2)]


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0, 0.0], 0), (2, [3.0], 0)], SCHEMA)
    for search in (exact_top_k, nearest_neighbours):
        rows = search(few, F.col("vec_id") == 0, 5).collect()
        assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [(0, 1, 1)]
        assert search(few.limit(0), F.col("vec_id") == 0, 5).count() == 0
