"""Vector searches against all products computed at once."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmart.llm import neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force(rows, queries, k, scale=lambda m: m):
    ids, m = np.array([i for i, _ in rows]), scale(np.array([v for _, v in rows], np.float32).astype(float))
    out = {}
    for i in queries:
        scores = m @ m[ids == i][0]
        out[i] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


def lists(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 8))
    made = [(i, (centres[i % 20] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.3).tolist()) for i in range(3000)]
    return [(i, made[0][1]) if i % 3 == 0 else (i, v) for i, v in made]  # a third of all vectors are equal


def test_exact_search_with_ties_and_odd_vectors(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_VECTORS", 60)
    monkeypatch.setattr(vectors, "TILE_QUERIES", 20)
    odd = [(-50, None), (-100, []), (-150, [float("nan")] * 8), (-200, [None] + [1.0] * 7), (-250, [float("inf")] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    scaled = vectors.usable(frame).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    got = lists(vectors.exact_top(scaled, F.col("vec_id") % 50 == 0, 5, whole=True))
    assert got == brute_force(rows, range(0, 3000, 50), 5, lambda m: np.floor(256 * m))
    few = lists(vectors.exact_top(scaled.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, 5, whole=True))
    assert len(few[0]) == 2
    assert vectors.exact_top(scaled.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_large_whole_numbers():
    a = np.array([[2.0**40, 3.0], [1.0, 1.0]])
    assert vectors.products(a, a, True).tolist() == [[(1 << 63) - 1, (1 << 40) + 3], [(1 << 40) + 3, 2]]


def test_recall_of_the_tree(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows] + [(-20, [0.0] * 8, "x")], SCHEMA)
    got = lists(neighbours.near_vectors(vectors.usable(frame), F.col("vec_id") % 20 == 0, 20))
    want = brute_force(rows, range(0, 3000, 20), 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    assert [i for i, _ in got[0]] == [i for i, _ in want[0]]
    assert neighbours.near_vectors(vectors.usable(frame).limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = lists(neighbours.embedding_neighbours(spark, folder))
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want = brute_force(rows, got, 20)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
