"""Clusters of bit planes against plain arithmetic on whole vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from flowmart.llm import bitplane_clusters as bp
from flowmart.llm.inputs import table

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, k, rounds, seed, scale=1024):
    """Every vector's (cluster, distance), and the final centroids, with Python's own whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (n, d) for (i, _), (d, n) in zip(kept, assign())}, centroids


def compare(got, rows, k, rounds, seed):
    want, centroids = plain_clusters(rows, k, rounds, seed)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    for r in got:
        assert r.cluster_inertia == sum(d for n, d in want.values() if n == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_products_of_planes_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**27), 2**27, (40, 64)), rng.integers(-(2**27), 2**27, (9, 64))
    assert (bp.products(bp.pack(a, 28), bp.pack(b, 28)) == a @ b.T).all()
    assert (bp.squares(bp.pack(a, 28)) == (a * a).sum(axis=1)).all()


@pytest.mark.parametrize("rounds", [0, 4])
def test_clusters_equal_plain_arithmetic(spark, rounds):
    rng = np.random.default_rng(2)
    good = [(i, (rng.normal(size=64) + i % 5).tolist()) for i in range(300)]
    good = [(i, good[0][1]) if i % 3 == 0 else (i, v) for i, v in good]  # a third of all vectors are equal
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [float("nan")] * 64), (904, [None] + [1.0] * 63), (905, [float("inf")] * 64)]
    frame = spark.createDataFrame([(i, v, "own") for i, v in good + odd], SCHEMA).repartition(7)
    compare(bp.clusters(frame, 6, rounds, seed=3).collect(), good, 6, rounds, 3)


def test_few_no_and_huge_vectors(spark):
    few = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    compare(bp.clusters(spark.createDataFrame([(*r, "") for r in few], SCHEMA), 8, 3, seed=0).collect(), few, 8, 3, 0)
    assert bp.clusters(spark.createDataFrame([], SCHEMA), 8, 3).collect() == []
    huge = spark.createDataFrame([(None, [1e300] * 64, ""), (2, [-1e300] * 64, ""), (2, [-1e300] * 64, "")], SCHEMA)
    got = bp.clusters(huge, 1, 0).collect()
    assert sorted(r.distance for r in got) == [0, 0, 64 * (2**28 - 1) ** 2]


def test_embeddings_of_the_tables(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in table(spark, sf0001, "embeddings").collect()]
    compare(bp.embedding_clusters(spark, sf0001).collect(), rows, 8, 10, 3)
