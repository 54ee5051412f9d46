"""Centroid clustering of vectors whose components are stored as bit planes.

A vector of 64 whole numbers becomes one 64-bit word per binary digit: word ``b``
holds digit ``b`` of all components, the last word their signs (two's complement).
The inner product of two vectors is then a sum over pairs of planes, each pair
giving its weight times the number of bits set in both, which is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.workspace import shared_folder

COMPONENTS = 64
#: Components are cut off at this size, so that every squared distance fits a long.
LARGEST = 2**27
#: Vectors that a task works on at a time.
SLICE = 4096


def plane_weights(planes: int) -> np.ndarray:
    """What a set bit of each plane is worth; the last plane holds the signs."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def pack(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of whole numbers, one row of ``planes`` words per row of 64 components."""
    digits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(digits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right``, both given as planes."""
    out = np.zeros((len(left), len(right)), np.int64)
    a, b = plane_weights(left.shape[1]), plane_weights(right.shape[1])
    for i in range(len(a)):
        for j in range(len(b)):
            out += a[i] * b[j] * np.bitwise_count(left[:, i, None] & right[None, :, j])
    return out


def squares(packed: np.ndarray) -> np.ndarray:
    """Inner product of every row with itself."""
    weights = plane_weights(packed.shape[1])
    out = np.zeros(len(packed), np.int64)
    for i in range(len(weights)):
        for j in range(len(weights)):
            out += weights[i] * weights[j] * np.bitwise_count(packed[:, i] & packed[:, j])
    return out


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first of equally near ones, and the squared distance to it."""
    distances = squares(packed)[:, None] + squares(centroids)[None, :] - 2 * products(packed, centroids)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(packed)), cluster]


def _slices(batch: pa.RecordBatch, planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), SLICE):
        part = batch.slice(start, SLICE)
        yield part, part["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def packed_vectors(vectors: DataFrame, scale: int, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, int]:
    """``(vec_id, planes)`` of the usable vectors in ``1/scale`` steps, written out once, and the number of planes."""
    shared_folder(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    step = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e12 / scale)), F.lit(-1e12 / scale)) * scale), F.lit(LARGEST - 1)), F.lit(-LARGEST))
    whole = rows.where(F.size("vector") == COMPONENTS).where(finite).select("vec_id", F.transform("vector", step).alias("vector"))
    low, high = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    planes = max(int(high or 0).bit_length(), int(~(low or 0)).bit_length() if (low or 0) < 0 else 0) + 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                words = pack(part["vector"].flatten().to_numpy().reshape(-1, COMPONENTS), planes).view(np.int64)
                ends = np.arange(0, words.size + 1, planes, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.ListArray.from_arrays(ends, words.ravel())], ["vec_id", "planes"])

    return whole.mapInArrow(packed, "vec_id long, planes array<long>").checkpoint(), planes


def _unpack(words: list[int], planes: int) -> np.ndarray:
    bits = np.unpackbits(np.array(words, np.int64).view(np.uint8).reshape(planes, 8), axis=1, bitorder="little")
    return plane_weights(planes) @ bits


def _moved(packed: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of their vectors; those without vectors stay."""
    k, here = len(centroids), pack(centroids, planes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, weights = np.zeros(k, np.int64), np.zeros((k, COMPONENTS), np.int64), plane_weights(planes)
        for batch in batches:
            for _, rows in _slices(batch, planes):
                cluster, _ = nearest(rows, here)
                count += np.bincount(cluster, minlength=k)
                for c in np.unique(cluster):
                    for b, words in enumerate(np.ascontiguousarray(rows[cluster == c].T)):
                        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                        total[c] += weights[b] * bits.sum(axis=0, dtype=np.int64)
        at = np.indices((k, COMPONENTS)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*at, total.ravel(), np.repeat(count, COMPONENTS))], ["cluster", "component", "total", "members"])

    # Each task sends one row per cluster and component; Spark adds them up.
    added = packed.mapInArrow(sums, "cluster long, component long, total long, members long").groupBy("cluster", "component").agg(
        F.sum(F.col("total").cast("decimal(38)")).alias("total"), F.sum("members").alias("members")).where("members > 0")
    moved = centroids.copy()
    for row in added.collect():
        moved[row.cluster, row.component] = int(row.total) // row.members
    return moved


def clusters(vectors: DataFrame, k: int, rounds: int, scale: int = 1024, seed: int = 0, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each usable vector.

    Vectors take part if they have 64 components, all finite; each component is
    rounded down to a multiple of ``1/scale`` and cut off at 2^27 such steps.
    The ``k`` vectors whose ids, salted with ``seed``, have the smallest hashes are
    the first centroids (fewer, if there are fewer vectors; rows without an id come
    last).  Each round gives every vector to its nearest centroid, the first of
    equally near ones, and moves the centroids to the floored means.  Repeated rows
    count as often as they occur; other columns are ignored.  An inertia beyond the
    range of a long is cut off there.
    """
    spark = vectors.sparkSession
    packed, planes = packed_vectors(vectors, scale, id, vector)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = packed.orderBy(order.asc_nulls_last(), "planes").limit(k).collect()
    centroids = np.array([_unpack(r.planes, planes) for r in starts], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if starts else 0):
        centroids = _moved(packed, planes, centroids)
    here = pack(centroids, planes) if starts else None

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in _slices(batch, planes):
                yield pa.RecordBatch.from_arrays([part["vec_id"], *map(pa.array, nearest(rows, here))], ["vec_id", "cluster", "distance"])

    found = packed.mapInArrow(assigned, "vec_id long, cluster long, distance long").checkpoint()
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)")).alias("inertia")).collect()}
    long = lambda n: min(n, 2**63 - 1)
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(c, long(n), long(sum(inertia.values())), digest(centroids[c])) for c, n in inertia.items()]
    totals = spark.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, by components in 1024ths."""
    return clusters(table(spark, folder, "embeddings"), k=8, rounds=10, seed=3)
