"""Approximate nearest neighbours in a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.llm.vectors import matrix, merged_tops, tile_tops, usable, without_itself
from flowmart.workspace import shared_folder

#: Vectors that the tree is fitted on at most, rows of that sample per leaf, children per node.
SAMPLE, LEAF_ROWS, BRANCHES = 16_384, 48, 8
#: Queries whose true neighbours set the number of leaves to visit, and the recall they must reach.
CALIBRATION, RECALL = 128, 0.97


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length: the nearest then has the largest inner product."""
    rest = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([rows, rest])


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


@dataclass
class Node:
    """Centres of the children and the children, which are nodes or numbers of leaves."""

    centres: np.ndarray
    children: list = field(default_factory=list)


class ClusterTree:
    """Splits space by k-means, and each part again, down to numbered leaves."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest, self.leaves, self.random = longest, 0, np.random.default_rng(7)
        self.root = self._grow(lifted(sample, longest))

    def _grow(self, rows: np.ndarray):
        distinct = np.unique(rows, axis=0) if len(rows) > LEAF_ROWS else rows[:1]
        if len(distinct) < 2:
            self.leaves += 1
            return self.leaves - 1
        centres = distinct[self.random.permutation(len(distinct))[:BRANCHES]]
        for _ in range(10):
            own = nearest(rows, centres)
            centres = np.array([rows[own == i].mean(axis=0) for i in np.unique(own)])
        own = nearest(rows, centres)
        used = np.unique(own)
        if len(used) < 2:
            self.leaves += 1
            return self.leaves - 1
        return Node(centres[used], [self._grow(rows[own == i]) for i in used])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that holds each vector."""
        out = np.zeros(len(vectors), np.int64)

        def descend(node, at: np.ndarray, rows: np.ndarray) -> None:
            if isinstance(node, Node):
                own = nearest(rows, node.centres)
                for i in np.unique(own):
                    descend(node.children[i], at[own == i], rows[own == i])
            else:
                out[at] = node

        descend(self.root, np.arange(len(vectors)), lifted(vectors, self.longest))
        return out

    def visit(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves in best-bin-first order: the closest unopened node of the whole tree is opened next."""
        query, found, order = np.append(query, 0.0), [], 0
        queue = [(0.0, order, self.root)]
        while queue and len(found) < leaves:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, Node):
                for far, child in zip(((node.centres**2).sum(axis=1) - 2 * node.centres @ query).tolist(), node.children):
                    order += 1
                    heapq.heappush(queue, (far, order, child))
            else:
                found.append(node)
        return found


def _placed(tree: ClusterTree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf_of(matrix(batch["vector"])) if len(batch) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(leaves)], ["vec_id", "vector", "leaf"])

    return run


def _visits(tree: ClusterTree, leaves: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                visited = [tree.visit(q, leaves) for q in matrix(part["vector"])]
                rows = np.repeat(np.arange(len(part)), [*map(len, visited)])
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([part["query_id"], part["vector"], pa.array(np.concatenate(visited), pa.int64())], ["query_id", "vector", "leaf"])

    return run


def leaves_to_visit(tree: ClusterTree, queries: list, truth: list) -> int:
    """The fewest visited leaves that find ``RECALL`` of the true neighbours ``(query_id, leaf)`` of the queries."""
    place = {q.query_id: {leaf: n for n, leaf in enumerate(tree.visit(np.array(q.vector), tree.leaves), 1)} for q in queries}
    needed = np.sort([place[t.query_id][t.leaf] for t in truth])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else tree.leaves


def near_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: close to each query's ``k`` largest inner products among all other rows.

    ``vectors`` is ``(vec_id, vector)``.  The tree is fitted on up to ``SAMPLE`` rows
    and holds every row.  An exact search for up to ``CALIBRATION`` queries tells how
    many leaves must be visited for a recall of ``RECALL``.  Equal vectors share their
    scores, so a search needs only the ``k + 1`` smallest ids of each vector, and
    looks once for equal queries.  Ties go to the smaller ``vec_id``; zero vectors
    take no part.
    """
    shared_folder(vectors.sparkSession)
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    sample = vectors.select("vector", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(SAMPLE).collect()
    tree = ClusterTree(np.array([r.vector for r in sample]), longest) if sample else None
    if tree is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)

    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    placed = vectors.withColumn("n", first).where(F.col("n") <= k + 1).select("vec_id", "vector").mapInArrow(_placed(tree), "vec_id long, vector array<double>, leaf long").checkpoint()
    asked = vectors.where(is_query).select(F.col("vec_id").alias("own_id"), "vector")
    distinct = asked.groupBy("vector").agg(F.min("own_id").alias("query_id")).select("query_id", "vector").checkpoint()

    known = distinct.orderBy(F.xxhash64("query_id")).limit(CALIBRATION).checkpoint()
    exact = merged_tops(tile_tops(known.withColumn("leaf", F.lit(0)), placed.withColumn("leaf", F.lit(0)), k), k, 1)
    truth = exact.join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    leaves = leaves_to_visit(tree, known.collect(), truth)

    searched = distinct.mapInArrow(_visits(tree, leaves), "query_id long, vector array<double>, leaf long")
    found = merged_tops(tile_tops(searched, placed, k + 1), k + 1, leaves)
    named = asked.join(distinct, "vector").select("own_id", "query_id").join(found, "query_id")
    return without_itself(named.select(F.col("own_id").alias("query_id"), "rank", "vec_id", "score"), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return near_vectors(usable(table(spark, folder, "embeddings")), F.col("vec_id") % 20 == 0, 20)
