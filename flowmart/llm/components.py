"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.workspace import shared_folder

EDGE = "a long, b long"
#: Nodes that one task joins in memory before it writes what it has found.
FOREST_NODES = 200_000


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of each stretch of edges, as edges from every node to its tree's least node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def stars() -> pa.RecordBatch:
        pairs = [(x, r) for x in parent if (r := root(x)) != x]
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        edges = np.unique(np.stack([c.to_numpy() for c in batch.columns]), axis=1)
        for a, b in edges.T.tolist():
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > FOREST_NODES:
            yield stars()
            parent.clear()
    yield stars()


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Fewer edges ``(a, b)`` that connect the same nodes; each task works on what it holds."""
    return edges.select("a", "b").mapInArrow(_forests, EDGE)


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its least node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the least node it knows; the number of rounds grows with the logarithm of
    the longest path.  Minima are combined before each shuffle and no node's
    neighbours are gathered, so a node may have any number of them.
    """
    shared_folder(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = small.select("e.a", "e.b").where("a > b").distinct().checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
