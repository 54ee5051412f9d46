"""Exact top-k search among vectors by tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.inputs import table

#: Most queries and candidates in one tile, and partial lists merged at a time.
TILE_QUERIES, TILE_VECTORS, FAN_IN = 2048, 2048, 32


def usable(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` in double precision, without vectors that are null, empty or hold a null or non-finite component.

    Vectors shorter than the longest one are filled up with zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where("size(vector) > 0").where(finite)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(queries: np.ndarray, vectors: np.ndarray, whole: bool) -> np.ndarray:
    """Inner products of all rows; exact for whole numbers of any size, cut off at the range of a long."""
    if whole and float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1] >= 2.0**53:
        big = [[int(x) for x in row] for row in queries], [[int(x) for x in row] for row in vectors]
        exact = np.array(big[0], object) @ np.array(big[1], object).T
        return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)
    scores = queries @ vectors.T
    return scores.astype(np.int64) if whole else scores


def tile_tops(queries: DataFrame, vectors: DataFrame, k: int, whole: bool = False) -> DataFrame:
    """The ``k`` best vectors of each tile for each query: ``(query_id, part, vec_id, score)``.

    ``queries`` and ``vectors`` are compared where their ``leaf`` is the same.
    Both sides of a leaf are cut into blocks; each pair of blocks is one tile, so
    a leaf of any size is spread over many tasks.
    """
    count = lambda rows, most, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = count(queries, TILE_QUERIES, "query_blocks").join(count(vectors, TILE_VECTORS, "blocks"), "leaf")
    own = lambda id, n: F.pmod(F.xxhash64(id), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = queries.join(blocks, "leaf").select(F.col("leaf").alias("asked_leaf"), own("query_id", "query_blocks").alias("query_block"), every("blocks").alias("block"), "query_id", F.col("vector").alias("asked"))
    right = vectors.join(blocks, "leaf").select("leaf", every("query_blocks").alias("query_block"), own("vec_id", "blocks").alias("block"), "vec_id", "vector")

    def best(asked: pa.Table, found: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if whole else pa.float64())])
        if not len(asked) or not len(found):
            return schema.empty_table()
        found = found.sort_by("vec_id")  # of equal scores the smaller id is first
        queries, vectors, ids = matrix(asked["asked"]), matrix(found["vector"]), found["vec_id"].to_numpy()
        part = hash((found["leaf"][0].as_py(), found["block"][0].as_py())) & 0xFFFFFFFF
        out = []
        for start in range(0, len(queries), 256):
            scores = products(queries[start : start + 256], vectors, whole)
            order = np.argsort(~scores if whole else -scores, axis=1, kind="stable")[:, :k]
            out.append((ids[order].ravel(), np.take_along_axis(scores, order, axis=1).ravel()))
        per = min(k, len(ids))
        return pa.table([np.repeat(asked["query_id"].to_numpy(), per), np.full(per * len(queries), part), *(np.concatenate(x) for x in zip(*out))], schema=schema)

    kind = "long" if whole else "double"
    return left.groupBy("asked_leaf", "query_block", "block").cogroup(right.groupBy("leaf", "query_block", "block")).applyInArrow(best, f"query_id long, part long, vec_id long, score {kind}")


def merged_tops(tops: DataFrame, k: int, parts: int) -> DataFrame:
    """Merge partial lists in a tree, ``FAN_IN`` at a time, to the ``k`` best of each query, with their ``rank``."""
    best = lambda *keys: Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "vec_id")
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        tops = tops.withColumn("part", F.pmod("part", F.lit(parts))).withColumn("rank", F.row_number().over(best("part"))).where(F.col("rank") <= k).drop("rank")
    return tops.withColumn("rank", F.row_number().over(best())).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def without_itself(found: DataFrame, k: int) -> DataFrame:
    """Drop each query's own row from lists of ``k + 1`` and close the gap it leaves."""
    own = F.max(F.when(F.col("vec_id") == F.col("query_id"), F.col("rank"))).over(Window.partitionBy("query_id"))
    ranked = found.withColumn("own", own).where("vec_id != query_id")
    return ranked.withColumn("rank", F.col("rank") - F.coalesce((F.col("own") < F.col("rank")).cast("int"), F.lit(0))).where(F.col("rank") <= k).drop("own")


def exact_top(vectors: DataFrame, is_query: Column, k: int, whole: bool = False) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products among all other rows.

    ``vectors`` is ``(vec_id, vector)``; of equal scores the smaller ``vec_id`` goes
    first, and a query with fewer than ``k`` candidates gets all of them.
    """
    rows = vectors.withColumn("leaf", F.lit(0))
    tops = tile_tops(rows.where(is_query).withColumnRenamed("vec_id", "query_id"), rows, k + 1, whole)
    return without_itself(merged_tops(tops, k + 1, -(-vectors.count() // TILE_VECTORS)), k)


def integer_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector, by inner products of components in 256ths."""
    scaled = usable(table(spark, folder, "embeddings")).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return exact_top(scaled, F.col("vec_id") % 50 == 0, 5, whole=True)
