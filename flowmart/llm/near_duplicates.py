"""Groups of documents that are linked by a high Jaccard index of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.components import components, spanning_edges
from flowmart.llm.inputs import table
from flowmart.llm.shingles import alike_keys, forget_words, linked_groups, set_key, shingle_set
from flowmart.workspace import shared_folder

#: Sets compared in one tile; larger groups of candidates are compared tile by tile.
TILE_SETS = 1024
#: Rows a task gathers before it passes them on.
ROWS = 1 << 16


def _longs(*columns) -> list[pa.Array]:
    return [pa.array(np.asarray(c).astype(np.uint64).view(np.int64) if getattr(c, "dtype", None) == np.uint64 else c, pa.int64()) for c in columns]


def _named_sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s)) for t in batch["text"] for s in [shingle_set(t.as_py(), width)]]
            yield pa.RecordBatch.from_arrays([batch["id"], *_longs([n for n, _ in sets], [name for _, name in sets])], ["id", "n_shingles", "set"])
        forget_words()

    return run


def _set_keys(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task give their keys once
        for batch in batches:
            keys, names, rows = [], [], 0
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                name = set_key(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    keys.append(alike_keys(shingles, percent))
                    names.append(name)
                    rows += len(keys[-1])
                if rows >= ROWS:
                    yield pa.RecordBatch.from_arrays(_longs(np.concatenate(keys), np.repeat(names, [*map(len, keys)])), ["key", "set"])
                    keys, names, rows = [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(_longs(np.concatenate(keys), np.repeat(names, [*map(len, keys)])), ["key", "set"])
            if len(seen) > 1 << 20:
                seen.clear()
        forget_words()

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and set: an edge between each set and the next one of the same key."""
    key, name = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key, name = np.r_[key[-1:], batch["key"].to_numpy()], np.r_[name[-1:], batch["set"].to_numpy()]
        at = np.flatnonzero((key[1:] == key[:-1]) & (name[1:] != name[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(name[at + 1]), pa.array(name[at])], ["a", "b"])


def _sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                sets = [shingle_set(t.as_py(), width) for t in batch["text"][start : start + 256]]
                yield pa.RecordBatch.from_arrays([*_longs([set_key(s) for s in sets]), pa.array([s.tobytes() for s in sets], pa.binary())], ["set", "shingles"])
        forget_words()

    return run


def _tile_links(percent: int) -> Callable:
    """From rows sorted by tile: edges that join the linked sets of each tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, names, sets = None, [], []

        def links() -> pa.RecordBatch:
            group = linked_groups(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
            own = np.array(names, np.int64)
            joined = np.flatnonzero(group != np.arange(len(sets)))
            return pa.RecordBatch.from_arrays([pa.array(own[joined]), pa.array(own[group[joined]])], ["a", "b"])

        for batch in batches:
            for t, name, shingles in zip(batch["tile"].to_pylist(), batch["set"].to_pylist(), batch["shingles"]):
                if t != tile:
                    if len(sets) > 1:
                        yield links()
                    tile, names, sets = t, [], []
                if not names or names[-1] != name:
                    names.append(name)
                    sets.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
        if len(sets) > 1:
            yield links()

    return run


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """Candidates ``(set, n_shingles, component)`` with each ``tile`` in which they are compared.

    A component of up to ``TILE_SETS`` sets is one tile.  A larger one is cut into
    size bands, and each band into cells; every two cells of the same or of
    neighbouring bands make a tile, as sets further apart in size can't be alike.
    """
    total = candidates.groupBy("component").agg(F.count("*").alias("total"))
    band = F.when(F.col("total") <= TILE_SETS, 0).otherwise(F.floor(F.log("n_shingles") / float(np.log(100 / percent)))).cast("int")
    banded = candidates.join(total, "component").withColumn("band", band)
    cells = banded.groupBy("component", "band").agg(F.ceil(F.count("*") * 2 / TILE_SETS).cast("int").alias("cells"), F.max("total").alias("total"))
    cells = cells.withColumn("cells", F.when(F.col("total") <= TILE_SETS, 1).otherwise(F.col("cells")))
    by_band = cells.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "cells"))).alias("cells"))
    own = F.struct("band", F.pmod(F.xxhash64("set"), F.col("cells")[F.col("band")]).cast("int").alias("cell"))

    def others(step: int) -> Column:
        near = F.col("band") + step
        count = F.coalesce(F.try_element_at("cells", near), F.lit(0))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda c: F.struct(near.alias("band"), c.alias("cell")))).otherwise(F.array().cast("array<struct<band:int,cell:int>>"))

    return (
        banded.join(by_band, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.concat(others(-1), others(0), others(1))))
        .select("set", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )


def duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when the Jaccard index of their sets of ``words``-word
    shingles is ``percent`` or more; a component is all that links reach, named by
    its smallest id.  Equal sets count once and copies are never paired up.
    Documents without words have no shingles and stay alone; null texts count as
    wordless.  Rows with a null id take part and are no one's name unless all of
    the component's ids are null.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    named = docs.mapInArrow(_named_sets(words), f"id {kind}, n_shingles long, set long").checkpoint()
    keys = docs.select("text").mapInArrow(_set_keys(words, percent), "key long, set long")
    near = keys.repartition("key").sortWithinPartitions("key", "set").mapInArrow(_neighbours, "a long, b long")
    candidates = components(spanning_edges(near)).select(F.col("node").alias("set"), "component")

    firsts = named.where("n_shingles > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    candidates = firsts.join(candidates, "set").checkpoint()
    chosen = candidates.select(F.col("id").alias("chosen"))
    sets = docs.join(chosen, F.col("id").eqNullSafe(F.col("chosen")), "left_semi").select("text").mapInArrow(_sets(words), "set long, shingles binary")
    tiles = _tiles(candidates.select("set", "n_shingles", "component"), percent).join(sets, "set")
    links = tiles.repartition("tile").sortWithinPartitions("tile", "set").mapInArrow(_tile_links(percent), "a long, b long")

    joined = components(links).withColumnRenamed("node", "set")
    grouped = named.join(joined, "set", "left").withColumn("component", F.coalesce("component", "set")).where("n_shingles > 0")
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = named.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.join(names, "component").select("id", "n_shingles", "component_id").union(alone).withColumnRenamed("id", id)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 85 % or more of their four-word shingles."""
    return duplicate_groups(table(spark, folder, "documents"), words=4, percent=85)
