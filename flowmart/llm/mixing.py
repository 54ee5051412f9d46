"""Mixing sources to target weights, as a stream of blocks that all hold the same mixture."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.workspace import shared_folder

#: Exponents tried in one pass over the sources, and passes; each narrows the interval to one step.
TRIED, PASSES = 33, 5
#: Documents whose order within a source is settled together.
BUCKET_DOCUMENTS = 1000
#: Up to this many sources their weights are sent to every task (about 10 MB); beyond it, they are joined by a shuffle.
SENT_SOURCES = 100_000
ADDED = ("epoch", "block", "shuffle_key")


def word_count(text: Column) -> Column:
    """Words separated by white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sizes: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None) -> float:
    """The exponent between 0 and 1 that turns token shares into weights.

    1 keeps the natural shares, 0 gives every source the same weight.  With
    ``max_repeats`` it is the lowest exponent at which no source is read more
    often than that while every document is read once; with ``min_entropy`` (in
    nats) the highest one whose weights have that entropy.  ``sizes`` holds the
    positive ``size`` of each source; it is summed up for each exponent, never
    collected.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    largest = sizes.agg(F.max("size")).first()[0]
    if largest is None:
        return 1.0
    low, high, share = 0.0, 1.0, F.col("size") / F.lit(float(largest))
    for _ in range(PASSES):
        step = (high - low) / (TRIED - 1)
        tried = F.explode(F.array(*[F.lit(low + i * step) for i in range(TRIED)])).alias("exponent")
        weighed = sizes.select(share.alias("share"), tried).withColumn("raw", F.pow("share", "exponent"))
        total, logs = F.sum("raw"), F.sum(F.col("raw") * F.ln("share"))
        rows = weighed.groupBy("exponent").agg(
            (F.ln(total) - F.col("exponent") * logs / total).alias("entropy"),
            F.max(F.pow("share", F.col("exponent") - 1)).alias("repeats"),
        ).orderBy("exponent").collect()
        if max_repeats is not None:
            met = [r.exponent for r in rows if r.repeats <= max_repeats * (1 + 1e-12)]
            low, high = (max(low, met[0] - step), met[0]) if met else (high, high)
        else:
            met = [r.exponent for r in rows if r.entropy >= min_entropy - 1e-12]
            low, high = (met[-1], min(high, met[-1] + step)) if met else (low, low)
    return high if max_repeats is not None else low


def mix(docs: DataFrame, tokens: Column, max_repeats: float | None = None, min_entropy: float | None = None,
        budget: int | None = None, block_tokens: int = 1 << 22, seed: int = 0, id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` as they are to be read in training, with ``epoch``, ``block`` and ``shuffle_key``.

    A source's weight is its share of all tokens to the power that
    ``mixing_exponent`` finds.  Each source is read in a new random order per
    epoch until its weight times ``budget`` tokens are reached; by default the
    budget is the least with which every document is read at least once.  The
    tokens of a source are spread evenly over the blocks, so each block of about
    ``block_tokens`` tokens holds the same mixture; read a block by ``shuffle_key``.

    Null is a source like any other.  Documents without tokens are read once per
    whole epoch.  Repeated rows count as often as they occur.  Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    shared_folder(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ADDED]
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(id).alias("id"), name.alias("name"), tokens.alias("tokens"))
    sizes = rows.groupBy("name").agg(F.sum("tokens").alias("size"), F.count("*").alias("documents")).checkpoint()
    exponent = mixing_exponent(sizes.where("size > 0"), max_repeats, min_entropy)

    raw = F.pow(F.col("size").cast("double"), F.lit(exponent))
    total, least = sizes.where("size > 0").agg(F.sum(raw), F.max(F.col("size") / raw)).first()
    tokens_read = budget if budget is not None else (total or 1.0) * (least or 1.0)
    blocks = max(1, math.ceil(tokens_read / block_tokens))
    repeats = F.when(F.col("size") > 0, raw / F.lit(total or 1.0) * tokens_read / F.col("size")).otherwise(1.0)
    plan = sizes.select("name", "size", F.ceil(F.col("documents") / BUCKET_DOCUMENTS).alias("buckets"), F.round(repeats, 9).alias("repeats"))

    plan = F.broadcast(plan) if sizes.count() <= SENT_SOURCES else plan  # spares a shuffle on a source that may hold most rows

    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int"), F.lit(1)) - 1)).alias("epoch")
    read = rows.join(plan, "name").select("*", epochs).withColumn("shuffle_key", F.xxhash64(F.lit(seed), "epoch", "name", "id"))
    read = read.withColumn("bucket", F.pmod("shuffle_key", "buckets"))
    place = ["name", "epoch", "bucket"]
    earlier = Window.partitionBy("name", "epoch").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = read.groupBy(place).agg(F.sum("tokens").alias("held")).select(*place, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(place).orderBy("shuffle_key").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("epoch") * F.col("size") + F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    end = F.col("repeats") * F.col("size")
    return (
        read.join(before, place)
        .withColumn("at", at)
        .where((F.col("epoch") + 1 <= F.col("repeats")) | (F.col("at") < end))
        .withColumn("block", F.least(F.floor(F.coalesce(F.try_divide(F.col("at").cast("double"), end) * blocks, F.lit(0))), F.lit(blocks - 1)).cast("long"))
        .select("doc.*", *ADDED)
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reading order of all documents, small sources being read up to four times."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix(docs, F.col("n_words"), max_repeats=4.0)
