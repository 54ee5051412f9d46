"""Importance resampling of documents towards the texts of a target.

Words and pairs of neighbouring words are counted in hashed buckets.  A bucket's
gain says how much more common its features are in the target than among the
documents; documents whose features have a high mean gain are drawn more often.

A document's bucket counts are held as bit planes: plane ``i`` has a bit for each
bucket whose count has binary digit ``i``.  The gains are held likewise, positive and
negative ones apart.  The sum of all gains is then a sum over pairs of planes, each
worth a power of two times the number of bits set in both, which is exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.llm.ordering import placed

BUCKETS = 10_000
#: Bytes of lower-cased UTF-8 text that belong to words: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Documents whose bucket counts are held at a time.
SLICE = 256


def word_hashes(text: bytes | None) -> tuple[list[int], list[int]]:
    """Hashes of a text's words, and of its pairs of neighbouring words joined by a space."""
    words = WORD.findall((text or b"").lower())
    single = [crc32(w) for w in words]
    return single, [crc32(b" " + w, before) for before, w in zip(single, words[1:])]


def bucket_counts(text: bytes | None) -> tuple[np.ndarray, int]:
    """How many features fall into each bucket, and the number of words."""
    single, pairs = word_hashes(text)
    return np.bincount(np.array(single + pairs, np.int64) % BUCKETS, minlength=BUCKETS), len(single)


def planes(numbers: np.ndarray) -> np.ndarray:
    """``[digit, row, word]``: the binary digits of whole numbers from 0 up, 64 numbers to a word."""
    digits = max(1, int(numbers.max(initial=0)).bit_length())
    padded = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 64)))
    return np.stack([np.packbits(((padded >> i) & 1).astype(np.uint8), axis=1).view(np.uint64) for i in range(digits)])


def gain_sums(counts: np.ndarray, gains: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The sum of count times gain for each row of ``counts``; ``gains`` holds the planes of positive and negative ones."""
    out = np.zeros(len(counts), np.int64)
    for i, plane in enumerate(planes(counts)):
        for sign, parts in zip((1, -1), gains):
            for j, part in enumerate(parts):
                out += sign * np.bitwise_count(plane & part).sum(axis=1, dtype=np.int64) << (i + j)
    return out


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every task adds up its own texts first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += bucket_counts(value.as_py())[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "features"])

    parts = texts.select(F.col(text).cast("binary").alias("text")).mapInArrow(counted, "bucket long, features long")
    out = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        out[row.bucket] = row.features
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    s, t, every, aimed = corpus.tolist(), target.tolist(), int(corpus.sum()), int(target.sum())
    ratio = lambda a, b: (b + 1) * (every + BUCKETS) / ((a + 1) * (aimed + BUCKETS))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(s, t)], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of each row: the mean gain of its features, rounded down; 0 without features."""
    signed = tuple(planes(np.maximum(part, 0)[None, :]) for part in (gains, -gains))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                counts, words = zip(*(bucket_counts(value.as_py()) for value in part["text"]))
                counts = np.stack(counts)
                features = counts.sum(axis=1)
                weight = gain_sums(counts, signed) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for each row of ``docs``; those drawn have a ``rank``.

    ``percent`` of the documents with at least ``min_words`` words are drawn without
    replacement, each with a chance that grows with the exponential of its weight:
    a score is the weight plus noise that depends on ``seed`` and the id alone, and
    the highest scores win, smaller ids first among equal ones.  ``target`` gives the
    texts to come close to, in a column of the same name.

    Null and empty texts have no features and weight 0.  Rows without an id have no
    noise, so no score and no rank, and do not count as documents to draw from.
    Repeated rows count, and can be drawn, as often as they occur.
    """
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target, text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn_at = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(F.ln(-F.ln(drawn_at)) * -1000)
    scored = weighed(docs, gains, id, text).withColumn("score", score)
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    ranked = placed(scored.withColumn("eligible", eligible), F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    many = F.lit(ranked.where("eligible").count() * percent // 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("place") <= many), F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn towards the benchmark's texts; every document with its weight."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
