"""Document quality by votes of the most similar labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.llm.memory import release

#: Labelled documents that a model holds at most, and the numbers of terms, latent dimensions and voters.
LABELLED, TERMS, DIMENSIONS, VOTERS = 4096, 1024, 48, 15
#: Terms below this number stand for word shapes, the others for words; the last is a word that repeats the one before.
SHAPES = 384
SHAPE = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1"))
ACCEPTED = 0.7
#: Longer words, such as texts without blanks, count as pieces of this many characters.
PIECE = 64


class WordTerms(dict):
    """The two terms of a word, its shape and itself, as one number; kept while there is room."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 18:
            self.clear()
        shape = word
        for pattern, by in SHAPE:
            shape = pattern.sub(by, shape)
        own = xxhash.xxh3_64_intdigest(word) % (1 << 40)
        self[word] = found = own * SHAPES + xxhash.xxh3_64_intdigest(shape) % SHAPES
        return found


WORDS = WordTerms()


def forget_words() -> None:
    """Free the remembered words; tasks call it when they end."""
    release(WORDS)


def term_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares that terms have in a whole text; zeros for a text without words."""
    words = (text or "").split()
    if not words:
        return np.zeros(TERMS, np.float32)
    if max(map(len, words)) > PIECE:
        words = [word[at : at + PIECE] for word in words for at in range(0, len(word), PIECE)]
    both = np.fromiter(map(WORDS.__getitem__, words), np.int64, len(words))
    own, shape = np.divmod(both, SHAPES)
    counts = np.bincount(np.r_[shape, SHAPES + own % (TERMS - 1 - SHAPES)], minlength=TERMS)
    counts[-1] = np.count_nonzero(own[1:] == own[:-1])
    return np.sqrt(counts / len(words)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """Labelled documents as latent-semantic vectors; at most ``LABELLED`` of them, about 1 MB."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> QualityModel:
        """From the term shares and 0/1 labels of labelled documents."""
        rarity = np.log((1 + len(shares)) / (1 + np.count_nonzero(shares, axis=0)))[:, None] + 1
        weighed = shares * rarity.T
        _, axes = np.linalg.eigh(weighed.T @ weighed)
        projection = (rarity * axes[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
        return cls(projection, unit(shares @ projection).astype(np.float32), labels.astype(np.float32))

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, each weighted by its cosine.

        A document without any similar one gets the share of label 1 among all
        labelled documents, and 0.5 if there are none.
        """
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        cosines = unit(shares @ self.projection) @ self.vectors.T
        near = np.argpartition(cosines, -min(VOTERS, len(self.labels)), axis=1)[:, -VOTERS:]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 8 + 1e-9
        votes = (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)
        return np.where(weights.max(axis=1) > 1e-8, np.clip(votes, 0, 1), self.labels.mean())


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [term_shares(t.as_py()).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.binary())], ["label", "shares"])
    forget_words()


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", text: str = "text") -> QualityModel:
    """Fit on up to ``LABELLED`` labelled documents, chosen by a hash of their ids.

    Rows with a null id or label are left out.  Only the term shares of the chosen
    documents reach the driver, 4 kB each.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # Labels without a document are dropped before the choice, so that it is full.
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED)
    rows = texts.join(F.broadcast(chosen), "id").mapInArrow(_shares, "label int, shares binary").limit(2 * LABELLED).collect()
    shares = np.array([np.frombuffer(r.shares, np.float32) for r in rows]).reshape(-1, TERMS)
    return QualityModel.fit(shares, np.array([r.label for r in rows]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Column of scores from 0 to 1, higher where label 1 is likelier."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.empty(0)]
            for start in range(0, len(texts), 512):
                parts.append(model.scores(np.array([term_shares(t.as_py()) for t in texts.slice(start, 512)])))
            yield pa.array(np.concatenate(parts), pa.float64())
        forget_words()

    return score(text)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring accuracy and never learned from."""
    return F.crc32(F.col(id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
