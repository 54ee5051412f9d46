"""Mixing: weights that meet their target, whole epochs, and equal mixtures in every block."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowmart.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "abcd"[(i % 10 > 5) + (i % 10 > 7) + (i % 10 > 8)], 5 + i * 7 % 11) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, source string, n long")


def shares(frame):
    total = Counter({r.source: r.n for r in frame.groupBy("source").agg(F.sum("n").alias("n")).collect()})
    return {s: n / sum(total.values()) for s, n in total.items()}


def test_repetition_limit_keeps_every_document(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 50)
    mixed = mixing.mix(docs, F.col("n"), max_repeats=2.5, block_tokens=4000).cache()
    times = Counter(r.doc_id for r in mixed.collect())
    assert len(times) == 4000 and max(times.values()) == 3
    tokens = {r.source: r.n for r in docs.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    read = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    repeats = {s: read[s] / tokens[s] for s in tokens}
    exponent = 1 - math.log(2.5) / math.log(max(tokens.values()) / min(tokens.values()))
    assert repeats == pytest.approx({s: (max(tokens.values()) / tokens[s]) ** (1 - exponent) for s in tokens}, rel=0.02)
    whole = shares(mixed)
    for block in range(mixed.agg(F.max("block")).first()[0] + 1):
        assert shares(mixed.where(F.col("block") == block)) == pytest.approx(whole, abs=0.02)


def test_entropy_target_and_budget(docs):
    mixed = mixing.mix(docs, F.col("n"), min_entropy=1.3, budget=9000)
    weights = shares(mixed)
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(1.3, abs=0.01)
    assert mixed.agg(F.sum("n")).first()[0] == pytest.approx(9000, rel=0.02)


@pytest.mark.parametrize("sent", [0, 100_000])
def test_odd_rows(spark, monkeypatch, sent):
    monkeypatch.setattr(mixing, "SENT_SOURCES", sent)
    rows = [(1, None, 5), (1, None, 5), (None, "", 3), (2, "a", 0), (3, "b", 0), (4, "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long").withColumn("block", F.lit("old")).withColumn("tokens", F.lit(1))
    got = mixing.mix(docs, F.col("n"), max_repeats=1.0)
    assert Counter((r.doc_id, r.source, r.n) for r in got.collect()) == Counter(rows)
    assert got.columns == ["doc_id", "source", "n", "tokens", "epoch", "block", "shuffle_key"]
    assert mixing.mix(docs.limit(0), F.col("n"), max_repeats=4.0).count() == 0
    with pytest.raises(ValueError):
        mixing.mixing_exponent(docs)


def test_word_count(spark):
    texts = spark.createDataFrame([("a  b\nc",), (None,), ("",)], "t string")
    assert [r[0] for r in texts.select(mixing.word_count(F.col("t"))).collect()] == [3, 0, 0]


def test_corpora_of_any_size(spark):
    rows = [(i, "ab"[i % 2], 10**12) for i in range(10)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.col("n"), max_repeats=1.0).collect()
    assert Counter((r.doc_id, r.source, r.n) for r in got) == Counter(rows)
    assert len({r.block for r in got}) == 5  # the two sources are laid out side by side


def test_mixed_documents_of_the_tables(spark):
    """Weights of the registered job worked out by hand from the words of each source."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    words = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        words.setdefault(r.source, {})[r.doc_id] = len((r.text or "").split())
    sizes = {s: sum(d.values()) for s, d in words.items()}
    largest = max(sizes.values())
    exponent = max(0.0, 1 - math.log(4) / math.log(largest / min(sizes.values())))
    times = Counter((r.source, r.doc_id) for r in mixing.mixed_sources(spark, folder).collect())
    assert times.keys() == {(s, i) for s, d in words.items() for i in d}
    for source, docs in words.items():
        read, longest = sum(times[source, i] * n for i, n in docs.items()), max(docs.values())
        assert abs(read - sizes[source] * (largest / sizes[source]) ** (1 - exponent)) <= longest + 0.001 * sizes[source]
