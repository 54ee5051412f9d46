"""Fingerprints: the lexicon against plain counting, likeness against the Jaccard index of the terms."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowmart.llm import fingerprints as fp
from flowmart.llm.ordering import placed

SCHEMA = "doc_id long, text string, fingerprint string, id int"


def words_of(rng, n):
    return [f"w{i}" for i in rng.choice(3000, n, replace=False)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of 3000 words that each occur in about a fiftieth of all, and pairs that share two thirds of them."""
    rng = np.random.default_rng(3)
    sizes = [int(x) for x in rng.choice([12, 40, 150, 600], 400)]
    texts = [words_of(rng, n) for n in sizes]
    edited = [t[: len(t) * 2 // 3] + words_of(rng, len(t) - len(t) * 2 // 3) for t in texts]
    return texts, edited


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "own", 5) for i, t in rows], SCHEMA).repartition(5)


def test_lexicon_holds_the_terms_of_the_band(spark):
    rng = np.random.default_rng(1)
    docs = [" ".join(f"T{i}" for i in rng.geometric(0.02, 60)) for _ in range(500)] + [None, ""]
    held = Counter(w for d in docs for w in set((d or "").lower().split()))
    want = [w for w, n in held.items() if 0.01 * len(docs) <= n <= 0.2 * len(docs)]
    found = fp.lexicon(frame(spark, enumerate(docs)), 0.01, 0.2)
    expected = spark.createDataFrame([(w,) for w in want], "word string").select(F.xxhash64("word").alias("term"))
    assert 0 < len(want) < len(held)
    assert sorted(found.collect()) == sorted(expected.collect())


def test_likeness_follows_the_share_of_common_terms(spark, corpus):
    texts, edited = corpus
    docs = frame(spark, enumerate(map(" ".join, texts)))
    lexicon = fp.lexicon(docs, 0.001, 0.5)
    own = fp.fingerprints(docs, lexicon).select("doc_id", F.col("fingerprint").alias("a"))
    after = fp.fingerprints(frame(spark, enumerate(map(" ".join, edited))), lexicon).select("doc_id", F.col("fingerprint").alias("b"))
    shifted = own.select((F.col("doc_id") + 1).alias("doc_id"), F.col("a").alias("c"))
    got = own.join(after, "doc_id").join(shifted, "doc_id").select("doc_id", fp.likeness(F.col("a"), F.col("b")).alias("near"), fp.likeness(F.col("a"), F.col("c")).alias("far"), fp.likeness(F.col("a"), F.col("a")).alias("same")).collect()
    jaccard = np.mean([len(set(a) & set(b)) / len(set(a) | set(b)) for a, b in zip(texts, edited)])
    assert all(r.same == 1 for r in got)
    assert jaccard - 0.15 < np.mean([r.near for r in got]) < jaccard + 0.03
    assert np.mean([r.far for r in got]) < 0.1
    assert np.mean([r.near > r.far for r in got]) > 0.95


def test_rows_stay_and_equal_texts_agree(spark):
    common = " ".join(f"word{i}" for i in range(50))
    rows = [(i, common + f" extra{i % 7}") for i in range(60)]
    rows += [(None, "数学书和书"), (None, None), (900, None), (901, ""), (902, "Rare, thing!"), (903, "rare THING"), (904, "other"), (5, rows[5][1]), (5, rows[5][1]), (5, "other")]
    rows.append((905, "long " * 200_000 + rows[0][1]))
    docs = frame(spark, rows)
    got = fp.fingerprints(docs, fp.lexicon(docs, 0.05, 0.5)).withColumn("written", fp.written(F.col("fingerprint")))
    assert got.columns == ["doc_id", "id", "fingerprint", "written"]
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.doc_id, []).append(r.written)
    assert {i: len(x) for i, x in by_id.items()} == Counter(i for i, _ in rows)
    assert by_id[0] == by_id[7] and by_id[0] != by_id[1]
    assert by_id[900] == by_id[901] != by_id[902] and by_id[902] == by_id[903] != by_id[904]
    none = frame(spark, [])
    assert fp.fingerprints(none, fp.lexicon(none)).count() == 0


def test_unspaced_scripts_give_one_term_per_character(spark):
    text = "Ein Café, 数学の本 ภาษา x1"
    got = spark.createDataFrame([(text,)], "text string").select(fp.terms(F.col("text"))).first()[0]
    assert sorted(got) == sorted(set(["ein", "café", "x1", *"数学の本ภาษา"]))


def test_places_number_all_rows_in_order(spark):
    rows = placed(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id")).repartition(9), F.desc("id")).collect()
    assert sorted((r.place, r.id) for r in rows) == [(i + 1, 4999 - i) for i in range(5000)]
    assert placed(spark.range(0), F.asc("id")).count() == 0
