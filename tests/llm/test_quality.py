"""Quality votes: held-out accuracy on made-up junk, and rows without content."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from flowmart.llm import quality


def test_held_out_accuracy_on_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = {label: [r.predicted == label for r in rows if r.quality == label] for label in (0, 1)}
    assert min(np.mean(right[0]), np.mean(right[1])) >= 0.9


def test_every_part_of_a_long_word_counts():
    shapes = lambda text: quality.term_shares(text)[: quality.SHAPES].tolist()
    assert shapes("a" * 64 + "b" * 640) != shapes("a" * 64 + "1!" * 320)


def test_votes_and_odd_rows(spark):
    rng = random.Random(1)
    sentence = lambda: " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(30)).capitalize() + "."
    good = [sentence() for _ in range(120)]
    junk = [sentence().upper().replace(" ", "!! ") for _ in range(60)]  # text spoilt for the test
    rows = list(enumerate(good + junk))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i, _ in rows if i % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 200_000)], "doc_id long, text string")
    scored = docs.union(odd).withColumn("score", quality.quality_score(F.col("text"), model))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert all((got[i] >= 0.7) == (i < 120) for i, _ in rows if i % 3 == 0)
    assert got[-1] == got[-2] == np.mean(model.labels) and 0 <= got[-3] <= 1
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), unlabelled)).collect()} == {0.5}
