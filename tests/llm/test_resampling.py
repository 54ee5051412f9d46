"""Resampling against plain counting of every feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flowmart.llm import resampling as rs
from flowmart.llm.inputs import table


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = (Counter(bucket(f) for x in texts for f in features(x)[1]) for texts in ([x for _, x in docs], target))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out, eligible = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 25 * len(eligible) // 100], 1):
        out[i][3] = rank
    return out


def result(frame):
    return {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in frame.collect()}


def test_sums_over_planes_are_exact():
    rng = np.random.default_rng(0)
    counts, gains = rng.integers(0, 3000, (5, rs.BUCKETS)), rng.integers(-9000, 9000, rs.BUCKETS)
    signed = tuple(rs.planes(np.maximum(g, 0)[None, :]) for g in (gains, -gains))
    assert (rs.gain_sums(counts, signed) == counts @ gains).all()


def test_made_up_documents(spark):
    rng = np.random.default_rng(5)
    words = ["Ärger", "ÉTÉ", "b2", "x_y", "don't", "数学", "the", "THE", "a\x00b", "q"] + [f"w{i}" for i in range(90)]
    text = lambda n: " ".join(rng.choice(words, n))
    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, " .,; "), (1003, "same word " * 30000), (1004, docs[0][1]), (1005, docs[0][1])]
    target = [text(30).replace("w1", "the") for _ in range(40)] + [None, ""]
    frame = spark.createDataFrame([(i, x, 5, "own") for i, x in docs], "doc_id long, text string, rank int, weight string").repartition(9)
    got = rs.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert result(got) == plain(docs, target)


def test_empty_tables_and_rows_without_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rs.resample(none, none).collect() == []
    long = "one two three four five " * 5
    rows = spark.createDataFrame([(None, long), (None, None), (1, long), (2, long), (3, long), (4, long), (4, long)], "doc_id long, text string")
    got = rs.resample(rows, none).collect()
    assert len(got) == 7 and sum(r["rank"] is not None for r in got) == 1
    assert all(r["rank"] is None and r.score is None for r in got if r.doc_id is None)


def test_documents_of_the_tables(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in table(spark, sf0001, "documents").collect()]
    target = [r.text for r in table(spark, sf0001, "benchmark").collect()]
    assert result(rs.resampled_documents(spark, sf0001)) == plain(docs, target)
