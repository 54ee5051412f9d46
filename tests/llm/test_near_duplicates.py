"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from flowmart.llm import near_duplicates
from flowmart.llm.components import components
from flowmart.llm.shingles import alike_keys, linked_groups


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def varied_texts(seed, count):
    """Made-up texts: chains of ever more altered copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40))
    passage = [word() for _ in range(50)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE  two\n", "one two three four", "é É"]
    while len(texts) < count:
        words = [word() for _ in range(rng.choice([3, 6, 12, 40, 150, 400]))]
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(0, 1 + len(words) // 30)):
                words[rng.randrange(len(words))] = word()
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent, tile", [(4, 85, 1024), (5, 80, 1024), (4, 85, 8)])
def test_same_groups_as_all_pairs(spark, monkeypatch, width, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SETS", tile)
    rows = varied_texts(width, 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set", near_duplicates.F.lit(1))
    got = near_duplicates.duplicate_groups(docs.repartition(5), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, percent)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "x")], "doc_id long, text string")
    got = sorted(near_duplicates.duplicate_groups(docs).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_alike_sets_share_a_key():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        n, percent = int(rng.integers(1, 400)), int(rng.choice([80, 85, 95]))
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        differing = int(rng.integers(0, 2 + n * (100 - percent) // 100))
        gone = int(rng.integers(0, differing + 1))
        b = np.unique(np.r_[a[rng.permutation(len(a))[gone:]], rng.integers(0, 1 << 63, differing - gone, dtype=np.uint64)])
        both = len(np.intersect1d(a, b))
        if len(b) and 100 * both >= percent * (len(a) + len(b) - both):
            assert np.intersect1d(alike_keys(a, percent), alike_keys(b, percent)).size
            assert linked_groups([a, b], percent).tolist() == [0, 0]


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 300)] + [(7, 7), (400, 401), (401, 400)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 300)} | {400: 400, 401: 400}
