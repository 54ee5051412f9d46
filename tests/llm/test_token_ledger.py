"""Totals after inserts, deletions, revisions and repeated commits."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

from flowmart.llm import token_ledger, tokens
from flowmart.llm.token_ledger import TokenLedger, deleted, inserted

COUNTS = "doc_id long, tokenizer string, source string, lang string, tokens long, documents string"


def test_changes_and_repeated_batches(spark, tmp_path):
    rows = [(1, "v1", "a", "en", 5, ""), (2, "v1", "a", "en", 7, ""), (3, "v1", None, None, 0, ""), (4, "v2", "b", "de", 9, "")]
    counts = spark.createDataFrame(rows, COUNTS)
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    totals = lambda: {(r.tokenizer, r.source): (r.documents, r.tokens) for r in TokenLedger(spark, f"{tmp_path}/ledger").totals().collect()}
    assert totals() == {}
    assert ledger.commit("load", inserted(counts))
    loaded = {("v1", "a"): (2, 12), ("v1", None): (1, 0), ("v2", "b"): (1, 9)}
    assert totals() == loaded
    assert not ledger.commit("load", inserted(counts)) and totals() == loaded
    revised = deleted(counts.where("doc_id = 1")).union(inserted(counts.where("doc_id = 1").withColumn("tokens", F.lit(6))))
    assert ledger.commit("revise", revised) and ledger.commit("remove", deleted(counts.where("doc_id = 4")))
    assert totals() == {("v1", "a"): (2, 13), ("v1", None): (1, 0)}
    assert ledger.commit("nothing", inserted(counts.limit(0))) and totals() == {("v1", "a"): (2, 13), ("v1", None): (1, 0)}


def test_corpus_totals(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    want = {(r.source, r.lang): r["count"] for r in read("documents").groupBy("source", "lang").count().collect()}
    got = token_ledger.corpus_token_totals(spark, folder).collect()
    assert {(r.source, r.lang): r.documents for r in got} == want and all(r.tokens > 0 for r in got)


def test_overlapping_attempts_at_a_batch_count_once(spark, tmp_path):
    changes = inserted(spark.createDataFrame([(1, "v1", "a", "en", 5, "")], COUNTS))

    class Slow(TokenLedger):
        """An attempt that another one overtakes between its first look and its commit."""

        def _store(self, attempt, rows):
            super()._store(attempt, rows)
            assert TokenLedger(spark, self.path).commit("load", changes)

    Slow(spark, f"{tmp_path}/ledger").commit("load", changes)
    assert not TokenLedger(spark, f"{tmp_path}/ledger").commit("load", changes)
    assert [(r.documents, r.tokens) for r in TokenLedger(spark, f"{tmp_path}/ledger").totals().collect()] == [(1, 5)]


def test_corpus_tokens_equal_the_tokenizer_library(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    library = sentencepiece.SentencePieceProcessor(model_file=tokens.model_path())
    want = Counter()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        want[r.source, r.lang] += len(library.encode(r.text or ""))
    assert {(r.source, r.lang): r.tokens for r in token_ledger.corpus_token_totals(spark, folder).collect()} == want
