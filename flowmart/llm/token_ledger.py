"""Token totals by source, language and tokenizer, kept current by signed changes."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm import tokens
from flowmart.llm.inputs import table
from flowmart.workspace import fresh_folder

GROUP = ["tokenizer", "source", "lang"]
DELTA = "tokenizer string, source string, lang string, documents long, tokens long"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add counted documents, rows of the group's columns and ``tokens``."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, given as they were counted."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


class TokenLedger:
    """Additive totals as a folder of committed batches of changes.

    A batch is summed up per group before it is stored, so a batch of any size
    adds a few rows.  Each attempt at a batch stores its own rows and then a commit
    file in the batch's folder.  Of the attempts found there only the first by name
    counts, so committing a batch again changes nothing, whether the first attempt
    succeeded, failed midway or is still at work.  A batch's name stands for its
    changes: all attempts at it bring the same ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.files = self.hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _commits(self) -> list[str]:
        folder = self.hadoop.Path(f"{self.path}/commits")
        if not self.files.exists(folder):
            return []
        batches = [self._attempts(s.getPath()) for s in self.files.listStatus(folder)]
        return [f"{self.path}/deltas/{attempts[0]}" for attempts in batches if attempts]

    def _attempts(self, batch) -> list[str]:
        """Finished attempts at a batch, in the order in which they count."""
        found = self.files.listStatus(batch) if self.files.exists(batch) else []
        return sorted(s.getPath().getName() for s in found if not s.getPath().getName().startswith("."))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if another attempt at the batch counts already.

        A revised count is a deletion of the old count and an insertion of the new one.
        """
        name = hashlib.sha256(batch.encode()).hexdigest()
        folder = self.hadoop.Path(f"{self.path}/commits/{name}")
        if self._attempts(folder):
            return False
        attempt = f"{name}-{uuid.uuid4().hex}"
        self._store(attempt, changes)
        self.files.create(self.hadoop.Path(folder, attempt), False).close()
        return self._attempts(folder)[0] == attempt

    def _store(self, attempt: str, changes: DataFrame) -> None:
        totals = changes.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        totals.write.parquet(f"{self.path}/deltas/{attempt}")

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that still has documents."""
        paths = self._commits()
        deltas = self.spark.read.schema(DELTA).parquet(*paths) if paths else self.spark.createDataFrame([], DELTA)
        return deltas.groupBy(GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def counted(docs: DataFrame, model: bytes, tokenizer: str) -> DataFrame:
    """``(doc_id, tokenizer, source, lang, tokens)`` of whole texts; null texts have no tokens."""
    ids = tokens.encoded(F.col("text"), model)
    return docs.select("doc_id", F.lit(tokenizer).alias("tokenizer"), "source", "lang", F.size(ids).cast("long").alias("tokens"))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents.

    Documents labelled toxic are withdrawn after the load and put back with revised counts.
    """
    path, model = tokens.model_path(), tokens.read_model(tokens.model_path())
    home = fresh_folder(spark, "token-ledger")
    counted(table(spark, folder, "documents"), model, os.path.basename(path)).write.parquet(f"{home}/counts")
    counts = spark.read.parquet(f"{home}/counts")
    ledger = TokenLedger(spark, home)
    ledger.commit("load", inserted(counts))
    toxic = table(spark, folder, "labels").where("toxic = 1").select("doc_id")
    withdrawn = counts.join(toxic, "doc_id", "left_semi")
    ledger.commit("withdraw toxic documents", deleted(withdrawn))
    ledger.commit("put back revised counts", inserted(withdrawn))
    return ledger.totals()
