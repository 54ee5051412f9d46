"""A corpus from raw documents to token ids: clean, deduplicate, mix, encode.

``run`` applies the stages to the ``documents`` of a folder.  Each stage's result
is written as Parquet under the session's shared folder and read again by the
next stage, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm import mixing, near_duplicates, quality, tokens
from flowmart.llm.inputs import table
from flowmart.workspace import fresh_folder


#: Up to this many rows are sent to every task (about 50 MB); more are joined by a shuffle.
SENT_ROWS = 1_000_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~quality.held_out()))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, a null id only if there is no other.

    Rows are told apart by a key of their own, so ids may repeat or be null.
    """
    path = fresh_folder(spark, "keyed-documents")
    # Written out once, as a key made anew by a retried task could name another row.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_duplicates.duplicate_groups(keyed.select("row", "doc.text"), id="row")
    members = groups.join(keyed.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    # The rows to leave out are few, and every task can mostly be sent all of them; the texts then stay where they are.
    dropped = fresh_folder(spark, "near-duplicate-rows")
    kept = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1")
    members.join(kept, "component_id").where("row != first.row").select("row").write.parquet(dropped)
    copies = spark.read.schema("row long").parquet(dropped)
    copies = F.broadcast(copies) if copies.count() <= SENT_ROWS else copies
    return keyed.join(copies, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as training reads them: all once, those of small sources up to 1.5 times on average."""
    # The documents go along as one column, so that none of theirs shares a name with the mixture's.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", mixing.word_count(F.col("text")).alias("n_words"))
    return mixing.mix(rows, F.col("n_words"), max_repeats=1.5).select("document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the piece ids of their texts."""
    return tokens.encode(docs, tokens.read_model(tokens.model_path()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
