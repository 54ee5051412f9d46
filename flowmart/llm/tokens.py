"""SentencePiece encoding and decoding of document texts."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.inputs import table
from flowmart.llm.memory import release
from flowmart.llm.pieces import PieceCodec

MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The default model file of ``folder``, or of the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str) -> bytes:
    """The model's bytes, read once on the driver; tasks get them with their function."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def worker_codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model, as its tables take a while to build."""
    return PieceCodec(model)


def encode_all(codec: PieceCodec, texts: pa.Array, slice_rows: int = 128) -> Iterator[list[np.ndarray]]:
    """Piece ids of each text in order, a slice of the texts at a time, as ids take more room than their text."""
    for start in range(0, len(texts), slice_rows):
        part = texts.slice(start, slice_rows).to_pylist()
        codec.learn_words(part)
        yield list(map(codec.encode, part))


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encoded(text: Column, model: bytes) -> Column:
    """Column of piece ids (``array<int>``) of a text column; null and empty texts give no ids."""

    @F.arrow_udf("array<int>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(model)
        for texts in batches:
            yield from map(id_lists, encode_all(codec, texts))
        release(codec.words)

    return pieces(text)


def round_trip(text: Column, model: bytes) -> Column:
    """Column of ``struct<ids: array<int>, text: string>``: piece ids, and the text decoded from them."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(model)
        for texts in batches:
            for ids in encode_all(codec, texts):
                yield pa.StructArray.from_arrays([id_lists(ids), pa.array(map(codec.decode, ids), pa.string())], ["ids", "text"])
        release(codec.words)

    return both(text)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with its texts' piece ids in column ``ids`` (replaced if it exists).

    Every row stays, repeated rows too; null and empty texts get an empty list.
    """
    return docs.withColumn(ids, encoded(F.col(text), model))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the piece ids and of the decoded text, per document."""
    both = table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), read_model(model_path())).alias("t"))
    return both.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("t.text").cast("binary"), 256).alias("decoded_sha256"),
    )
