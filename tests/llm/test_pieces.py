"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flowmart.llm import tokens
from flowmart.llm.pieces import PieceCodec

MODEL = tokens.read_model(tokens.model_path())
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
CODEC = PieceCodec(MODEL)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80) | st.text("ab theing▁\n<s>é中😀\x00", max_size=60))
def test_same_ids_and_text_as_the_library(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == LIBRARY.encode(text)
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist())


@pytest.mark.parametrize("text", ["a" * 70_000, "ab" * 20_000, " " * 4_000, "word and " * 150_000,
                                  "".join(random.Random(3).choices("etaoinshr", k=4_000))])
def test_long_texts(text):
    assert CODEC.encode(text).tolist() == LIBRARY.encode(text)


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr("flowmart.llm.pieces.REMEMBERED_WORDS", 50)
    codec, rng = PieceCodec(MODEL), random.Random(5)
    for _ in range(30):
        text = " ".join("".join(rng.choices("abcde", k=4)) for _ in range(40))
        assert codec.encode(text).tolist() == LIBRARY.encode(text)
        assert len(codec.words) <= 80


def test_spark_rows(spark):
    rows = [(1, "Hello  world\n"), (2, None), (3, ""), (3, ""), (None, "</s> é\t中")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("token_ids", tokens.F.lit("old"))
    got = sorted((r.doc_id or 0, r.text or "", r.token_ids) for r in tokens.encode(docs, MODEL).collect())
    assert got == sorted((i or 0, t or "", LIBRARY.encode(t or "")) for i, t in rows)
    assert tokens.encode(docs.limit(0), MODEL).count() == 0


def test_document_digests(spark, tmp_path):
    texts = ["One two  three.", None, "", "ß\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in tokens.document_pieces(spark, str(tmp_path)).collect():
        ids = LIBRARY.encode(texts[row.doc_id] or "")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert row.decoded_sha256 == digest(LIBRARY.decode(ids))


def test_decoding_invalid_bytes():
    ids = np.array([LIBRARY.piece_to_id("<0xE2>"), LIBRARY.piece_to_id("▁a")])
    assert CODEC.decode(ids) == LIBRARY.decode(ids.tolist())


def test_long_texts_without_blanks():
    """Made-up letters, characters, digits and symbols without a space between them."""
    chance = random.Random(1)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "".join(map(chr, range(0x4E00, 0x9FA5))), "0123456789abcdef", "aé中\n▁.0😀\t"]
    for letters in alphabets:
        text = "".join(chance.choices(letters, k=100_000))
        assert CODEC.encode(text).tolist() == LIBRARY.encode(text)
