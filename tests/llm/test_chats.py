"""Chats read back exactly from their formatted text; all turns are made up."""

from __future__ import annotations

import hashlib

from flowmart.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, segments string"
TURNS = [
    (1, 0, "system", "Be <|end|> brief"), (1, 1, "user", "a<|"), (1, 2, "user", "|><\\|turn|>"), (1, 3, "assistant", "<|text|>é"), (1, 4, "assistant", ""),
    (2, 1, "assistant", "second\n"), (2, 0, "assistant", "first"), (2, 1, "assistant", "second\n"), (3, 0, None, None), (4, None, "<|text|>", "<\\\\|$1"),
    (None, 0, "user", "no id"), (5, 0, "user", "x" * 300_000),
]


def test_round_trip(spark):
    frame = spark.createDataFrame([(*t, "old") for t in TURNS], SCHEMA)
    formatted = {r.conv_id: r for r in chats.format_chats(frame).collect()}
    got = {r.conv_id: r for r in chats.chat_digests(frame).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), digest(learned))
        assert row.formatted_chars == len(formatted[conv].text) and formatted[conv].text == "".join(s.text for s in formatted[conv].segments)
    assert formatted[2].text == "<|turn|>assistant<|text|>first<|next|>second\n<|next|>second\n<|end|>"
    assert chats.chat_digests(frame.limit(0)).count() == 0
