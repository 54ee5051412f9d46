"""Formatting of chats as training text, with a mask of the parts that count in the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The control strings of the template: a turn's start, its role's end, a further message of the same role, its end.
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gets a backslash inside, ``<\\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, text, segments)`` from rows ``(conv_id, turn, role, text)``.

    Turns are put in order of ``turn``, ties by role and text, nulls first; adjacent
    messages of one role share a turn of the template.  ``segments`` cuts ``text``
    into pieces and tells for each whether it counts in the loss, which the
    assistant's words do.  Null roles and texts count as empty; repeated rows are
    repeated messages; a null ``conv_id`` is a conversation like any other.  A
    conversation becomes one value, so it must fit into one row.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.select("conv_id", message.alias("message")).groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        same = lambda at: F.coalesce(F.when(at >= 0, F.get("turns", at))["role"] == t["role"], F.lit(False))
        lead = F.when(same(i - 1), F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        tail = F.when(same(i + 1), F.lit("")).otherwise(F.lit(END))
        return F.array(piece(lead, F.lit(False)), piece(escaped(t["text"]), t["role"] == LEARNED_ROLE), piece(tail, F.lit(False)))

    cut = chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The messages ``array<struct<role, text>>`` of a formatted chat."""
    literal = lambda s: s.replace("|", r"\|")

    def messages(turn: Column) -> Column:
        role = F.substring_index(turn, TEXT, 1)
        texts = F.split(F.regexp_replace(turn, rf"(?s)^.*?{literal(TEXT)}", ""), literal(NEXT), -1)
        return F.transform(texts, lambda t: F.struct(unescaped(F.replace(role, F.lit(TURN), F.lit(""))).alias("role"), unescaped(t).alias("text")))

    turns = F.split(text, literal(END), -1)
    return F.flatten(F.transform(F.slice(turns, 1, F.size(turns) - 1), messages))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from the formatted chats."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    back = format_chats(turns).select("conv_id", "text", read_turns(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
