"""Formatting conversations as training text, and reading them back.

Turns are collected per conversation, sorted, and concatenated with Spark expressions.  Adjacent turns
of one role share a message:

    <|im_start|>role<|im_text|>first text<|im_next|>second text<|im_end|>

A text may itself hold such strings.  Every ``<|`` in it, with any number of backslashes in between, gets one
more backslash, so no control string survives inside a text and reading back removes exactly what was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|im_start|>", "<|im_text|>", "<|im_next|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: conv_id, formatted, and loss_mask with one flag per turn's text in order.

    ``turns`` has conv_id, turn, role and text.  Null roles and texts count as empty; rows that repeat a turn all
    stay, ordered by role and text.  A null conv_id is a conversation of its own.  The whole conversation is one row of
    the output, so it has to fit in a row.
    """
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def written(turn: Column, place: Column) -> Column:
        role = lambda at: F.get(F.col("turns"), at)["role"]
        opens = F.coalesce(role(place - 1) != turn["role"], F.lit(True))
        closes = F.coalesce(role(place + 1) != turn["role"], F.lit(True))
        return F.concat(
            F.when(opens, F.concat(F.lit(START), escaped(turn["role"]), F.lit(TEXT))).otherwise(F.lit(NEXT)),
            escaped(turn["text"]), F.when(closes, F.lit(END)).otherwise(F.lit("")))

    return chats.select(
        "conv_id", F.array_join(F.transform("turns", written), "").alias("formatted"),
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("loss_mask"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Adds ``turns``, array<struct<role,text>>, recovered from the formatted text alone."""
    def message(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        texts = F.split(F.substring(part, F.length(role) + len(TEXT) + 1, F.length(part)), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda t: F.struct(
            unescaped(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescaped(t).alias("text")))

    parts = F.filter(F.split("formatted", r"<\|im_end\|>", -1), lambda p: p != "")
    return formatted.withColumn("turns", F.flatten(F.transform(parts, message)))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what can be read back: turns, their digest, and the text
    under the loss mask."""
    joined = lambda parts: F.array_join(parts, "")
    back = read_conversations(format_conversations(turns)).withColumn("loss", joined(F.transform(
        F.filter(F.arrays_zip("turns", "loss_mask"), lambda x: x["loss_mask"]), lambda x: x["turns"]["text"])))
    whole = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
