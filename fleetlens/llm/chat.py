"""Conversations as training texts with a loss mask, with Spark expressions alone.

A run of turns by one role is written ``<|role|>assistant<|text|>first<|and|>second<|end|>``. Inside texts and roles,
strings that a chat template could take for its own marks (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get a backslash
after their bracket, and those with backslashes already get one more, so that unescaping is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKS = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKS, "$1$2")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, segments)`` per conversation of ``conversations (conv_id, turn, role, text, ...)``.

    The segments' texts joined are the formatted conversation; ``loss`` marks those to learn, the assistant's texts.
    Turns are sorted by number, then role and text; adjacent turns of one role share their marks. A null role or
    text is empty, repeated rows are turns of their own, and rows with a null ``conv_id`` are one conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = conversations.select("conv_id", F.struct(F.col("turn"), text("role").alias("role"), text("text").alias("text")).alias("entry"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        same = F.coalesce((i > 0) & (F.get("turns", i - 1)["role"] == turn["role"]), F.lit(False))
        opening = F.concat(F.when(i > 0, "<|end|>").otherwise(""), F.lit("<|role|>"), escape(turn["role"]), F.lit("<|text|>"))
        mark = F.struct(F.when(same, "<|and|>").otherwise(opening).alias("text"), F.lit(False).alias("loss"))
        return F.array(mark, F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")))

    closing = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")))
    return turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""

    def of_run(run: Column) -> Column:
        halves = F.split(run, r"<\|text\|>")
        role = unescape(F.regexp_replace(halves[0], r"^<\|role\|>", ""))
        return F.transform(F.split(halves[1], r"<\|and\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(F.split(formatted, r"<\|end\|>"), lambda run: run != ""), of_run))
