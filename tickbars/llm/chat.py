"""Chat formatting with Spark expressions alone.

A conversation's turns are collected, sorted and joined into one training text.
Adjacent turns of one role share a block.  The texts' own ``&`` and ``<`` are
written as ``&amp;`` and ``&lt;``, so a ``<`` in the result always belongs to
the template and every turn can be read back exactly::

    <turn>user
    first text<part>second text</turn>
    <turn>assistant
    ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrays import let

OPEN, PART, CLOSE = "<turn>", "<part>", "</turn>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_col, formatted, loss_mask``: one row for each conversation.

    ``loss_mask`` lists the stretches of ``formatted`` that a model is trained to
    write, as structs of ``start`` (code points from 0) and ``length``: the texts of
    the assistant, without template marks.  Turns stand in order of ``turn_col``;
    equal numbers are ordered by role and text, a missing number comes first, and
    repeated rows are repeated turns.  Null roles and texts count as empty, null
    conversation ids as one conversation.  Other columns are left out.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in (role_col, text_col))
    collected = turns.groupBy(F.col(conv_col)).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    def pieces(turns: Column) -> Column:
        """Each turn with its marks: a block opens where the role changes and closes before the next change."""
        def piece(t: Column, i: Column) -> Column:
            follows = F.get(turns, i - 1)["role"].eqNullSafe(t["role"])
            ends = ~F.get(turns, i + 1)["role"].eqNullSafe(t["role"])
            return F.struct(
                F.when(follows, F.lit(PART)).otherwise(F.concat(F.lit(OPEN), t["role"], F.lit("\n"))).alias("before"),
                t["text"].alias("text"),
                F.when(ends, F.lit(CLOSE)).otherwise(F.lit("")).alias("after"),
                (t["role"] == LEARNED_ROLE).alias("learned"))
        return F.transform(turns, piece)

    parts = collected.select(conv_col, let(F.col("turns"), pieces).alias("pieces"))
    span = "array<struct<start: int, length: int>>"

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["before"])
        this = F.when(p["learned"], F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))).otherwise(F.array().cast(span))
        return F.struct((start + F.length(p["text"]) + F.length(p["after"])).alias("at"), F.concat(state["spans"], this.cast(span)).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))
    return parts.select(
        conv_col,
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", zero, step)["spans"].alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text`` structs."""
    blocks = F.slice(F.split(formatted, OPEN), F.lit(2), F.greatest(F.size(F.split(formatted, OPEN)) - 1, F.lit(0)))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(CLOSE))
        return F.transform(F.split(body, PART), lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation gives when it is read back: its turns, its learned text and its length."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"), "formatted_chars")
