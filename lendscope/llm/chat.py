"""Format conversations for training, with Spark expressions only.

A conversation's turns are collected and sorted. Adjacent turns of one role form
one marked block, with a break between them. Texts and roles cannot imitate a
mark: every character that marks begin with is escaped in them, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marks, and the characters that stand for their first ones inside texts.
OPEN, AFTER_ROLE, BREAK, CLOSE = "### ", ": ", "<next>", "</turn>\n"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"), (":", "\\c"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): ``conv_id`` and
    ``pieces``, an array of (text, loss) in order.

    The pieces' texts, joined, are the formatted conversation; a model learns
    from those with ``loss``, the assistant's texts. Null roles and texts count
    as empty. Turns with the same number are ordered by role and text, those
    without a number come first, and repeated rows stay. Turns without a conv_id
    form a conversation. Other columns are not read.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        turn_before = F.get("turns", i - 1)["role"]
        turn_after = F.get("turns", i + 1)["role"]
        start = F.when(turn_before.eqNullSafe(t["role"]), F.lit(BREAK)).otherwise(
            F.concat(F.lit(OPEN), escape(t["role"]), F.lit(AFTER_ROLE)))
        end = F.when(turn_after.eqNullSafe(t["role"]), F.lit("")).otherwise(F.lit(CLOSE))
        return F.array(F.struct(start.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                       F.struct(end.alias("text"), F.lit(False).alias("loss")))

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def formatted_text(pieces: str = "pieces") -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, as they were."""
    def turns(block: Column) -> Column:
        head = F.substring_index(block, AFTER_ROLE, 1)
        body = F.substr(block, F.length(head) + len(AFTER_ROLE) + 1)
        role = unescape(F.substr(head, F.lit(len(OPEN) + 1)))
        return F.transform(F.split(body, BREAK), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, CLOSE)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and digest what it says: the
    number of turns, their roles and texts, and the text that a model learns from."""
    formatted = format_conversations(turns).select("conv_id", "pieces", formatted_text().alias("formatted"))
    told = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        unescape(F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: p["text"]), "")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
