"""Chat formatting: the turns of a conversation as one training text with a loss mask.

Turns are sorted, neighbouring turns of one role become one block, and blocks are joined:

    <|im_start|>user<|im_sep|>first text<|im_sep|>second text<|im_end|>

Control strings inside roles and texts are broken up by a backslash behind their first
character, one more where backslashes follow already, so that reading can undo it.  This
covers the control strings of other common templates, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# How control strings go on after their first character: of this template, then of others.
_CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with every control string broken up."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _CONTROL_REST, "$1$2")


def _merge_turns(turns: Column) -> Column:
    """Blocks of neighbouring turns with one role: array of (role, texts)."""
    def add(blocks: Column, turn: Column) -> Column:
        last = F.get(blocks, F.size(blocks) - 1)
        fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"],
                      F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(longer))
                      ).otherwise(F.concat(blocks, F.array(fresh)))

    none = F.array().cast("array<struct<role:string,texts:array<string>>>")
    return F.aggregate(turns, none, add)


def _segments(blocks: Column, learn_role: str) -> Column:
    """The formatted text in parts, each with its place in the loss mask."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)

    def of_block(block: Column) -> Column:
        texts = F.transform(block["texts"], lambda t: F.array(
            segment(F.lit(SEPARATOR), no), segment(escape(t), block["role"] == learn_role)))
        return F.concat(F.array(segment(F.concat(F.lit(START), escape(block["role"])), no)),
                        F.flatten(texts), F.array(segment(F.lit(END), no)))

    return F.flatten(F.transform(blocks, of_block))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``formatted`` is the text of all ``segments`` in a row; a segment's ``loss`` says whether
    a model should learn to write it, which holds for the texts of ``learn_role``.

    Turns go by ``turn``; null ones come first, equal ones go by role, then by text.  Null roles
    and texts count as empty, repeated rows as repeated turns, and rows without a ``conv_id``
    as one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", _merge_turns(F.col("turns")).alias("blocks"))
            .select("conv_id", _segments(F.col("blocks"), learn_role).alias("segments"))
            .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text: array of (role, text), one for each original turn."""
    literal = lambda text: text.replace("|", r"\|")
    blocks = F.filter(F.split(formatted, literal(END)), lambda b: b != "")

    def of_block(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(START) + 1)), literal(SEPARATOR))
        return F.transform(F.slice(parts, 2, F.size(parts)), lambda t: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, of_block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of every conversation, read back from its formatted text and loss mask."""
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (format_conversations(turns)
            .select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"),
                    F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars"))
