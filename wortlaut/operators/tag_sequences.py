"""The best tag sequence of each sentence, by dynamic programming over tag transitions (Viterbi, 1967)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_tags(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Tag numbers with the highest total of scores and transitions, for many sentences at once.

    ``scores`` has a row for each word, one sentence after the other, and a column for each tag.
    ``transitions[a, b]`` is the score of tag ``b`` after tag ``a``; its last row is for the first
    word of a sentence.  Of equally good sequences, the one whose last tags come first wins.
    """
    order = np.argsort(-lengths, kind="stable")  # sentences that still run are always in front
    first = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, dtype=np.int32)
    total = scores[first[:running[0]]] + transitions[-1] if len(running) else scores
    for at in range(1, len(running)):
        n = running[at]
        ways = total[:n, :, None] + transitions[None, :-1]
        came_from[first[:n] + at] = ways.argmax(1)
        total[:n] = ways.max(1) + scores[first[:n] + at]
    tags = np.zeros(len(scores), dtype=np.int32)
    current = total.argmax(1) if len(running) else tags
    for at in range(len(running) - 1, -1, -1):
        word = first[:running[at]] + at
        tags[word] = current[:running[at]]
        current[:running[at]] = came_from[word, tags[word]]
    return tags


def decode_sentences(scored: DataFrame, sentence_keys: list[str], order_col: str, transitions: np.ndarray,
                     tags: list[str]) -> DataFrame:
    """Replace ``scores`` (one per tag) of each word by the ``tag`` it has in its sentence's best sequence."""
    @F.pandas_udf("array<int>")
    def decode(flat: pd.Series) -> pd.Series:
        lengths = flat.map(len).to_numpy(dtype=np.int64) // len(tags)
        found = best_tags(np.concatenate(flat.to_numpy()).reshape(-1, len(tags)), lengths, transitions)
        return pd.Series(np.split(found, np.cumsum(lengths)[:-1]))

    rest = [c for c in scored.columns if c not in (*sentence_keys, "scores")]
    words = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("at"), F.struct(*rest).alias("word"), "scores")))
    sentences = scored.groupBy(*sentence_keys).agg(words.alias("words"))
    name = lambda place: F.element_at(F.array(*map(F.lit, tags)), place + 1)
    return (sentences.withColumn("best", decode(F.flatten("words.scores")))
            .select(*sentence_keys, F.explode(F.arrays_zip(F.col("words.word").alias("word"), "best")).alias("w"))
            .select(*sentence_keys, "w.word.*", name(F.col("w.best")).alias("tag")))
