"""Word codes, word windows and samples shared by the text operators.

Words are white-space separated.  Tasks turn each word into a number once and remember it
in a :class:`Codebook`, so that numpy can work on whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BATCH_BYTES = 4 << 20


class Codebook(dict):
    """Remembers ``encode(word)``; starts anew at ``limit`` words to bound its memory."""

    def __init__(self, encode: Callable[[str], int], dtype=np.uint64, limit: int = 300_000):
        super().__init__()
        self.encode, self.dtype, self.limit = encode, dtype, limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = self.encode(word)
        return code

    def codes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=self.dtype, count=len(words))


def word_code(word: str) -> int:
    """64-bit code of a word, the same for any case."""
    return xxhash.xxh3_64_intdigest(word.lower())


def windows(codes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit code for each run of ``size`` words, in text order."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = codes[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(1, size):
        out = (out ^ codes[k:k + n]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def shingle_set(codes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    return np.unique(windows(codes, min(size, len(codes)))) if len(codes) else codes


def column_rows(batches, *names: str) -> Iterator[tuple]:
    """The named columns of Arrow batches, row by row."""
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def map_texts(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` with batches bounded by bytes, for texts of very different lengths.

    Spark's own bound counts rows, and thousands of long texts would fill a task's memory.  The
    bound is a setting of the session and stays in force for it.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def one_text_per_id(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` (distinct ``doc_id`` and others, of bounded size) with each id's text.

    An id can be repeated; of its texts the first in order counts, so no id adds more than one.
    """
    chosen = chosen.withColumnRenamed("doc_id", "chosen_id")
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("chosen_id").distinct()), F.col("doc_id") == F.col("chosen_id"))
             .groupBy("chosen_id").agg(F.min("text").alias("text")))
    return texts.join(F.broadcast(chosen), "chosen_id").withColumnRenamed("chosen_id", "doc_id")


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows with the smallest key hashes: a random but repeatable choice."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)
