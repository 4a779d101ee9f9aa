"""Alignment of two lists of labelled words by the fewest edits.

An entry without a partner is one edit, and so is a pair of unequal words.  Unlike pairing by
position, one extra word shifts nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortlaut.functions.text import cut, fixed_width, normalize_pattern


def labelled_words(text: str, entries: str, begin: str, end: str, label: str) -> Column:
    """``word, label`` of each entry: its cleaned text, null where the span isn't in the text."""
    # the text is converted once, as the element of an array, and not for every word
    return F.transform(F.array(fixed_width(F.col(text))), lambda wide: F.transform(entries, lambda e: F.struct(
        F.regexp_replace(cut(wide, e[begin], e[end]), normalize_pattern(), "").alias("word"), e[label].alias("label"))))[0]


def fewest_edits(ours: list[dict], theirs: list[dict]) -> tuple[int, int]:
    """Fewest edits between two lists, and the most equal labels that an alignment with so few has.

    Null words and labels equal nothing.  The lists are compared row by row; an edit costs more
    than all labels together, so that one number ranks alignments by edits first.
    """
    numbers: dict[tuple, int] = {}

    def coded(entries: list[dict], part: str, none: int) -> np.ndarray:
        return np.array([none if e[part] is None else numbers.setdefault((part, e[part]), len(numbers)) for e in entries], dtype=np.int64)

    words, labels = coded(ours, "word", -1), coded(ours, "label", -1)
    other_words, other_labels = coded(theirs, "word", -2), coded(theirs, "label", -2)
    edit = len(ours) + len(theirs) + 1
    skipped = np.arange(len(theirs) + 1, dtype=np.int64) * edit
    costs = skipped.copy()
    for word, label in zip(words, labels):
        best = costs + edit
        best[1:] = np.minimum(best[1:], costs[:-1] + (other_words != word) * edit - (other_labels == label))
        costs = np.minimum.accumulate(best - skipped) + skipped  # any number of their entries may follow unpaired
    edits = -(-int(costs[-1]) // edit)
    return edits, edits * edit - int(costs[-1])


def add_edit_scores(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with ``<name>_edits`` and ``<name>_accuracy`` in place of the lists compared.

    ``pairs`` maps each name to two columns of :func:`labelled_words`.  Accuracy is the number of
    equal labels divided by the longer list's length; null lists give nulls, as do two empty ones.
    """
    lists = {c for pair in pairs.values() for c in pair}
    kept = [f for f in rows.schema if f.name not in lists]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"{name}_edits int, {name}_accuracy double" for name in pairs])

    def run(batches):
        for batch in batches:
            columns, names = [batch.column(f.name) for f in kept], [f.name for f in kept]
            for name, pair in pairs.items():
                scores = []
                for ours, theirs in zip(*(batch.column(c).to_pylist() for c in pair)):
                    if ours is None or theirs is None:
                        scores.append((None, None))
                        continue
                    edits, equal = fewest_edits(ours, theirs)
                    scores.append((edits, equal / max(len(ours), len(theirs)) if ours or theirs else None))
                columns += [pa.array([s[0] for s in scores], pa.int32()), pa.array([s[1] for s in scores], pa.float64())]
                names += [f"{name}_edits", f"{name}_accuracy"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)
