"""Tag sequences against brute force, and on a made-up treebank where only they can tell the tags."""

import itertools

import numpy as np
import pytest

from wortlaut.operators import joins, tagger
from wortlaut.operators.tag_sequences import best_tags


def by_hand(scores, transitions):
    def value(path):
        steps = zip((len(transitions) - 1, *path), path)
        return sum(scores[i][t] for i, t in enumerate(path)) + sum(transitions[a][b] for a, b in steps)
    paths = itertools.product(range(len(transitions) - 1), repeat=len(scores))
    return max(paths, key=lambda path: (value(path), [-t for t in reversed(path)]))  # ties: last tags first


def test_best_sequences_equal_brute_force():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 5, 2, 5, 1, 4])
    for highest in (2, 50):  # small whole numbers make many ties
        scores = rng.integers(0, highest, (lengths.sum(), 3)).astype(float)
        transitions = rng.integers(0, highest, (4, 3)).astype(float)
        wanted = [tag for part in np.split(scores, np.cumsum(lengths)[:-1]) for tag in by_hand(part, transitions)]
        assert best_tags(scores, lengths, transitions).tolist() == wanted
    assert best_tags(np.zeros((0, 3)), np.array([], dtype=int), transitions).tolist() == []


def alternating(spark):
    """Sentences of one repeated word whose tag changes at each place, so that neighbours say nothing."""
    rows = [(f"s{n}", str(i + 1), "la", "la", "NOUN" if i % 2 else "VERB") for n in range(60) for i in range(4 + n % 6)]
    return spark.createDataFrame(rows, "sent_id string, token_id string, form string, lemma string, upos string")


@pytest.mark.parametrize("most_bytes", [joins.BROADCAST_BYTES, 400, 0])
def test_words_are_scored_one_row_each(spark, monkeypatch, most_bytes):
    """Made-up weights; with less room, some or all of their kinds are joined by a shuffle."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", most_bytes)
    monkeypatch.setattr(tagger, "BROADCAST_BYTES", most_bytes)
    vectors = {"w=hund": [0.0, 3.0], "s2=er": [1.0, 0.0], "pw=der": [0.0, 0.5], "nw=</s>": [0.25, 0.0], "sh=Xxx^": [2.0, 0.0]}
    weights = spark.createDataFrame(list(vectors.items()), "fkey string, vec array<double>")
    words = spark.createDataFrame([("s", i, w) for i, w in enumerate(["Der", "Hund", "der", "xyz", "q"])] + [("t", 0, "zz"), ("t", 1, "yy"), ("t", 2, "xx")],
                                  "sent_id string, at int, word string")
    tagged = tagger.score(tagger.with_features(words, ["sent_id"], "at", "word"), ["sent_id", "at"], weights, ["DET", "NOUN"], default_tag="X")
    plan = tagged._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Generate" not in plan
    assert {(r.sent_id, r.at): r.tag for r in tagged.collect()} == {
        ("s", 0): "DET", ("s", 1): "NOUN", ("s", 2): "DET", ("s", 3): "NOUN", ("s", 4): "DET", ("t", 0): "X", ("t", 1): "X", ("t", 2): "DET"}
