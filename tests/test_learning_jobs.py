"""Jobs that learn from articles and treebank: abbreviations, inflection, search, topics."""

import math
import weakref

import pyarrow as pa
import pytest

from tests.oracle import compare
from wortlaut.operators import segment, tagger
from wortlaut.plans import abbreviations, search
from wortlaut.plans.store import prepare_articles


def test_abbreviations_equal_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert compare(abbreviations.learn_abbreviations_job(spark, tables), tables, abbreviations.LEARN_ABBREVIATIONS_SQL, 6) == []


def test_planted_abbreviation_no_longer_ends_a_sentence(spark):
    text = "Herr Xyq. Meier sieht ihn dort am Tor und (xyq. Klein) bleibt noch dort. Alle warten auf ihn. "
    texts = spark.createDataFrame([("a", text * 30)], "_id string, text string")
    learned = [r.abbreviation for r in abbreviations.learn_abbreviations(texts).collect()]
    assert "xyq" in learned and "dort" not in learned
    docs = segment.distinct_documents(spark.createDataFrame([("a", text)], "_id string, text string"))
    count = lambda words: segment.sentences(segment.pieces(docs, tuple(words)), docs).count()
    assert (count(segment.DEFAULT_ABBREVIATIONS), count(learned)) == (4, 2)


def test_training_holds_one_batch_of_a_shard_at_a_time():
    alive, most = [], []

    def batch(i: int) -> pa.RecordBatch:
        made = pa.RecordBatch.from_pydict({
            "part": [1], "gold": [[i % 2]], "fkeys": [["b", f"w={i % 2}"]], "fkey": pa.array([None], pa.string()),
            "vec": pa.array([None], pa.list_(pa.float64()))})
        alive.append(weakref.ref(made))
        most.append(sum(ref() is not None for ref in alive))
        return made

    changes = list(tagger._shard_pass_for(["NOUN", "VERB"], False)(batch(i) for i in range(6)))
    assert max(most) <= 2
    # the first verb is a mistake, then the next noun; from there on all words are right
    assert {r["fkey"]: r["delta"] for part in changes for r in part.to_pylist()} == {"w=0": [1.0, -1.0], "w=1": [-1.0, 1.0]}
