"""Toxicity, quality and language models: held-out accuracy, odd rows, empty tables."""

import os

import numpy as np
import pytest

from wortlaut.llm import language, quality, toxicity
from wortlaut.llm.words import one_text_per_id

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, toxic string"


@pytest.fixture(scope="module")
def small_docs(spark):
    # made-up texts; the last columns have names that results use, too
    rows = [(1, None, None, None, None, 1.0, "x"), (2, "", "en", "a", 0, None, None), (3, "123 ... !", "en", "a", 9, 1.0, "x"),
            (4, "der Hund und die Katze", None, "a", 1, 1.0, "x"), (4, "der Hund und die Katze", None, "a", 1, 1.0, "x"),
            (5, "word " * 50_000, "en", "a", 1, 1.0, "x")]
    return spark.createDataFrame(rows, DOCS)


def tables(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxic_words_are_found_on_texts_not_learned_from(spark):
    docs, labels = tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    learn, held = labels.where("doc_id % 3 <> 0"), labels.where("doc_id % 3 = 0")
    got = toxicity.score(docs, toxicity.fit(docs, learn)).join(held.withColumnRenamed("toxic", "truth"), "doc_id").toPandas()
    flagged = got[got.toxic]
    assert (flagged.truth == 1).mean() > 0.95
    assert got[got.truth == 1].toxic.mean() > 0.7
    assert got[got.truth == 1].severity.mean() > 5 * got[got.truth == 0].severity.mean()


def test_more_toxic_words_mean_higher_severity(spark):
    # made-up texts with made-up insults
    clean = [(i, f"plain words number {i % 7}", 0) for i in range(60)]
    toxic = [(100 + i, " ".join(["plain", "blarg", "snorf", "gnarl"][:2 + i % 3]), 1) for i in range(30)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "plain words number 1"), (2, "plain blarg"), (3, "plain BLARG, snorf gnarl!")], "doc_id long, text string")
    severity = [r.severity for r in toxicity.score(asked, model).orderBy("doc_id").collect()]
    assert severity[0] < 0.5 < severity[1] < severity[2]
    assert [r.doc_id for r in toxicity.drop_toxic(asked, model).collect()] == [1]


def test_quality_separates_held_out_texts(spark, sf001):
    docs, labels = tables(spark, sf001)
    got = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (got.predicted == got.quality).mean() > 0.93
    assert ((got.score >= 0.3) == (got.predicted == 1)).all()


def test_languages_of_held_out_texts(spark, sf001):
    docs, _ = tables(spark, sf001)
    got = language.document_language(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97


def test_forward_pass_adds_up_all_segmentations():
    pieces = np.unique(np.array([int.from_bytes(p, "big") for p in (b" ", b"a", b"b", b" a", b"ab", b" ab")], dtype=np.uint64))
    chance = {b" ": 0.1, b"a": 0.2, b"b": 0.3, b" a": 0.15, b"ab": 0.05, b" ab": 0.2}
    values = np.zeros((len(pieces) + 1, 1))
    for piece, value in chance.items():
        values[np.searchsorted(pieces, np.uint64(int.from_bytes(piece, "big")))] = value
    model = language.LanguageModel(["x"], pieces, values)
    expected = 0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.05 + 0.2
    assert np.exp(language._part_logs([b" ", b" ab"], model))[:, 0] == pytest.approx([0.1, expected])


def test_odd_rows(spark, small_docs, sf001):
    docs, labels = tables(spark, sf001)
    said = {r.doc_id: r for r in language.identify(small_docs, language.fit(docs)).collect()}
    assert [said[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "de"]
    for scored in (quality.score(small_docs, quality.fit(docs, labels)), toxicity.score(small_docs, toxicity.fit(docs, labels))):
        rows = scored.collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 4, 5]
        assert all(r[1] is not None and np.isfinite(r[1]) for r in rows)
    kept = toxicity.drop_toxic(small_docs, toxicity.fit(docs, labels))
    assert kept.columns == small_docs.columns and kept.count() == 6


def test_empty_tables(spark, small_docs):
    nothing, no_labels = small_docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for docs, rows in ((nothing, 0), (small_docs, 6)):
        assert toxicity.score(docs, toxicity.fit(nothing, no_labels)).count() == rows
        assert quality.score(docs, quality.fit(nothing, no_labels)).where("score = 0.5").count() == rows
        assert language.identify(docs, language.fit(nothing)).where("lang_pred = 'und'").count() == rows


def test_repeated_ids_do_not_enlarge_a_sample(spark):
    docs = spark.range(1_000).selectExpr("7L as doc_id", "concat('text ', id) as text").union(
        spark.createDataFrame([(8, None), (9, "another text")], "doc_id long, text string"))
    chosen = spark.createDataFrame([(7, True), (7, False), (8, True), (10, True)], "doc_id long, good boolean")
    sample = sorted((r.doc_id, r.good, r.text) for r in one_text_per_id(docs, chosen).collect())
    assert sample == [(7, False, "text 0"), (7, True, "text 0"), (8, True, None)]
