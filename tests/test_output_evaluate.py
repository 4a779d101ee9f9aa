"""Saving shape, tag shares and scores against gold, with hand-made annotations."""

import pytest
from pyspark.sql import functions as F

from wortlaut.operators import evaluate as ev
from wortlaut.schemas import ANNOTATION

FULL = "array<struct<annotatorType:string,begin:int,end:int,result:string,metadata:map<string,string>,embeddings:array<float>>>"
SLIM_POS = "array<struct<begin:int,end:int,tag:string>>"
SLIM_LEMMA = "array<struct<beginToken:int,endToken:int,result:string>>"


def _ann(kind, begin, end, result):
    return (kind, begin, end, result, {"word": result}, [])


def _side(spark, rows):
    data = []
    for _id, tags, lemmas in rows:
        pos = None if tags is None else [(i, i, t) for i, t in enumerate(tags)]
        lem = None if lemmas is None else [(i, i, l) for i, l in enumerate(lemmas)]
        data.append((_id, pos, lem))
    return spark.createDataFrame(data, f"_id string, pos {SLIM_POS}, lemma {SLIM_LEMMA}")


@pytest.fixture(scope="module")
def pred_gold(spark):
    pred = _side(spark, [
        ("dogs", "DET NOUN VERB NUM ADJ".split(), "der Hund jagen zwei Katzen".split()),
        ("books", "ADV VERB PRON DET ADJ NOUN".split(), "heute lesen sie das neues Buch".split()),
        ("short", ["DET"], ["der"]),
        ("nullpos", None, ["x"]),
        ("emptytags", [], []),
        ("predonly", ["DET"], ["der"]),
    ])
    gold = _side(spark, [
        ("dogs", "DET NOUN VERB NUM NOUN".split(), "der Hund jagen zwei Katze".split()),
        ("books", "ADV VERB DET DET ADJ NOUN".split(), "heute lesen sie der neu Buch".split()),
        ("short", ["DET", "NOUN"], ["der", "Hund"]),
        ("nullpos", ["DET"], ["x"]),
        ("emptytags", [], []),
        ("goldonly", ["DET"], ["der"]),
    ])
    return pred, gold


def test_accuracy_matches_known_values(spark, pred_gold):
    got = {r["_id"]: (r["accuracy_pos"], r["accuracy_lemma"])
           for r in ev.evaluate_accuracy(*pred_gold).collect()}
    assert got["dogs"] == (0.8, 0.8)
    assert got["books"] == pytest.approx((5 / 6, 4 / 6))
    assert got["short"] == (0.5, 0.5)
    assert got["nullpos"] == (None, 1.0)
    assert got["emptytags"] == (None, None)
    assert "predonly" not in got and "goldonly" not in got


def test_recall_pools_listed_tags_and_is_null_without_them(spark, pred_gold):
    def recall(tags):
        return {r["_id"]: r["recall_pos_selected"] for r in ev.evaluate_tag_recall(*pred_gold, tags).collect()}

    assert recall(["DET", "NOUN", "VERB"])["dogs"] == 0.75
    assert recall(["DET", "NOUN", "VERB"])["books"] == 0.75
    adv = recall(["ADV"])
    assert adv["dogs"] is None and adv["books"] == 1.0
    noun = recall(["NOUN"])
    assert noun["dogs"] == 0.5 and noun["books"] == 1.0
    assert recall(["noun"])["dogs"] is None
    assert all(v is None for v in recall([]).values())


def test_alignment_and_confusion(spark, pred_gold):
    aligned = ev.align_with_gold(*pred_gold).where(F.col("_id") == "short").orderBy("position").collect()
    assert [(r["pred_tag"], r["gold_tag"], r["match"]) for r in aligned] == [("DET", "DET", True), (None, "NOUN", False)]
    confusion = {(r["gold_tag"], r["pred_tag"]): r["n"] for r in ev.tag_confusion_matrix(*pred_gold).collect()}
    assert confusion[("NOUN", "ADJ")] == 1 and confusion[("DET", "PRON")] == 1
    assert ("NOUN", None) not in confusion


def test_precision_recall_and_summary(spark, pred_gold):
    prf = {r["tag"]: r for r in ev.per_tag_precision_recall(*pred_gold).collect()}
    assert prf["PRON"]["precision"] == 0.0 and prf["PRON"]["recall"] is None and prf["PRON"]["f1"] is None
    assert prf["NUM"]["f1"] == 1.0 and prf["ADJ"]["f1"] == pytest.approx(2 / 3)
    summary = ev.corpus_accuracy_summary(*pred_gold).first()
    assert summary["n_pairs"] == 5
    assert summary["micro_pos"] == pytest.approx((4 + 5 + 1) / (5 + 6 + 2))
