"""The annotation model: fitting, saving, loading and held-out accuracy."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from wortlaut import jobs
from wortlaut.tables import read_table

# A made-up labelled treebank of four short sentences.
TREEBANK = [
    ("s1", "1", "Der", "der", "DET"), ("s1", "2", "Hund", "Hund", "NOUN"), ("s1", "3", "bellt", "bellen", "VERB"),
    ("s1", "4", ".", ".", "PUNCT"),
    ("s2", "1", "Die", "der", "DET"), ("s2", "2", "Katze", "Katze", "NOUN"), ("s2", "3", "schläft", "schlafen", "VERB"),
    ("s3", "1", "Ein", "ein", "DET"), ("s3", "2", "Hund", "Hund", "NOUN"), ("s3", "3", "schläft", "schlafen", "VERB"),
    ("s4", "1-2", "zum", "_", "_"), ("s4", "1", "zu", "zu", "ADP"), ("s4", "2", "dem", "der", "DET"),
    ("s4", "3", "Hund", "Hund", "NOUN"),
]


@pytest.fixture(scope="module")
def treebank(spark):
    rows = [(s, t, f, l, u, "_", "_", 0, "_", "_") for s, t, f, l, u in TREEBANK]
    return spark.createDataFrame(
        rows, "sent_id string, token_id string, form string, lemma string, upos string, xpos string, "
              "feats string, head int, deprel string, misc string")


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame([("x", "Der Hund schläft. Die Katze bellt."), ("y", "Die Katze schläft."),
                                  ("z", "Die Katze schläft.")], "_id string, text string")


def test_weights_do_not_depend_on_partitioning(spark):
    from wortlaut.operators.tagger import train_pos_weights

    treebank = read_table(spark, tables("sf0.01"), "treebank_tokens")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    few, tags_few = train_pos_weights(treebank.repartition(2), epochs=2, shards=3)
    few_rows = sorted((r["fkey"], tuple(r["vec"])) for r in few.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    many, tags_many = train_pos_weights(treebank.repartition(9), epochs=2, shards=3)
    many_rows = sorted((r["fkey"], tuple(r["vec"])) for r in many.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tags_few == tags_many
    assert len(few_rows) == len(many_rows)
    for (ka, va), (kb, vb) in zip(few_rows, many_rows):
        assert ka == kb and all(abs(x - y) < 1e-9 for x, y in zip(va, vb))


# What the jobs below must save for the made-up article "Der Hund / bellt / Die Katze schläft.".
SHARES = {("DET", 2 / 6), ("NOUN", 2 / 6), ("VERB", 2 / 6)}
LEMMAS = ["der", "Hund", "bellen", "der", "Katze", "schlafen"]


def _saved(rows):
    return {r["_id"]: ({(s["tag"], s["percentage"]) for s in r["pos_percentage"]}, [e["result"] for e in r["lemma"]]) for r in rows}


def _crawled(oid, at, *texts):
    title, intro, text = texts
    return json.dumps({"_id": {"$oid": oid}, "crawl_time": {"$date": {"$numberLong": str(at)}}, "title": title, "intro": intro,
                       "text": text, "long_url": "https://site.example/" + oid, "news_site": "site"})


def _write_lines(path, *lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.writelines(line + "\n" for line in lines)


def test_file_job_saves_annotated_articles(spark, treebank, scratch):
    source, destination = f"{scratch}/crawl", f"{scratch}/saved"
    _write_lines(f"{source}/site/01.jsonl", _crawled("a", 1575834314719, "Der Hund", "bellt", "Die Katze schläft."),
                 '{"_id": cut off', _crawled("b", 1575834314719, None, "bellt", "Die Katze"))
    for _ in range(2):  # the second run replaces the first one's files
        saved = jobs.annotate_article_files(spark, source, destination, treebank, epochs=3)
        assert _saved(saved.collect()) == {"a": (SHARES, LEMMAS)}
