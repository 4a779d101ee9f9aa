"""Crawler lines: numbers across splits, repeated keys, and scores of a saved model."""

import json
import os

import pytest

from wortlaut import jobs
from wortlaut.sources.articles import read_feed_lines


def test_line_numbers_of_a_file_read_in_several_splits(spark, scratch):
    lines = [f"{i} " + "x" * (i * 37 % 400) if i % 50 else "" for i in range(3000)] + ["last\rone"]
    os.makedirs(f"{scratch}/node/day")
    for name, content in (("node/day/01.jsonl", lines), ("02.jsonl", lines[:7])):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write("\n".join(content) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = sorted(map(tuple, read_feed_lines(spark, scratch).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted([("node/day/01.jsonl", i + 1, line) for i, line in enumerate(lines)]
                         + [("02.jsonl", i + 1, line) for i, line in enumerate(lines[:7])])


def test_saved_model_is_scored_on_article_files(spark, scratch):
    """Scores worked out by hand: the model knows each word of a made-up treebank."""
    words = [("Hund", "Hund", "NOUN"), ("bellt", "bellen", "VERB"), ("laut", "laut", "ADJ")]
    treebank = spark.createDataFrame([(f"s{s}", str(i + 1), *w) for s in range(12) for i, w in enumerate(words)],
                                     "sent_id string, token_id string, form string, lemma string, upos string")
    article = {"_id": {"$oid": "a"}, "crawl_time": {"$date": {"$numberLong": "1577880000000"}}, "long_url": "u",
               "title": "", "intro": "", "text": "Hund bellt laut"}
    with open(f"{scratch}/articles.jsonl", "w") as out:
        out.write(json.dumps(article) + "\n" + json.dumps({**article, "_id": {"$oid": "b"}}) + "\n")
    entry = lambda i, tag: {"begin": i, "end": i, "tag": tag}
    lemma = lambda i, result: {"beginToken": i, "endToken": i, "result": result}
    gold = {"_id": "a", "pos": [entry(0, "NOUN"), entry(1, "VERB"), entry(2, "ADV"), entry(3, "ADJ")],
            "lemma": [lemma(0, "Hund"), lemma(1, "bellen"), lemma(2, "lauter")]}
    with open(f"{scratch}/gold.jsonl", "w") as out:
        out.write(json.dumps(gold) + "\n")
    jobs.fit_model(treebank.selectExpr("form as text"), treebank, path=f"{scratch}/model")
    got = jobs.evaluate_saved_model(spark, f"{scratch}/articles.jsonl", f"{scratch}/gold.jsonl", f"{scratch}/model").collect()
    # tags: 2 of 4 positions; lemmas: 2 of 3; selected gold tags: NOUN and VERB right, ADJ without a token
    assert [tuple(r) for r in got] == [("a", pytest.approx(2 / 4), pytest.approx(2 / 3), pytest.approx(2 / 3))]
