"""Sources and sinks: crawler lines, JSON round trips and id-keyed collections."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F
from wortlaut.schemas import SAVED_ARTICLE
from wortlaut.sources.articles import parse_article_lines, read_articles_json, read_feed_lines

# Made-up crawler lines: a good one, an unescaped quote, a cut-off line, an
# ISO date, a numeric id, a missing id, an extra key and a blank line.
LINES = [
    '{"_id": {"$oid": "a1"}, "crawl_time": {"$date": {"$numberLong": "1575834314719"}}, "title": "T", "intro": "I", "text": "B", "long_url": "u"}',
    '{"_id": {"$oid": "a2"}, "title": "x"y", "intro": "I", "text": "B"}',
    '{"_id": {"$oid": "a3"}, "title": "cut',
    '{"_id": {"$oid": "leserbrief-1a2b"}, "crawl_time": {"$date": "2019-12-08T19:45:14Z"}, "title": "", "intro": "", "text": "B"}',
    '{"_id": {"$oid": 5}, "title": "T"}',
    '{"title": "no id", "paywall": true}',
    '   ',
]


def _write_lines(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("".join(line + "\n" for line in lines))


def test_parsed_lines_keep_malformed_rows(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    rows = parse_article_lines(df).collect()
    assert len(rows) == len(LINES)
    bad = [r for r in rows if r["corrupt_record"] is not None]
    assert {r["line"] for r in bad} >= {LINES[1], LINES[2]}
    assert all(r["_id"] is None and r["title"] is None for r in bad)
    good = {r["_id"]: r for r in rows if r["corrupt_record"] is None and r["_id"]}
    assert good["a1"]["crawl_time"] == dt.datetime(2019, 12, 8, 19, 45, 14)
    assert good["leserbrief-1a2b"]["crawl_time"] is None


def test_file_reader_and_line_numbers(spark, scratch):
    _write_lines(scratch, "crawl/n1/2019-12-08/19.jsonl", LINES[:3])
    _write_lines(scratch, "crawl/n1/2019-12-08/20.jsonl", LINES[3:6])
    articles = read_articles_json(spark, scratch).collect()
    assert len(articles) == 6
    assert sum(r["corrupt_record"] is not None for r in articles) == 2
    lines = read_feed_lines(spark, scratch).collect()
    assert {(r["file_name"], r["line_no"]) for r in lines} == {
        ("crawl/n1/2019-12-08/19.jsonl", 1), ("crawl/n1/2019-12-08/19.jsonl", 2),
        ("crawl/n1/2019-12-08/19.jsonl", 3), ("crawl/n1/2019-12-08/20.jsonl", 1),
        ("crawl/n1/2019-12-08/20.jsonl", 2), ("crawl/n1/2019-12-08/20.jsonl", 3)}


def _saved(spark):
    rows = [
        ("a", "u", dt.datetime(2019, 12, 8, 19, 45, 14, 123456), "Zeile\nmit $§$ und Ä",
         [(0, 4, "NOUN")], [(0, 4, "Zeile")]),
        ("b", None, None, None, None, []),
    ]
    return spark.createDataFrame(rows, SAVED_ARTICLE)


def test_every_non_empty_line_is_one_article_row(spark, scratch):
    # made-up lines: blank, an array of two objects, an empty line, a good one
    _write_lines(scratch, "crawl/n1/2020-01-01/01.jsonl", ["   ", '[{"title": "a"}, {"title": "b"}]', "", '{"title": "c"}'])
    rows = read_articles_json(spark, scratch).collect()
    assert sorted((r["title"] or "", r["corrupt_record"] or "") for r in rows) == [
        ("", "   "), ("", '[{"title": "a"}, {"title": "b"}]'), ("c", "")]
