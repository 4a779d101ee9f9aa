"""Preparation steps: composing text, dropping rows, decoding crawl times."""

import datetime as dt

from pyspark.sql import functions as F

from wortlaut.functions.text import millis_string_to_timestamp
from wortlaut.operators import prepare


def _articles(spark, rows):
    return spark.createDataFrame(rows, "_id string, title string, intro string, text string")


def test_compose_joins_parts_with_separator(spark):
    out = prepare.compose_text(_articles(spark, [("1", "T", "I", "B")])).collect()
    assert out[0]["text"] == "T $§$ I $§$ B"
    assert "title" not in out[0].asDict() and "intro" not in out[0].asDict()


def test_prepare_drops_rows_with_any_null_part(spark):
    rows = [("all", None, None, None), ("title", None, "I", "B"), ("intro", "T", None, "B"),
            ("body", "T", "I", None), ("empty", "", "", ""), ("ok", "T", "I", "B")]
    out = {r["_id"]: r["text"] for r in prepare.prepare_articles(_articles(spark, rows)).collect()}
    assert out == {"empty": " $§$  $§$ ", "ok": "T $§$ I $§$ B"}


def test_drop_empty_text_keeps_white_space(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", " "), ("d", "x")], "_id string, text string")
    assert sorted(r["_id"] for r in prepare.drop_empty_text(df).collect()) == ["c", "d"]


def test_crawl_time_is_truncated_not_rounded(spark):
    df = spark.createDataFrame([("1575834314719",), ("1575834314999.9",), ("NaN",), (None,), ("abc",)], "m string")
    got = [r["t"] for r in df.select(millis_string_to_timestamp(F.col("m")).alias("t")).collect()]
    assert got[0] == dt.datetime(2019, 12, 8, 19, 45, 14)
    assert got[1] == dt.datetime(2019, 12, 8, 19, 45, 14)
    assert got[2:] == [None, None, None]


def test_replace_patterns_apply_in_order(spark):
    df = spark.createDataFrame([("a  b\t\n c $§$ d",), (None,)], "text string")
    out = prepare.replace_patterns(df, prepare.WHITESPACE_CLEANUP).collect()
    assert out[0]["text"] == "a b c  d"
    assert out[1]["text"] is None


def test_limit_applies_before_filtering(spark):
    df = _articles(spark, [(str(i), None if i % 2 else "T", "I", "B") for i in range(10)])
    limited = prepare.limit_articles(df, 4)
    assert limited.count() == 4
    assert prepare.prepare_articles(limited).count() <= 4
    assert prepare.limit_articles(df, 100).count() == 10
