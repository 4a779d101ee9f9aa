"""How stories change after publication: each re-crawled version against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import WORD, millis_string_to_timestamp, story_url
from wortlaut.operators import prepare
from wortlaut.tables import read_table


def article_revision_history(news: DataFrame) -> DataFrame:
    """One row per version of a story after its first, compared with the version before.

    Versions share a URL up to its query string and are ordered by crawl time.  The order is
    found on ids and times only; the texts join their version afterwards, so a story that is
    crawled very often does not gather its texts in one task.  ``words_added`` and
    ``words_removed`` compare how often each word occurs; moved words change neither.
    """
    articles = news.where(F.col("long_url").isNotNull()).select(
        F.col("_id")["$oid"].alias("_id"), story_url(F.col("long_url")).alias("story_url"),
        millis_string_to_timestamp(prepare.crawl_millis(F.col("crawl_time"))).alias("crawl_time"),
        "title", "intro", "text")
    order = Window.partitionBy("story_url").orderBy(F.asc_nulls_first("crawl_time"), "_id")
    steps = articles.select("story_url", "_id", "crawl_time").select(
        "story_url", "_id", F.row_number().over(order).alias("version_no"), F.lag("_id").over(order).alias("previous_id"),
        (F.unix_seconds("crawl_time") - F.unix_seconds(F.lag("crawl_time").over(order))).alias("seconds_between"),
    ).where("version_no > 1")

    fields = ["title", "intro", "text"]
    new = articles.select("_id", *fields)
    old = articles.select(F.col("_id").alias("previous_id"), *[F.col(f).alias(f"old_{f}") for f in fields])
    compared = steps.join(new, "_id").join(old, "previous_id").select(
        *steps.columns, "text", "old_text",
        *[(~F.col(f).eqNullSafe(F.col(f"old_{f}"))).alias(f"{f}_changed") for f in fields])

    def words(column: str, sign: int):
        found = F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(WORD), 0)
        return F.transform(found, lambda w: F.struct(w.alias("word"), F.lit(sign).alias("n")))

    changes = (compared.where("text_changed")
               .select("_id", F.explode(F.concat(words("text", 1), words("old_text", -1))).alias("w"))
               .groupBy("_id", "w.word").agg(F.sum("w.n").alias("n"))
               .groupBy("_id").agg(F.sum(F.greatest("n", F.lit(0))).alias("added"),
                                   F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed")))
    return compared.join(changes, "_id", "left").select(
        "story_url", "version_no", "_id", "previous_id", "seconds_between",
        "title_changed", "intro_changed", "text_changed",
        F.coalesce("added", F.lit(0)).cast("long").alias("words_added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("words_removed"))


def article_revision_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_revision_history(read_table(spark, tables_dir, "news_articles"))


ARTICLE_REVISION_HISTORY_SQL = """
WITH a AS (
  SELECT _id."$oid" AS _id, split_part(long_url, '?', 1) AS story_url, title, intro, text,
    trunc(TRY_CAST(crawl_time."$date"."$numberLong" AS DECIMAL(38, 6)) / 1000)::BIGINT AS s
  FROM news_articles WHERE long_url IS NOT NULL),
v AS (
  SELECT *, row_number() OVER w AS version_no, lag(_id) OVER w AS previous_id, s - lag(s) OVER w AS seconds_between,
    lag(title) OVER w AS old_title, lag(intro) OVER w AS old_intro, lag(text) OVER w AS old_text
  FROM a WINDOW w AS (PARTITION BY story_url ORDER BY s NULLS FIRST, _id COLLATE "C")),
w AS (
  SELECT _id, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f\\v\\x{A0}]+')) AS word, 1 AS n FROM v WHERE version_no > 1
  UNION ALL
  SELECT _id, unnest(regexp_extract_all(old_text, '[^ \\t\\n\\r\\f\\v\\x{A0}]+')), -1 FROM v WHERE version_no > 1),
d AS (SELECT _id, word, sum(n) AS n FROM w GROUP BY _id, word),
c AS (SELECT _id, sum(greatest(n, 0)) AS added, sum(greatest(-n, 0)) AS removed FROM d GROUP BY _id)
SELECT story_url, version_no, _id, previous_id, seconds_between, title IS DISTINCT FROM old_title AS title_changed,
  intro IS DISTINCT FROM old_intro AS intro_changed, text IS DISTINCT FROM old_text AS text_changed,
  coalesce(added, 0)::BIGINT AS words_added, coalesce(removed, 0)::BIGINT AS words_removed
FROM v LEFT JOIN c USING (_id) WHERE version_no > 1
"""
