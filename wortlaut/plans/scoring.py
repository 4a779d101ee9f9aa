"""Evaluation reports: predictions against gold annotations, coverage and span checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortlaut.operators import evaluate as ev
from wortlaut.operators.lemmas import treebank_word_rows
from wortlaut.operators.ordering import sorted_row_index
from wortlaut.tables import read_table

# Tags whose pooled recall the per-article recall report shows by default.
DEFAULT_RECALL_TAGS = ("DET", "NOUN", "PRON")
# Characters of a text by which stored rows are dealt to tasks before they are sorted.
RANGE_CHARACTERS = 64


def gold_coverage_report(gold: DataFrame, tagged: DataFrame, news: DataFrame) -> DataFrame:
    """``_id, status, n``: ids the evaluation cannot score cleanly."""
    gold_ids = gold.groupBy("_id").agg(F.count("*").alias("rows"))
    pred_ids = tagged.select("_id").distinct()
    store_ids = news.select(F.col("_id")["$oid"].alias("_id")).distinct()
    gold_only = gold_ids.join(pred_ids, "_id", "left_anti").select(
        "_id", F.lit("gold_only").alias("status"), F.lit(1).cast("long").alias("n"))
    pred_only = pred_ids.join(gold_ids, "_id", "left_anti").select(
        "_id", F.lit("pred_only").alias("status"), F.lit(1).cast("long").alias("n"))
    either = gold_ids.select("_id").unionByName(pred_ids).distinct()
    no_article = either.join(store_ids, "_id", "left_anti").select(
        "_id", F.lit("no_article").alias("status"), F.lit(1).cast("long").alias("n"))
    duplicate = gold_ids.where(F.col("rows") > 1).select(
        "_id", F.lit("duplicate_gold").alias("status"), F.col("rows").alias("n"))
    return gold_only.unionByName(pred_only).unionByName(no_article).unionByName(duplicate)


GOLD_COVERAGE_REPORT_SQL = """
WITH g AS (SELECT _id, count(*) AS rows FROM gold_articles GROUP BY _id),
p AS (SELECT DISTINCT _id FROM tagged_articles),
s AS (SELECT DISTINCT _id."$oid" AS _id FROM news_articles)
SELECT _id, 'gold_only' AS status, 1::BIGINT AS n FROM g WHERE _id NOT IN (SELECT _id FROM p)
UNION ALL
SELECT _id, 'pred_only', 1::BIGINT FROM p WHERE _id NOT IN (SELECT _id FROM g)
UNION ALL
SELECT _id, 'no_article', 1::BIGINT FROM (SELECT _id FROM g UNION SELECT _id FROM p)
  WHERE _id NOT IN (SELECT _id FROM s WHERE _id IS NOT NULL)
UNION ALL
SELECT _id, 'duplicate_gold', rows::BIGINT FROM g WHERE rows > 1
"""


def span_integrity_check(tagged: DataFrame, gold: DataFrame) -> DataFrame:
    """``source, _id, row_no, issue, n`` for span problems of each stored row."""
    cols = ["_id", "long_url", "crawl_time", "text", "pos", "lemma"]
    rows = (tagged.select(*cols[:2], F.col("crawl_time").cast("long").alias("crawl_time"), *cols[3:])
            .withColumn("source", F.lit("tagged"))
            .unionByName(gold.select(*cols[:2], F.col("crawl_time").cast("long").alias("crawl_time"),
                                     *cols[3:]).withColumn("source", F.lit("gold"))))
    numbered = sorted_row_index(rows, "source", cols, range_cols=[*cols[:3], F.substring("text", 1, RANGE_CHARACTERS)])
    text_len = F.length("text")
    out_of_text = F.size(F.filter("pos", lambda e: (e["begin"] < 0) | (e["end"] < e["begin"])
                                  | (e["end"] >= text_len)))
    pos = F.col("pos")
    not_ascending = F.size(F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("pos") - 1, F.lit(1))),
        lambda i: (i < F.size("pos")) & (F.get(pos, i)["begin"] <= F.get(pos, i - 1)["end"])))
    zipped = F.arrays_zip(F.col("pos").alias("p"), F.col("lemma").alias("l"))
    mismatch = F.size(F.filter(zipped, lambda z: z["l"].isNull() | z["p"].isNull()
                               | (z["l"]["beginToken"] != z["p"]["begin"])
                               | (z["l"]["endToken"] != z["p"]["end"])
                               | z["l"]["beginToken"].isNull() | z["l"]["endToken"].isNull()))
    both = F.col("pos").isNotNull() & F.col("lemma").isNotNull()
    issues = F.array(
        F.struct(F.lit("out_of_text").alias("issue"),
                 F.when(F.col("pos").isNotNull(), out_of_text).alias("n")),
        F.struct(F.lit("not_ascending").alias("issue"),
                 F.when(F.col("pos").isNotNull(), not_ascending).alias("n")),
        F.struct(F.lit("layer_mismatch").alias("issue"), F.when(both, mismatch).alias("n")),
        F.struct(F.lit("null_layer").alias("issue"),
                 F.when(~both, F.lit(1)).otherwise(F.lit(0)).alias("n")),
    )
    return (numbered.select("source", "_id", "row_no", F.explode(issues).alias("x"))
            .where(F.col("x.n") > 0)
            .select("source", "_id", "row_no", F.col("x.issue").alias("issue"),
                    F.col("x.n").cast("long").alias("n")))


def majority_tag_baseline(treebank: DataFrame, gold: DataFrame) -> DataFrame:
    """``n_words, n_correct, accuracy`` of a most-frequent-tag-per-form tagger on gold words.

    Words are cut from the text in a fixed-width encoding, where an offset is found without
    reading what precedes it, and counted by form and tag before the lexicon is joined.
    """
    words = treebank_word_rows(treebank).where(F.col("upos") != "_")
    pairs = words.groupBy("form", "upos").count()
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("upos").alias("upos")))
    lexicon = pairs.groupBy("form").agg(best["upos"].alias("guess"))
    overall = (pairs.groupBy("upos").agg(F.sum("count").alias("c"))
               .agg(F.min(F.struct((-F.col("c")).alias("neg"), F.col("upos").alias("upos"))).alias("m"))
               .collect()[0]["m"])
    fallback = overall["upos"] if overall is not None else None
    entries = (gold.where(F.col("pos").isNotNull())
               .select(F.encode("text", "UTF-32").alias("wide"), "pos")
               .select("wide", F.explode("pos").alias("e"))
               .select(F.expr("decode(substring(wide, 4 * e.begin + 1, 4 * (e.end - e.begin + 1)), 'UTF-32')")
                       .alias("form"), F.col("e.tag").alias("tag"))
               .groupBy("form", "tag").agg(F.count("*").alias("n")))
    guessed = entries.join(lexicon, "form", "left").select(
        "n", "tag", F.coalesce(F.col("guess"), F.lit(fallback)).alias("guess"))
    return guessed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.sum(F.when(F.col("guess") == F.col("tag"), F.col("n"))).alias("n_correct"),
    ).select("n_words", F.coalesce(F.col("n_correct"), F.lit(0)).cast("long").alias("n_correct"),
             F.when(F.col("n_words") > 0, F.col("n_correct") / F.col("n_words")).alias("accuracy"))


# -- jobs over a table folder ----------------------------------------------

def _pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "tagged_articles"),
            read_table(spark, tables_dir, "gold_articles"))


def align_with_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.align_with_gold(*_pair(spark, tables_dir))


def evaluate_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.evaluate_accuracy(*_pair(spark, tables_dir))


def evaluate_tag_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.evaluate_tag_recall(*_pair(spark, tables_dir), DEFAULT_RECALL_TAGS)


def score_tagged_against_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.score_against_gold(*_pair(spark, tables_dir), ev.EVALUATION_RECALL_TAGS)


def tag_confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.tag_confusion_matrix(*_pair(spark, tables_dir))


def corpus_accuracy_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.corpus_accuracy_summary(*_pair(spark, tables_dir))


def per_tag_precision_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.per_tag_precision_recall(*_pair(spark, tables_dir))


def accuracy_by_length_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.accuracy_by_length_bucket(*_pair(spark, tables_dir))


def gold_coverage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_coverage_report(read_table(spark, tables_dir, "gold_articles"),
                                read_table(spark, tables_dir, "tagged_articles"),
                                read_table(spark, tables_dir, "news_articles"))


def span_integrity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return span_integrity_check(*_pair(spark, tables_dir))


def majority_tag_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return majority_tag_baseline(read_table(spark, tables_dir, "treebank_tokens"),
                                 read_table(spark, tables_dir, "gold_articles"))


# Reference SQL for the per-article scores (DuckDB).
EVALUATE_ACCURACY_SQL = """
WITH j AS (SELECT t._id, t.pos AS p, g.pos AS gp, t.lemma AS l, g.lemma AS gl
           FROM tagged_articles t JOIN gold_articles g ON t._id = g._id)
SELECT _id,
  CASE WHEN p IS NOT NULL AND gp IS NOT NULL AND greatest(len(p), len(gp)) > 0 THEN
    (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i) WHERE p[i].tag = gp[i].tag)
    / greatest(len(p), len(gp)) END AS accuracy_pos,
  CASE WHEN l IS NOT NULL AND gl IS NOT NULL AND greatest(len(l), len(gl)) > 0 THEN
    (SELECT count(*) FROM range(1, least(len(l), len(gl)) + 1) r(i) WHERE l[i].result = gl[i].result)
    / greatest(len(l), len(gl)) END AS accuracy_lemma
FROM j
"""

TAG_CONFUSION_MATRIX_SQL = """
WITH j AS (SELECT t.pos AS p, g.pos AS gp FROM tagged_articles t JOIN gold_articles g ON t._id = g._id
           WHERE t.pos IS NOT NULL AND g.pos IS NOT NULL),
x AS (SELECT gp[i].tag AS gold_tag, p[i].tag AS pred_tag FROM j, range(1, least(len(p), len(gp)) + 1) r(i))
SELECT gold_tag, pred_tag, count(*)::BIGINT AS n FROM x GROUP BY 1, 2
"""

# Shared pairing of predicted and gold rows for the SQL below (DuckDB, 1-based lists).
_PAIRS_SQL = """
j AS (SELECT t._id, t.pos AS p, g.pos AS gp, t.lemma AS l, g.lemma AS gl
      FROM tagged_articles t JOIN gold_articles g ON t._id = g._id)
"""

ALIGN_WITH_GOLD_SQL = """
WITH """ + _PAIRS_SQL + """
SELECT _id, (i - 1)::INTEGER AS position, p[i].begin AS pred_begin, p[i].tag AS pred_tag,
       gp[i].begin AS gold_begin, gp[i].tag AS gold_tag, coalesce(p[i].tag = gp[i].tag, false) AS match
FROM j, range(1, greatest(len(p), len(gp)) + 1) r(i)
WHERE p IS NOT NULL AND gp IS NOT NULL
"""

SCORE_TAGGED_AGAINST_GOLD_SQL = """
WITH """ + _PAIRS_SQL + """,
s AS (SELECT _id, p, gp, l, gl,
  (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i) WHERE p[i].tag = gp[i].tag) AS pm,
  (SELECT count(*) FROM range(1, least(len(l), len(gl)) + 1) r(i) WHERE l[i].result = gl[i].result) AS lm,
  (SELECT count(*) FROM range(1, len(gp) + 1) r(i) WHERE gp[i].tag IN ('ADJ', 'NOUN', 'VERB')) AS sel,
  (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i)
     WHERE gp[i].tag IN ('ADJ', 'NOUN', 'VERB') AND p[i].tag = gp[i].tag) AS hit
  FROM j)
SELECT _id,
  CASE WHEN p IS NOT NULL AND gp IS NOT NULL AND greatest(len(p), len(gp)) > 0 THEN pm / greatest(len(p), len(gp)) END AS accuracy_pos,
  CASE WHEN l IS NOT NULL AND gl IS NOT NULL AND greatest(len(l), len(gl)) > 0 THEN lm / greatest(len(l), len(gl)) END AS accuracy_lemma,
  CASE WHEN p IS NOT NULL AND gp IS NOT NULL AND sel > 0 THEN hit / sel END AS recall_pos_selected
FROM s
"""

EVALUATE_TAG_RECALL_SQL = """
WITH """ + _PAIRS_SQL + """,
s AS (SELECT _id, p, gp,
  (SELECT count(*) FROM range(1, len(gp) + 1) r(i) WHERE gp[i].tag IN ('DET', 'NOUN', 'PRON')) AS sel,
  (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i)
     WHERE gp[i].tag IN ('DET', 'NOUN', 'PRON') AND p[i].tag = gp[i].tag) AS hit
  FROM j)
SELECT _id, CASE WHEN p IS NOT NULL AND gp IS NOT NULL AND sel > 0 THEN hit / sel END AS recall_pos_selected FROM s
"""

CORPUS_ACCURACY_SUMMARY_SQL = """
WITH """ + _PAIRS_SQL + """,
s AS (SELECT
  CASE WHEN p IS NOT NULL AND gp IS NOT NULL THEN
    (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i) WHERE p[i].tag = gp[i].tag) END AS pm,
  CASE WHEN p IS NOT NULL AND gp IS NOT NULL THEN greatest(len(p), len(gp)) END AS pt,
  CASE WHEN l IS NOT NULL AND gl IS NOT NULL THEN
    (SELECT count(*) FROM range(1, least(len(l), len(gl)) + 1) r(i) WHERE l[i].result = gl[i].result) END AS lm,
  CASE WHEN l IS NOT NULL AND gl IS NOT NULL THEN greatest(len(l), len(gl)) END AS lt
  FROM j)
SELECT count(*)::BIGINT AS n_pairs,
  sum(pm) / nullif(sum(pt), 0) AS micro_pos, avg(CASE WHEN pt > 0 THEN pm / pt END) AS macro_pos,
  sum(lm) / nullif(sum(lt), 0) AS micro_lemma, avg(CASE WHEN lt > 0 THEN lm / lt END) AS macro_lemma
FROM s
"""

PER_TAG_PRECISION_RECALL_SQL = """
WITH """ + _PAIRS_SQL + """,
x AS (SELECT p[i].tag AS pt, gp[i].tag AS gt FROM j, range(1, greatest(len(p), len(gp)) + 1) r(i)
      WHERE p IS NOT NULL AND gp IS NOT NULL),
v AS (SELECT gt AS tag, 1 AS g, 0 AS pr, CASE WHEN gt = pt THEN 1 ELSE 0 END AS m FROM x WHERE gt IS NOT NULL
      UNION ALL SELECT pt, 0, 1, 0 FROM x WHERE pt IS NOT NULL),
c AS (SELECT tag, sum(g)::BIGINT AS n_gold, sum(pr)::BIGINT AS n_pred, sum(m)::BIGINT AS n_match FROM v GROUP BY tag),
q AS (SELECT *, CASE WHEN n_pred > 0 THEN n_match / n_pred END AS precision,
             CASE WHEN n_gold > 0 THEN n_match / n_gold END AS recall FROM c)
SELECT tag, n_gold, n_pred, n_match, precision, recall,
  CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
       ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM q
"""

ACCURACY_BY_LENGTH_BUCKET_SQL = """
WITH """ + _PAIRS_SQL + """,
s AS (SELECT len(gp) AS g,
  (SELECT count(*) FROM range(1, least(len(p), len(gp)) + 1) r(i) WHERE p[i].tag = gp[i].tag) AS m,
  greatest(len(p), len(gp)) AS d
  FROM j WHERE len(p) > 0 AND len(gp) > 0)
SELECT CASE WHEN g < 100 THEN '0001-0099' WHEN g < 500 THEN '0100-0499' WHEN g < 1000 THEN '0500-0999'
            ELSE '1000+' END AS bucket,
  count(*)::BIGINT AS n_pairs, avg(m / d) AS mean_accuracy, sum(m) / sum(d) AS micro_accuracy
FROM s GROUP BY 1
"""

MAJORITY_TAG_BASELINE_SQL = """
WITH w AS (SELECT DISTINCT ON (sent_id, token_id) * FROM treebank_tokens
           WHERE NOT contains(token_id, '-') AND upos <> '_'),
c AS (SELECT form, upos, count(*) AS c FROM w GROUP BY 1, 2),
lex AS (SELECT form, arg_min(upos, (-c, upos COLLATE "C")) AS guess FROM c GROUP BY form),
top AS (SELECT arg_min(upos, (-c, upos COLLATE "C")) AS t FROM (SELECT upos, sum(c) AS c FROM c GROUP BY upos)),
e AS (SELECT text, unnest(pos) AS e FROM gold_articles WHERE pos IS NOT NULL),
x AS (SELECT substring(text, e.begin + 1, e."end" - e.begin + 1) AS form, e.tag AS tag FROM e)
SELECT count(*)::BIGINT AS n_words,
  sum(CASE WHEN coalesce(lex.guess, (SELECT t FROM top)) = x.tag THEN 1 ELSE 0 END)::BIGINT AS n_correct,
  sum(CASE WHEN coalesce(lex.guess, (SELECT t FROM top)) = x.tag THEN 1 ELSE 0 END) / nullif(count(*), 0) AS accuracy
FROM x LEFT JOIN lex USING (form)
"""
