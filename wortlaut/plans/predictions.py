"""Corpus reports over stored predictions (``tagged_articles``).

Each report explodes annotation arrays into entries and aggregates them with
map-side partial aggregation, so a tag or lemma that makes up a large share of
all entries is combined inside each task before the shuffle.  Shares divide by
totals computed with a window over the (small) grouped result, or with a
window partitioned by the group the share is taken in.  Per-group top-k uses
``row_number`` with a rank filter, which Spark turns into a per-partition group
limit ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import month_of, utc_date
from wortlaut.session import materialize
from wortlaut.tables import read_table


def _pos_entries(tagged: DataFrame, *cols: str) -> DataFrame:
    return tagged.where(F.col("pos").isNotNull()).select(*cols, F.explode("pos").alias("e"))


def _with_site(tagged: DataFrame, news: DataFrame) -> DataFrame:
    sites = news.select(F.col("_id")["$oid"].alias("_id"), "news_site")
    return tagged.join(sites, "_id", "inner")


# -- tag distributions -----------------------------------------------------

def corpus_tag_distribution(tagged: DataFrame) -> DataFrame:
    """``tag, n, share`` over every entry of every non-null ``pos`` array."""
    counts = _pos_entries(tagged).groupBy(F.col("e.tag").alias("tag")).agg(F.count("*").alias("n"))
    return counts.select("tag", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


CORPUS_TAG_DISTRIBUTION_SQL = """
WITH e AS (SELECT unnest(pos).tag AS tag FROM tagged_articles WHERE pos IS NOT NULL)
SELECT tag, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM e GROUP BY tag
"""


def tag_shares_by_site_month(tagged: DataFrame, news: DataFrame) -> DataFrame:
    """``news_site, month, tag, n, share`` with shares within each site and month."""
    rows = (_with_site(tagged, news)
            .where(F.col("crawl_time").isNotNull() & F.col("news_site").isNotNull()
                   & F.col("pos").isNotNull()))
    entries = rows.select("news_site", month_of(F.col("crawl_time")).alias("month"),
                          F.explode("pos").alias("e"))
    counts = entries.groupBy("news_site", "month", F.col("e.tag").alias("tag")).agg(
        F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("news_site", "month"))
    return counts.select("news_site", "month", "tag", "n", (F.col("n") / total).alias("share"))


TAG_SHARES_BY_SITE_MONTH_SQL = """
WITH j AS (
  SELECT n.news_site, strftime(t.crawl_time AT TIME ZONE 'UTC', '%Y-%m') AS month, t.pos
  FROM tagged_articles t JOIN news_articles n ON t._id = n._id."$oid"
  WHERE t.crawl_time IS NOT NULL AND n.news_site IS NOT NULL AND t.pos IS NOT NULL),
e AS (SELECT news_site, month, unnest(pos).tag AS tag FROM j)
SELECT news_site, month, tag, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY news_site, month) AS share
FROM e GROUP BY news_site, month, tag
"""


def site_tag_profile_similarity(tagged: DataFrame, news: DataFrame) -> DataFrame:
    """Cosine similarity of the tag-share vectors of every two sites.

    Sites are paired by a join on their tags.  Each site also gets a placeholder of share 0, so
    that sites without a common tag meet, too, with similarity 0.
    """
    rows = _with_site(tagged, news).where(F.col("news_site").isNotNull() & F.col("pos").isNotNull())
    counts = (rows.select("news_site", F.explode("pos").alias("e"))
              .where(F.col("e.tag").isNotNull())
              .groupBy("news_site", F.col("e.tag").alias("tag")).agg(F.count("*").alias("c")))
    site_total = F.sum("c").over(Window.partitionBy("news_site"))
    shares = counts.select("news_site", "tag", "c", site_total.alias("total"),
                           (F.col("c") / site_total).alias("s"))
    norms = shares.groupBy("news_site").agg(
        F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("norm"), F.first("total").alias("n"))
    shares = shares.select("news_site", "tag", "s").unionByName(
        norms.select("news_site", F.lit("").alias("tag"), F.lit(0.0).alias("s")))
    a = shares.select(F.col("news_site").alias("site_a"), "tag", F.col("s").alias("sa"))
    b = shares.select(F.col("news_site").alias("site_b"), "tag", F.col("s").alias("sb"))
    dots = (a.join(b, "tag").where(F.col("site_a") < F.col("site_b"))
            .groupBy("site_a", "site_b").agg(F.sum(F.col("sa") * F.col("sb")).alias("dot")))
    na = norms.select(F.col("news_site").alias("site_a"), F.col("norm").alias("norm_a"),
                      F.col("n").alias("n_a"))
    nb = norms.select(F.col("news_site").alias("site_b"), F.col("norm").alias("norm_b"),
                      F.col("n").alias("n_b"))
    return (dots.join(na, "site_a").join(nb, "site_b")
            .select("site_a", "site_b",
                    (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"),
                    "n_a", "n_b"))


SITE_TAG_PROFILE_SIMILARITY_SQL = """
WITH e AS (
  SELECT n.news_site, unnest(t.pos).tag AS tag
  FROM tagged_articles t JOIN news_articles n ON t._id = n._id."$oid"
  WHERE n.news_site IS NOT NULL AND t.pos IS NOT NULL),
c AS (SELECT news_site, tag, count(*) AS c FROM e WHERE tag IS NOT NULL GROUP BY news_site, tag),
s AS (SELECT news_site, tag, c, sum(c) OVER (PARTITION BY news_site) AS total,
             c / sum(c) OVER (PARTITION BY news_site) AS s FROM c),
nm AS (SELECT news_site, sqrt(sum(s * s)) AS norm, any_value(total) AS n FROM s GROUP BY news_site),
d AS (SELECT a.news_site AS site_a, b.news_site AS site_b,
             coalesce((SELECT sum(x.s * y.s) FROM s x JOIN s y ON x.tag = y.tag
                       WHERE x.news_site = a.news_site AND y.news_site = b.news_site), 0) AS dot
      FROM nm a JOIN nm b ON a.news_site < b.news_site)
SELECT d.site_a, d.site_b, d.dot / (na.norm * nb.norm) AS cosine, na.n::BIGINT AS n_a, nb.n::BIGINT AS n_b
FROM d JOIN nm na ON na.news_site = d.site_a JOIN nm nb ON nb.news_site = d.site_b
"""


def daily_noun_share_rolling(tagged: DataFrame) -> DataFrame:
    """``day, n_tokens, n_noun, noun_share`` over the trailing seven calendar days."""
    rows = tagged.where(F.col("crawl_time").isNotNull() & F.col("pos").isNotNull())
    daily = rows.groupBy(utc_date(F.col("crawl_time")).alias("day")).agg(
        F.sum(F.size("pos")).alias("t"),
        F.sum(F.size(F.filter("pos", lambda e: e["tag"] == F.lit("NOUN")))).alias("nn"))
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01"))
    trailing = Window.orderBy(day_num).rangeBetween(-6, 0)
    n_tokens = F.sum("t").over(trailing).cast("long")
    n_noun = F.sum("nn").over(trailing).cast("long")
    return daily.select("day", n_tokens.alias("n_tokens"), n_noun.alias("n_noun"),
                        F.when(n_tokens > 0, n_noun / n_tokens).alias("noun_share"))


DAILY_NOUN_SHARE_ROLLING_SQL = """
WITH d AS (
  SELECT CAST(crawl_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(len(pos)) AS t,
         sum(len(list_filter(pos, lambda e: e.tag = 'NOUN'))) AS nn
  FROM tagged_articles WHERE crawl_time IS NOT NULL AND pos IS NOT NULL GROUP BY 1),
w AS (
  SELECT a.day, sum(b.t)::BIGINT AS n_tokens, sum(b.nn)::BIGINT AS n_noun
  FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day GROUP BY a.day)
SELECT day, n_tokens, n_noun, CASE WHEN n_tokens > 0 THEN n_noun / n_tokens END AS noun_share FROM w
"""


def pos_trigram_counts(tagged: DataFrame) -> DataFrame:
    """``t1, t2, t3, n, n_articles`` over consecutive tags of each ``pos`` array.

    The tag array is zipped with itself shifted by one and two, so each article
    costs one linear pass.
    """
    tags = tagged.where(F.size("pos") >= 3).select(
        "_id", F.transform("pos", lambda e: e["tag"]).alias("t"), (F.size("pos") - 2).alias("k"))
    grams = F.arrays_zip(F.slice("t", 1, F.col("k")).alias("t1"), F.slice("t", 2, F.col("k")).alias("t2"),
                         F.slice("t", 3, F.col("k")).alias("t3"))
    rows = (tags.select("_id", F.explode(grams).alias("g"))
            .where(F.col("g.t1").isNotNull() & F.col("g.t2").isNotNull() & F.col("g.t3").isNotNull()))
    per_article = rows.groupBy("g.t1", "g.t2", "g.t3", "_id").agg(F.count("*").alias("c"))
    return per_article.groupBy("t1", "t2", "t3").agg(
        F.sum("c").cast("long").alias("n"), F.count("*").alias("n_articles"))


POS_TRIGRAM_COUNTS_SQL = """
WITH p AS (SELECT _id, list_transform(pos, lambda e: e.tag) AS t FROM tagged_articles WHERE len(pos) >= 3),
g AS (SELECT _id, t[i] AS t1, t[i + 1] AS t2, t[i + 2] AS t3
      FROM p, range(1, len(t) - 1) r(i))
SELECT t1, t2, t3, count(*)::BIGINT AS n, count(DISTINCT _id)::BIGINT AS n_articles
FROM g WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL GROUP BY 1, 2, 3
"""


# -- lemma reports ---------------------------------------------------------

def _lemma_entries(tagged: DataFrame, *cols: str) -> DataFrame:
    return (tagged.where(F.col("lemma").isNotNull())
            .select(*cols, F.explode("lemma").alias("e"))
            .select(*cols, F.col("e.result").alias("lemma"))
            .where(F.col("lemma").isNotNull()))


def top_lemmas_per_site(tagged: DataFrame, news: DataFrame, k: int = 20) -> DataFrame:
    """``news_site, rank, lemma, n``: the ``k`` most frequent lemmas of each site."""
    rows = _with_site(tagged, news).where(F.col("news_site").isNotNull())
    counts = _lemma_entries(rows, "news_site").groupBy("news_site", "lemma").agg(
        F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("news_site").orderBy(F.desc("n"), F.asc("lemma")))
    return (counts.select("news_site", rank.cast("int").alias("rank"), "lemma", "n")
            .where(F.col("rank") <= k))


TOP_LEMMAS_PER_SITE_SQL = """
WITH e AS (
  SELECT n.news_site, unnest(t.lemma).result AS lemma
  FROM tagged_articles t JOIN news_articles n ON t._id = n._id."$oid"
  WHERE n.news_site IS NOT NULL AND t.lemma IS NOT NULL),
c AS (SELECT news_site, lemma, count(*)::BIGINT AS n FROM e WHERE lemma IS NOT NULL GROUP BY 1, 2),
r AS (SELECT news_site, CAST(row_number() OVER (PARTITION BY news_site ORDER BY n DESC, lemma COLLATE "C" ASC) AS INTEGER) AS rank, lemma, n FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def lemma_frequency_by_month(tagged: DataFrame) -> DataFrame:
    """``month, lemma, n, n_articles, share`` per crawl month."""
    rows = tagged.where(F.col("crawl_time").isNotNull())
    entries = _lemma_entries(rows.withColumn("month", month_of(F.col("crawl_time"))), "month", "_id")
    per_article = entries.groupBy("month", "lemma", "_id").agg(F.count("*").alias("c"))
    counts = per_article.groupBy("month", "lemma").agg(
        F.sum("c").cast("long").alias("n"), F.count("*").alias("n_articles"))
    total = F.sum("n").over(Window.partitionBy("month"))
    return counts.select("month", "lemma", "n", "n_articles", (F.col("n") / total).alias("share"))


LEMMA_FREQUENCY_BY_MONTH_SQL = """
WITH e AS (
  SELECT strftime(crawl_time AT TIME ZONE 'UTC', '%Y-%m') AS month, _id, unnest(lemma).result AS lemma
  FROM tagged_articles WHERE crawl_time IS NOT NULL AND lemma IS NOT NULL)
SELECT month, lemma, count(*)::BIGINT AS n, count(DISTINCT _id)::BIGINT AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM e WHERE lemma IS NOT NULL GROUP BY month, lemma
"""


def tfidf_keywords_per_article(tagged: DataFrame, k: int = 5) -> DataFrame:
    """``_id, rank, term, score``: the ``k`` best TF-IDF terms of each article."""
    docs = tagged.where(F.size("lemma") > 0).select(
        "_id", "lemma",
        F.size(F.filter("lemma", lambda e: e["result"].isNotNull())).alias("doc_len"))
    n_docs = docs.count()
    terms = materialize(docs.select("_id", "doc_len", F.explode("lemma").alias("e"))
                        .where(F.col("e.result").isNotNull())
                        .groupBy("_id", F.col("e.result").alias("term"))
                        .agg(F.count("*").alias("c"), F.first("doc_len").alias("doc_len")), "article-terms")
    # Both sides are stored, so that adaptive execution can split the join at a common lemma.
    df = materialize(terms.groupBy("term").agg(F.count("*").alias("df")), "term-articles")
    scored = terms.join(df, "term").select(
        "_id", "term",
        ((F.col("c") / F.col("doc_len")) * F.log(F.lit(float(n_docs)) / F.col("df"))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("_id").orderBy(F.desc("score"), F.asc("term")))
    return (scored.select("_id", rank.cast("int").alias("rank"), "term", "score")
            .where(F.col("rank") <= k))


TFIDF_KEYWORDS_PER_ARTICLE_SQL = """
WITH d AS (SELECT _id, lemma FROM tagged_articles WHERE len(lemma) > 0),
n AS (SELECT count(*) AS n FROM d),
e AS (SELECT _id, unnest(lemma).result AS term FROM d),
tl AS (SELECT _id, count(term) AS doc_len FROM e GROUP BY _id),
c AS (SELECT _id, term, count(*) AS c FROM e WHERE term IS NOT NULL GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM c GROUP BY term),
s AS (SELECT c._id, c.term, (c.c / tl.doc_len) * ln((SELECT n FROM n) / df.df) AS score
      FROM c JOIN tl USING (_id) JOIN df USING (term)),
r AS (SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY score DESC, term COLLATE "C") AS INTEGER) AS rank, term, score FROM s)
SELECT * FROM r WHERE rank <= 5
"""


def lemma_cooccurrence_pmi(tagged: DataFrame, min_docs: int = 5,
                           tags: tuple[str, ...] = ("NOUN", "PROPN")) -> DataFrame:
    """``lemma_a, lemma_b, co_docs, pmi`` for noun and name lemmas seen together in ``min_docs`` articles.

    A pair can reach ``min_docs`` only if both lemmas occur in that many
    articles, so lemmas below the threshold are removed before pairs are
    formed; pairs are then formed only among each article's frequent lemmas.
    """
    docs = tagged.where(F.col("pos").isNotNull() & F.col("lemma").isNotNull())
    n_docs = docs.count()
    zipped = F.arrays_zip(F.col("pos").alias("p"), F.col("lemma").alias("l"))
    terms = materialize(docs.select("_id", F.explode(zipped).alias("z"))
                        .where(F.col("z.p").isNotNull() & F.col("z.l").isNotNull()
                               & F.col("z.p.tag").isin(list(tags)) & F.col("z.l.result").isNotNull())
                        .select("_id", F.col("z.l.result").alias("term")).distinct(), "article-terms")
    # Both sides are stored, so that adaptive execution can split the join at a common lemma.
    df = materialize(terms.groupBy("term").agg(F.count("*").alias("df")).where(F.col("df") >= min_docs),
                     "term-articles")
    frequent = terms.join(df, "term")
    a = frequent.select("_id", F.col("term").alias("lemma_a"), F.col("df").alias("df_a"))
    b = frequent.select("_id", F.col("term").alias("lemma_b"), F.col("df").alias("df_b"))
    pairs = (a.join(b, "_id").where(F.col("lemma_a") < F.col("lemma_b"))
             .groupBy("lemma_a", "lemma_b")
             .agg(F.count("*").alias("co_docs"), F.first("df_a").alias("df_a"),
                  F.first("df_b").alias("df_b"))
             .where(F.col("co_docs") >= min_docs))
    pmi = F.log(F.col("co_docs") * F.lit(float(n_docs)) / (F.col("df_a") * F.col("df_b")))
    return pairs.select("lemma_a", "lemma_b", "co_docs", pmi.alias("pmi"))


LEMMA_COOCCURRENCE_PMI_SQL = """
WITH d AS (SELECT _id, pos, lemma FROM tagged_articles WHERE pos IS NOT NULL AND lemma IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
x AS (SELECT _id, pos[i].tag AS tag, lemma[i].result AS term
      FROM d, range(1, least(len(pos), len(lemma)) + 1) r(i)),
t AS (SELECT DISTINCT _id, term FROM x WHERE tag IN ('NOUN', 'PROPN') AND term IS NOT NULL),
df AS (SELECT term, count(*) AS df FROM t GROUP BY term),
p AS (SELECT a.term AS lemma_a, b.term AS lemma_b, count(*) AS co_docs
      FROM t a JOIN t b ON a._id = b._id AND a.term < b.term GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT lemma_a, lemma_b, co_docs::BIGINT AS co_docs,
       ln(co_docs * (SELECT n FROM n) / (da.df * db.df)) AS pmi
FROM p JOIN df da ON da.term = lemma_a JOIN df db ON db.term = lemma_b
"""


def keyword_in_context(tagged: DataFrame, lemma: str = "sein", width: int = 40) -> DataFrame:
    """``_id, position, word, left, right`` for every lemma entry equal to ``lemma``."""
    entries = (tagged.where(F.col("lemma").isNotNull())
               .select("_id", "text", F.posexplode("lemma").alias("position", "e"))
               .where(F.col("e.result") == F.lit(lemma)))
    b = F.col("e.beginToken")
    e = F.col("e.endToken")
    left_start = F.greatest(b - width, F.lit(0))
    return entries.select(
        "_id",
        F.col("position").cast("int").alias("position"),
        F.expr("substring(text, e.beginToken + 1, e.endToken - e.beginToken + 1)").alias("word"),
        F.substring(F.col("text"), left_start + 1, b - left_start).alias("left"),
        F.substring(F.col("text"), e + 2, F.lit(width)).alias("right"),
    )


KEYWORD_IN_CONTEXT_SQL = """
WITH e AS (SELECT _id, text, unnest(lemma) AS e, generate_subscripts(lemma, 1) - 1 AS position
           FROM tagged_articles WHERE lemma IS NOT NULL)
SELECT _id, position::INTEGER AS position,
  substring(text, e.beginToken + 1, e.endToken - e.beginToken + 1) AS word,
  substring(text, greatest(e.beginToken - 40, 0) + 1, e.beginToken - greatest(e.beginToken - 40, 0)) AS "left",
  substring(text, e.endToken + 2, 40) AS "right"
FROM e WHERE e.result = 'sein'
"""


def approx_top_lemmas(tagged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``lemma, approx_n`` for lemmas holding at least ``min_share`` of all entries.

    Counts are exact: a grouped count with map-side combine is cheaper at scale
    than a sketch and trivially inside any error bound.
    """
    counts = _lemma_entries(tagged).groupBy("lemma").agg(F.count("*").alias("approx_n"))
    total = counts.agg(F.sum("approx_n").alias("t")).collect()[0]["t"] or 0
    return counts.where(F.col("approx_n") >= F.lit(min_share * total))


# -- jobs over a table folder ----------------------------------------------

def corpus_tag_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_tag_distribution(read_table(spark, tables_dir, "tagged_articles"))


def tag_shares_by_site_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_shares_by_site_month(read_table(spark, tables_dir, "tagged_articles"),
                                    read_table(spark, tables_dir, "news_articles"))


def top_lemmas_per_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_lemmas_per_site(read_table(spark, tables_dir, "tagged_articles"),
                               read_table(spark, tables_dir, "news_articles"))


def lemma_frequency_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemma_frequency_by_month(read_table(spark, tables_dir, "tagged_articles"))


def daily_noun_share_rolling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_noun_share_rolling(read_table(spark, tables_dir, "tagged_articles"))


def tfidf_keywords_per_article_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf_keywords_per_article(read_table(spark, tables_dir, "tagged_articles"))


def lemma_cooccurrence_pmi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemma_cooccurrence_pmi(read_table(spark, tables_dir, "tagged_articles"))


def pos_trigram_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos_trigram_counts(read_table(spark, tables_dir, "tagged_articles"))


def keyword_in_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_in_context(read_table(spark, tables_dir, "tagged_articles"))


def site_tag_profile_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site_tag_profile_similarity(read_table(spark, tables_dir, "tagged_articles"),
                                       read_table(spark, tables_dir, "news_articles"))


def approx_top_lemmas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_lemmas(read_table(spark, tables_dir, "tagged_articles"))
