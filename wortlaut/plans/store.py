"""Jobs over the article store: preparation steps, data checks, duplicates and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import (
    compose_text as compose_columns,
    millis_string_to_timestamp,
    story_url,
    word_count,
)
from wortlaut.functions.unicode import is_nfc
from wortlaut.operators import prepare
from wortlaut.session import materialize
from wortlaut.sources.articles import read_store_articles
from wortlaut.tables import read_table


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def _oid() -> Column:
    return F.col("_id")["$oid"]


# -- preparation steps as reports ------------------------------------------

def decode_crawl_time(news: DataFrame) -> DataFrame:
    """``_id, crawl_time`` with the crawl time decoded to whole UTC seconds."""
    return news.select(_oid().alias("_id"),
                       millis_string_to_timestamp(prepare.crawl_millis(F.col("crawl_time"))).alias("crawl_time"))


def compose_article_text(news: DataFrame) -> DataFrame:
    """``_id, long_url, text`` with title, intro and body joined by the separator."""
    return (news.select(_oid().alias("_id"), "long_url", "title", "intro", "text")
            .transform(prepare.compose_text))


def prepare_articles(news: DataFrame) -> DataFrame:
    """``_id, crawl_time, long_url, text``: annotation input, articles with a null part removed."""
    return (news.select(_oid().alias("_id"), "crawl_time", "long_url", "title", "intro", "text")
            .transform(prepare.prepare_articles))


def drop_empty_text(news: DataFrame) -> DataFrame:
    """``_id, text`` of articles whose body is neither null nor empty."""
    return news.select(_oid().alias("_id"), "text").transform(prepare.drop_empty_text)


def replace_text_patterns(news: DataFrame) -> DataFrame:
    """``_id, text`` with white space flattened and the part separator removed."""
    return (news.select(_oid().alias("_id"), "text")
            .transform(lambda df: prepare.replace_patterns(df, prepare.WHITESPACE_CLEANUP)))


def prepared_with_site(news: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Prepared articles keeping ``news_site`` (and ``extra`` columns) for per-site reports."""
    return (news.select(_oid().alias("_id"), "crawl_time", "long_url", "news_site", *extra,
                        "title", "intro", "text")
            .transform(prepare.prepare_articles))


# -- checks ----------------------------------------------------------------

def validate_store_articles(news: DataFrame) -> DataFrame:
    """``_id, issue`` for articles the annotation jobs would drop or mis-date."""
    millis = prepare.crawl_millis(F.col("crawl_time"))
    parts = [F.col("title"), F.col("intro"), F.col("text")]
    not_nfc = F.lit(False)
    for part in parts:
        not_nfc = not_nfc | F.coalesce(~is_nfc(part), F.lit(False))
    issues = F.array(
        F.when(parts[0].isNull() | parts[1].isNull() | parts[2].isNull(), F.lit("null_part")),
        F.when(parts[2] == F.lit(""), F.lit("empty_body")),
        F.when(millis.isNull() | ~millis.rlike("^[0-9]+\\z"), F.lit("bad_crawl_time")),
        F.when(not_nfc, F.lit("not_nfc")),
    )
    return (news.select(_oid().alias("_id"), F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))


def unicode_normalization_audit(news: DataFrame, treebank: DataFrame, gold: DataFrame) -> DataFrame:
    """``table_name, column_name, n_values, n_not_nfc, n_nbsp`` per audited text column."""
    def audit(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns
        ])).alias("x"))
        return stacked.groupBy(F.col("x.column_name").alias("column_name")).agg(
            F.count("x.v").alias("n_values"),
            F.sum((~is_nfc(F.col("x.v"))).cast("long")).alias("n_not_nfc"),
            F.sum(F.col("x.v").contains(" ").cast("long")).alias("n_nbsp"),
        ).select(F.lit(table).alias("table_name"), "column_name", "n_values",
                 F.coalesce(F.col("n_not_nfc"), F.lit(0)).cast("long").alias("n_not_nfc"),
                 F.coalesce(F.col("n_nbsp"), F.lit(0)).cast("long").alias("n_nbsp"))

    return (audit(news, "news_articles", ["title", "intro", "text"])
            .unionByName(audit(treebank, "treebank_tokens", ["form", "lemma"]))
            .unionByName(audit(gold, "gold_articles", ["text"])))


def article_length_stats_by_site(news: DataFrame) -> DataFrame:
    """Per site: documents, prepared documents, length statistics and word count."""
    composed = compose_columns(F.col("title"), F.col("intro"), F.col("text"))
    rows = news.select("news_site", composed.alias("composed"))
    n = F.length("composed")
    return rows.groupBy("news_site").agg(
        F.count("*").alias("n_rows"),
        F.count("composed").alias("n_prepared"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).alias("mean_chars"),
        F.sum(word_count(F.col("composed"))).cast("long").alias("n_words"),
    )


ARTICLE_LENGTH_STATS_BY_SITE_SQL = """
WITH c AS (SELECT news_site, title || ' $§$ ' || intro || ' $§$ ' || text AS composed FROM news_articles)
SELECT news_site, count(*)::BIGINT AS n_rows, count(composed)::BIGINT AS n_prepared,
       min(length(composed))::INTEGER AS min_chars, max(length(composed))::INTEGER AS max_chars,
       avg(length(composed)) AS mean_chars,
       sum(len(regexp_extract_all(composed, '[^ \\t\\n\\r\\f\\v\\xa0]+')))::BIGINT AS n_words
FROM c GROUP BY news_site
"""


def approx_body_length_quantiles(news: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``news_site, n, p50, p90, p99`` of body lengths, rank error at most n / ``accuracy``."""
    rows = news.where(F.col("text").isNotNull() & F.col("news_site").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("news_site").agg(F.count("*").alias("n"), q.alias("q")).select(
        "news_site", "n", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def dedupe_recrawled_articles(news: DataFrame) -> DataFrame:
    """One row per story URL (query string cut): the latest crawl and the version count."""
    rows = news.where(F.col("long_url").isNotNull()).select(
        story_url(F.col("long_url")).alias("story_url"),
        _oid().alias("_id"),
        millis_string_to_timestamp(prepare.crawl_millis(F.col("crawl_time"))).alias("crawl_time"),
        "title", "intro", "text")
    order = F.struct(F.col("crawl_time").isNotNull(), F.col("crawl_time"), F.col("_id"))
    best = F.max_by(F.struct("_id", "crawl_time", "title", "intro", "text"), order)
    return rows.groupBy("story_url").agg(best.alias("b"), F.count("*").alias("n_versions")).select(
        "story_url", "b._id", "b.crawl_time", "b.title", "b.intro", "b.text", "n_versions")


def exact_duplicate_texts(news: DataFrame) -> DataFrame:
    """``_id, group_id, group_size`` for articles whose composed text is shared.

    Texts are grouped by two independent hashes plus their length; the group
    table has one row per shared text and is joined back to its members.  It is
    written first, so that adaptive execution can split the copies of a common text.
    """
    prepared = prepare_articles(news).select(
        "_id", F.xxhash64("text").alias("h1"), F.hash("text").alias("h2"), F.length("text").alias("len"))
    groups = (prepared.groupBy("h1", "h2", "len")
              .agg(F.min("_id").alias("group_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") > 1))
    return (prepared.join(materialize(groups, "shared-texts"), ["h1", "h2", "len"])
            .select("_id", "group_id", "group_size"))


EXACT_DUPLICATE_TEXTS_SQL = """
WITH p AS (SELECT _id."$oid" AS _id, title || ' $§$ ' || intro || ' $§$ ' || text AS t FROM news_articles),
g AS (SELECT t, min(_id COLLATE "C") AS group_id, count(*) AS group_size FROM p WHERE t IS NOT NULL
      GROUP BY t HAVING count(*) > 1)
SELECT p._id, g.group_id, g.group_size::BIGINT AS group_size FROM p JOIN g USING (t)
"""


def word_shingles(texts: DataFrame, id_col: str, size: int = 5) -> DataFrame:
    """``id_col, shingles``: distinct runs of ``size`` consecutive words (white space incl. U+00A0)."""
    words = F.filter(F.split(F.col("text"), "[ \\t\\n\\r\\f\\x{000B}\\x{00A0}]+"), lambda w: w != "")
    with_words = texts.select(id_col, words.alias("w")).where(F.size("w") >= size)
    shingles = F.transform(F.sequence(F.lit(0), F.size("w") - size),
                           lambda i: F.array_join(F.slice("w", i + 1, size), " "))
    return with_words.select(id_col, F.array_distinct(shingles).alias("shingles"))


def _seeded_hash(seed: int):
    return lambda x: F.xxhash64(x, F.lit(seed))


def near_duplicate_articles(news: DataFrame, threshold: float = 0.8, bands: int = 10,
                            rows_per_band: int = 2) -> DataFrame:
    """``id_a, id_b, jaccard`` for bodies whose 5-word shingle sets overlap at least ``threshold``.

    Candidates come from MinHash banding: ``bands * rows_per_band`` min-hashes
    per body, grouped into bands; bodies sharing any band hash are candidates.
    A pair at jaccard 0.8 is missed with probability (1 - 0.8 ** 2) ** 10, about
    4e-5.  Every candidate is scored exactly on its shingle sets, so no pair
    below the threshold is returned.

    Each distinct body is compared once; only the resulting pairs of bodies are
    expanded to the articles that share them.
    """
    articles = news.where(F.col("text").isNotNull()).select(
        _oid().alias("_id"), F.sha2("text", 256).alias("body"), "text")
    shingled = materialize(word_shingles(articles.groupBy("body").agg(F.first("text").alias("text")), "body"),
                           "body-shingles")
    hashed = shingled.select("body", F.transform("shingles", lambda s: F.xxhash64(s)).alias("h"))
    minima = [F.array_min(F.transform("h", _seeded_hash(i))) for i in range(bands * rows_per_band)]
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*minima[b * rows_per_band:(b + 1) * rows_per_band]).alias("key"))
        for b in range(bands)])
    banded = hashed.select("body", F.explode(band_keys).alias("k")).select(
        "body", F.col("k.band").alias("band"), F.col("k.key").alias("key"))
    a = banded.select(F.col("body").alias("body_a"), "band", "key")
    b = banded.select(F.col("body").alias("body_b"), "band", "key")
    candidates = (a.join(b, ["band", "key"]).where(F.col("body_a") < F.col("body_b"))
                  .select("body_a", "body_b").distinct())
    sa = shingled.select(F.col("body").alias("body_a"), F.col("shingles").alias("sa"))
    sb = shingled.select(F.col("body").alias("body_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "body_a").join(sb, "body_b").select(
        "body_a", "body_b",
        (F.size(F.array_intersect("sa", "sb"))
         / F.size(F.array_union("sa", "sb"))).alias("jaccard")).where(F.col("jaccard") >= threshold)
    same_body = shingled.select(F.col("body").alias("body_a"), F.col("body").alias("body_b"),
                                F.lit(1.0).alias("jaccard"))
    ids = articles.select("_id", "body").distinct()
    met = (scored.union(same_body)
           .join(ids.select(F.col("_id").alias("one"), F.col("body").alias("body_a")), "body_a")
           .join(ids.select(F.col("_id").alias("other"), F.col("body").alias("body_b")), "body_b")
           .where((F.col("body_a") != F.col("body_b")) | (F.col("one") < F.col("other")))
           .where(F.col("one") != F.col("other")))
    return met.select(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b"), "jaccard")


def stratified_annotation_sample(news: DataFrame, gold: DataFrame, per_site: int = 5,
                                 seed: int | None = None) -> DataFrame:
    """Up to ``per_site`` random not-yet-annotated articles per site, uniformly chosen."""
    candidates = (prepared_with_site(news).where(F.col("news_site").isNotNull())
                  .join(gold.select("_id").distinct(), "_id", "left_anti"))
    ranked = candidates.withColumn(
        "r", F.row_number().over(Window.partitionBy("news_site").orderBy(F.rand(seed))))
    return ranked.where(F.col("r") <= per_site).select("news_site", "_id", "text", "long_url")


# -- jobs over a table folder ----------------------------------------------

def decode_crawl_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_crawl_time(_store(spark, tables_dir))


def compose_article_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compose_article_text(_store(spark, tables_dir))


def prepare_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_articles(_store(spark, tables_dir))


def drop_empty_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_empty_text(_store(spark, tables_dir))


def replace_text_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_text_patterns(_store(spark, tables_dir))


def load_store_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store_articles(spark, f"{tables_dir.rstrip('/')}/news_articles.parquet")


def limit_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store_articles(spark, f"{tables_dir.rstrip('/')}/news_articles.parquet", limit=20)


def validate_store_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_store_articles(_store(spark, tables_dir))


def unicode_normalization_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unicode_normalization_audit(_store(spark, tables_dir),
                                       read_table(spark, tables_dir, "treebank_tokens"),
                                       read_table(spark, tables_dir, "gold_articles"))


def article_length_stats_by_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_length_stats_by_site(_store(spark, tables_dir))


def approx_body_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_body_length_quantiles(_store(spark, tables_dir))


def dedupe_recrawled_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_recrawled_articles(_store(spark, tables_dir))


def exact_duplicate_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_texts(_store(spark, tables_dir))


def near_duplicate_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_articles(_store(spark, tables_dir))


def stratified_annotation_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_annotation_sample(_store(spark, tables_dir),
                                        read_table(spark, tables_dir, "gold_articles"))


DECODE_CRAWL_TIME_SQL = """
SELECT _id."$oid" AS _id,
  to_timestamp(trunc(TRY_CAST(crawl_time."$date"."$numberLong" AS DECIMAL(38, 6)) / 1000)::BIGINT) AS crawl_time
FROM news_articles
"""

COMPOSE_ARTICLE_TEXT_SQL = """
SELECT _id."$oid" AS _id, long_url, title || ' $§$ ' || intro || ' $§$ ' || text AS text FROM news_articles
"""

PREPARE_ARTICLES_SQL = """
SELECT * FROM (SELECT _id."$oid" AS _id, crawl_time, long_url,
  title || ' $§$ ' || intro || ' $§$ ' || text AS text FROM news_articles) WHERE text <> ''
"""

DROP_EMPTY_TEXT_SQL = """
SELECT _id."$oid" AS _id, text FROM news_articles WHERE text <> ''
"""

REPLACE_TEXT_PATTERNS_SQL = """
SELECT _id."$oid" AS _id,
  replace(regexp_replace(replace(text, chr(160), ' '), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), '$§$', '') AS text
FROM news_articles
"""

LOAD_STORE_ARTICLES_SQL = """
SELECT _id, crawl_time, long_url, title, intro, text FROM news_articles
"""

DEDUPE_RECRAWLED_ARTICLES_SQL = """
WITH r AS (
  SELECT split_part(long_url, '?', 1) AS story_url, _id."$oid" AS _id,
    to_timestamp(trunc(TRY_CAST(crawl_time."$date"."$numberLong" AS DECIMAL(38, 6)) / 1000)::BIGINT) AS crawl_time,
    title, intro, text
  FROM news_articles WHERE long_url IS NOT NULL),
k AS (SELECT *, count(*) OVER (PARTITION BY story_url) AS n_versions,
        row_number() OVER (PARTITION BY story_url ORDER BY crawl_time DESC NULLS LAST, _id COLLATE "C" DESC) AS rn FROM r)
SELECT story_url, _id, crawl_time, title, intro, text, n_versions::BIGINT AS n_versions FROM k WHERE rn = 1
"""

VALIDATE_STORE_ARTICLES_SQL = """
WITH a AS (SELECT _id."$oid" AS _id, title, intro, text, crawl_time."$date"."$numberLong" AS ms FROM news_articles)
SELECT _id, 'null_part' AS issue FROM a WHERE title IS NULL OR intro IS NULL OR text IS NULL
UNION ALL SELECT _id, 'empty_body' FROM a WHERE text = ''
UNION ALL SELECT _id, 'bad_crawl_time' FROM a WHERE ms IS NULL OR NOT regexp_full_match(ms, '[0-9]+')
UNION ALL SELECT _id, 'not_nfc' FROM a
  WHERE coalesce(title <> nfc_normalize(title), false) OR coalesce(intro <> nfc_normalize(intro), false)
     OR coalesce(text <> nfc_normalize(text), false)
"""

UNICODE_NORMALIZATION_AUDIT_SQL = """
WITH v AS (
  SELECT 'news_articles' AS table_name, 'title' AS column_name, title AS v FROM news_articles
  UNION ALL SELECT 'news_articles', 'intro', intro FROM news_articles
  UNION ALL SELECT 'news_articles', 'text', text FROM news_articles
  UNION ALL SELECT 'treebank_tokens', 'form', form FROM treebank_tokens
  UNION ALL SELECT 'treebank_tokens', 'lemma', lemma FROM treebank_tokens
  UNION ALL SELECT 'gold_articles', 'text', text FROM gold_articles)
SELECT table_name, column_name, count(v)::BIGINT AS n_values,
  count(CASE WHEN v <> nfc_normalize(v) THEN 1 END)::BIGINT AS n_not_nfc,
  count(CASE WHEN contains(v, chr(160)) THEN 1 END)::BIGINT AS n_nbsp
FROM v WHERE v IS NOT NULL GROUP BY 1, 2
"""
