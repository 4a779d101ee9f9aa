"""Keyword search over the lemmas of all articles, answered from a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.operators.lemmas import build_lemma_dictionary
from wortlaut.operators.terms import lemma_counts
from wortlaut.plans.store import prepare_articles
from wortlaut.session import materialize, scratch_path
from wortlaut.tables import read_table

BEST = 10


def build_index(prepared: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Replace the index at ``path``.

    ``articles`` has ``_id`` and ``length``, the number of its tokens; ``entries`` has ``lemma, _id,
    n`` and how many ``articles`` hold the lemma, sorted so that a search reads few row groups.
    """
    counts = materialize(lemma_counts(prepared, dictionary), "lemma-counts")
    lengths = counts.groupBy("_id").agg(F.sum("n").alias("length"))
    (prepared.select("_id").join(lengths, "_id", "left").select("_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"))
     .write.mode("overwrite").parquet(f"{path}/articles"))
    # Both sides are stored, so that adaptive execution can split the join at a common lemma.
    holding = materialize(counts.groupBy("lemma").agg(F.count("*").alias("articles")), "lemma-articles")
    (counts.join(holding, "lemma").repartitionByRange("lemma", "_id").sortWithinPartitions("lemma", "_id")
     .write.mode("overwrite").parquet(f"{path}/entries"))


def search(spark: SparkSession, path: str, keywords: DataFrame, dictionary: DataFrame, k: int = BEST) -> DataFrame:
    """``keyword, rank, _id, score``: the ``k`` best articles for each distinct ``keyword``.

    Keywords are lemmatized like article texts, so any inflected form finds them.  Rare lemmas
    and short articles score higher (BM25); equal scores go to the smaller id.
    """
    articles = spark.read.parquet(f"{path}/articles")
    total, mean = articles.agg(F.count("*"), F.avg("length")).first()
    asked = keywords.where("keyword is not null").select(F.col("keyword").alias("_id"), F.col("keyword").alias("text")).distinct()
    terms = materialize(lemma_counts(asked, dictionary).select(F.col("_id").alias("keyword"), "lemma"), "search-terms")
    wanted = spark.read.parquet(f"{path}/entries").join(terms.select("lemma").distinct(), "lemma", "left_semi").join(articles, "_id")
    n, holding = F.col("n"), F.col("articles")
    rarity = F.log(1 + (F.lit(total) - holding + 0.5) / (holding + 0.5))
    scored = wanted.select("lemma", "_id", (rarity * 2.2 * n / (n + 0.3 + 0.9 * F.col("length") / F.lit(mean))).alias("part"))
    scores = terms.join(scored, "lemma").groupBy("keyword", "_id").agg(F.round(F.sum("part"), 9).alias("score"))
    order = Window.partitionBy("keyword").orderBy(F.desc("score"), "_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("keyword", "rank", "_id", "score")


def build_search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all articles and look up every keyword that editors gave to one."""
    news = read_table(spark, tables_dir, "news_articles")
    dictionary = materialize(build_lemma_dictionary(read_table(spark, tables_dir, "treebank_tokens")), "lemma-dictionary")
    path = scratch_path(spark, "search-index")
    build_index(prepare_articles(news), dictionary, path)
    given = news.select(F.col("_id")["$oid"].alias("_id"), F.explode("keywords").alias("keyword")).where("keyword is not null").distinct()
    found = search(spark, path, given.select("keyword"), dictionary)
    return found.join(given.withColumn("has_keyword", F.lit(True)), ["keyword", "_id"], "left").select(
        "keyword", "rank", "_id", "score", F.coalesce("has_keyword", F.lit(False)).alias("has_keyword"))
