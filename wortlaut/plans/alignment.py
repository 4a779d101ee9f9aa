"""Where produced tokens and hand-annotated words of an article part ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wortlaut.functions.text import cut, fixed_width, normalize_pattern
from wortlaut.plans.corpus import normalize_tokens
from wortlaut.plans.store import prepare_articles
from wortlaut.tables import read_table


def annotation_layer_alignment(prepared: DataFrame, gold: DataFrame) -> DataFrame:
    """Per gold row with tags and a stored article, the first position that disagrees.

    A token agrees with the gold word that cleans to the same characters.  An early first
    disagreement means that low scores come from tokenization, not from the tagger.  The last
    five columns are null if all positions agree.  Only articles with gold rows are tokenized.
    """
    gold = gold.where("pos is not null")
    articles = prepared.select("_id", "text").join(gold.select("_id").distinct(), "_id", "left_semi")
    tokens = normalize_tokens(articles).groupBy("_id").agg(F.sort_array(F.collect_list(
        F.struct("token_idx", "begin", "normalized"))).alias("tokens"))
    none = F.array().cast("array<struct<token_idx:int,begin:int,normalized:string>>")
    per_article = articles.select("_id").join(tokens, "_id", "left").select("_id", F.coalesce("tokens", none).alias("tokens"))

    # the text is converted once, as the element of an array, and not for every word
    words = F.transform(F.array(fixed_width(F.col("text"))), lambda wide: F.transform(
        "pos", lambda e: F.struct(cut(wide, e["begin"], e["end"]).alias("word"), e["begin"].alias("begin"))))[0]
    pairs = gold.select("_id", words.alias("words")).join(per_article, "_id").select(
        "_id", "words", "tokens", F.arrays_zip(F.col("tokens").alias("t"), F.col("words").alias("w")).alias("both"))
    agrees = F.transform("both", lambda x: F.coalesce(
        x["t"]["normalized"] == F.regexp_replace(x["w"]["word"], normalize_pattern(), ""), F.lit(False)))
    first = pairs.withColumn("position", F.nullif(F.array_position(agrees, False), F.lit(0)).cast("int") - 1)
    token, word = F.get("tokens", F.col("position")), F.get("words", F.col("position"))
    return first.select(
        "_id", F.size("tokens").alias("n_tokens"), F.size("words").alias("n_words"), "position",
        token["normalized"].alias("token"), token["begin"].alias("token_begin"),
        word["word"].alias("word"), word["begin"].alias("word_begin"))


def annotation_layer_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotation_layer_alignment(prepare_articles(read_table(spark, tables_dir, "news_articles")),
                                      read_table(spark, tables_dir, "gold_articles"))
