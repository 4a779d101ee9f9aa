"""Abbreviations learned from the corpus: words that hardly ever occur without a full stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wortlaut.functions.text import SPLIT_WHITESPACE
from wortlaut.plans.store import prepare_articles
from wortlaut.session import materialize
from wortlaut.tables import read_table

MIN_SCORE = 0.3
_AROUND = "„“”\"»«()!?,;:"


def word_stops(texts: DataFrame) -> DataFrame:
    """``word, with_stop, without_stop``: how often each lower-case word ends in a full stop or not."""
    pieces = texts.select(F.explode(F.split("text", SPLIT_WHITESPACE)).alias("piece")).select(
        F.trim("piece", F.lit(_AROUND)).alias("piece")).where(F.col("piece").rlike("\\p{L}"))
    word = F.rtrim(F.col("piece"), F.lit("."))
    return (pieces.groupBy(F.lower(word).alias("word"))
            .agg(F.count_if(F.col("piece").endswith(".")).alias("with_stop"),
                 F.count_if(~F.col("piece").endswith(".")).alias("without_stop")))


def learn_abbreviations(texts: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``abbreviation, with_stop, without_stop, score`` for words with at least ``min_score``.

    The score compares two explanations of a word's full stops by their log-likelihood: that it
    nearly always has one, or that it has them as often as any word.  Short words and those with
    stops inside gain; each occurrence without a stop counts heavily against longer ones.
    """
    counts = materialize(word_stops(texts), "word-stops")
    a, b = F.col("with_stop"), F.col("without_stop")
    total = counts.agg((F.sum(a) / F.sum(a + b)).alias("p")).first()
    p = F.lit(total["p"] or 0.0)

    def part(count: Column, expected: float, share: Column) -> Column:
        return F.when(count == 0, F.lit(0.0)).otherwise(count * F.log(F.lit(expected) / share))

    stops = F.length("word") - F.length(F.replace("word", F.lit("."), F.lit("")))
    letters = F.length("word") - stops
    score = 2 * (part(a, 0.99, p) + part(b, 0.01, 1 - p)) * F.exp(-letters) * (stops + 1) / F.pow(letters, b)
    return (counts.select(F.col("word").alias("abbreviation"), "with_stop", "without_stop", score.alias("score"))
            .where(F.col("score") >= min_score))


def learn_abbreviations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from all stored articles and store the list, whose words the sentence splitter takes."""
    return materialize(learn_abbreviations(prepare_articles(read_table(spark, tables_dir, "news_articles"))), "abbreviations")


LEARN_ABBREVIATIONS_SQL = """
WITH t AS (SELECT title || ' $§$ ' || intro || ' $§$ ' || text AS t FROM news_articles),
w AS (SELECT trim(unnest(regexp_split_to_array(t, '[ \\t\\n\\r\\f\\v\\x{A0}]')), '„“”"»«()!?,;:') AS w FROM t WHERE t IS NOT NULL),
c AS (SELECT lower(rtrim(w, '.')) AS abbreviation, count_if(ends_with(w, '.'))::BIGINT AS with_stop,
        count_if(NOT ends_with(w, '.'))::BIGINT AS without_stop FROM w WHERE regexp_matches(w, '\\pL') GROUP BY 1),
p AS (SELECT sum(with_stop) / sum(with_stop + without_stop) AS p FROM c),
l AS (SELECT c.*, p, length(replace(abbreviation, '.', '')) AS n, length(abbreviation) - length(replace(abbreviation, '.', '')) AS d
      FROM c, p),
s AS (SELECT abbreviation, with_stop, without_stop,
        2 * (CASE WHEN with_stop = 0 THEN 0 ELSE with_stop * ln(0.99 / p) END
             + CASE WHEN without_stop = 0 THEN 0 ELSE without_stop * ln(0.01 / (1 - p)) END)
          * exp(-n) * (d + 1) / pow(n::DOUBLE, without_stop) AS score FROM l)
SELECT * FROM s WHERE score >= 0.3
"""
