"""Multi-word names and technical terms, found by their tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import cut, fixed_width
from wortlaut.tables import read_table

NOUN_TAGS = ("NOUN", "PROPN")


def multiword_terms(tagged: DataFrame) -> DataFrame:
    """``term, n, n_articles``: runs of adjectives and then nouns or names, as lemmas.

    Only white space may stand between two words of a term.  Words of other tags are left out
    before the entries of an article are put in order; a gap in their numbers ends a run.
    """
    pos, i = F.col("pos"), F.col("i")
    entries = (tagged.where("text is not null and pos is not null and lemma is not null")
               .select("_id", "pos", "lemma", fixed_width(F.col("text")).alias("wide"))
               .select("*", F.posexplode("pos").alias("i", "e"))
               .select("_id", "i", F.col("e.tag").alias("tag"), F.get("lemma", i)["result"].alias("lemma"),
                       F.col("e.begin").alias("begin"), F.col("e.end").alias("end"),
                       cut(F.col("wide"), F.get(pos, i - 1)["end"] + 1, F.col("e.begin") - 1).alias("gap"))
               .where(F.col("tag").isin("ADJ", *NOUN_TAGS) & F.col("lemma").isNotNull()
                      & F.col("begin").isNotNull() & F.col("end").isNotNull())
               .select("_id", "i", "lemma", F.col("tag").isin(*NOUN_TAGS).alias("noun"),
                       F.coalesce(F.col("gap").rlike("^[\\s\\x{0085}\\p{Z}]+\\z"), F.lit(False)).alias("touches")))
    order = Window.partitionBy("_id").orderBy("i")
    goes_on = (F.col("touches") & (F.lag("i").over(order) == i - 1)
               & (F.col("noun") | ~F.lag("noun").over(order)))
    runs = (entries.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("starts").over(order))
            .groupBy("_id", "run").agg(F.sort_array(F.collect_list(F.struct("i", "lemma"))).alias("words"),
                                       F.max("noun").alias("has_noun"))
            .where(F.col("has_noun") & (F.size("words") > 1)))
    terms = runs.select("_id", F.array_join(F.col("words.lemma"), " ").alias("term"))
    return (terms.groupBy("term", "_id").agg(F.count("*").alias("n"))
            .groupBy("term").agg(F.sum("n").alias("n"), F.count("*").alias("n_articles")))


def multiword_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiword_terms(read_table(spark, tables_dir, "tagged_articles"))


MULTIWORD_TERMS_SQL = """
WITH a AS (SELECT _id, text, pos, lemma, unnest(range(1, len(pos) + 1)) AS i
           FROM tagged_articles WHERE text IS NOT NULL AND pos IS NOT NULL AND lemma IS NOT NULL),
e AS (SELECT _id, i, lemma[i].result AS lemma, pos[i]."begin" AS b,
        CASE WHEN pos[i]."begin" IS NULL OR pos[i]."end" IS NULL OR lemma[i].result IS NULL THEN 'x'
             WHEN pos[i].tag = 'ADJ' THEN 'a' WHEN pos[i].tag IN ('NOUN', 'PROPN') THEN 'n' ELSE 'x' END AS kind,
        CASE WHEN i > 1 THEN regexp_full_match(text[pos[i - 1]."end" + 2:pos[i]."begin"], '[\\s\\x{A0}]+') END AS touches
      FROM a),
s AS (SELECT *, lag(kind) OVER (PARTITION BY _id ORDER BY i) AS before FROM e),
r AS (SELECT *, sum(CASE WHEN touches AND before || kind IN ('aa', 'an', 'nn') THEN 0 ELSE 1 END)
        OVER (PARTITION BY _id ORDER BY i) AS run FROM s),
t AS (SELECT _id, run, string_agg(lemma, ' ' ORDER BY i) AS term FROM r WHERE kind <> 'x'
      GROUP BY _id, run HAVING count(*) > 1 AND bool_or(kind = 'n'))
SELECT term, count(*)::BIGINT AS n, count(DISTINCT _id)::BIGINT AS n_articles FROM t GROUP BY term
"""
