"""Lemma dictionary built from a labelled treebank, and dictionary lookup.

The dictionary is a table, not a driver-side map: it is built with two
aggregations (map-side combined, so a form as common as the article still
pre-aggregates before the shuffle) and joined to tokens.  The join broadcasts
the dictionary only when its row count is known to be under a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortlaut.operators.joins import join_small

# Rows of a treebank that describe one word, not a contracted range.
def treebank_word_rows(treebank: DataFrame) -> DataFrame:
    """Word rows of a CoNLL-U table, repeated (sent_id, token_id) rows once."""
    return (treebank.where(~F.col("token_id").contains("-"))
            .dropDuplicates(["sent_id", "token_id"]))


def build_lemma_dictionary(treebank: DataFrame) -> DataFrame:
    """Each exact form's most frequent lemma; ties go to the smallest lemma.

    Output: ``form, lemma, support, total`` where ``support`` counts the rows
    with the chosen lemma and ``total`` all annotated rows of the form.
    """
    pairs = (treebank_word_rows(treebank)
             .where(F.col("lemma") != "_")
             .groupBy("form", "lemma").count())
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("lemma").alias("lemma")))
    return (pairs.groupBy("form")
            .agg(best.alias("best"), F.sum("count").alias("total"))
            .select("form", F.col("best.lemma").alias("lemma"),
                    (-F.col("best.neg")).alias("support"), "total"))


def lemma_conflicts(treebank: DataFrame) -> DataFrame:
    """Forms with two or more distinct lemmas and the lemma the dictionary picks."""
    pairs = (treebank_word_rows(treebank)
             .where(F.col("lemma") != "_")
             .groupBy("form", "lemma").count())
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("lemma").alias("lemma")))
    return (pairs.groupBy("form")
            .agg(F.count("*").alias("n_lemmas"),
                 F.sort_array(F.collect_list("lemma")).alias("lemmas"),
                 best.alias("best"), F.sum("count").alias("total"))
            .where(F.col("n_lemmas") >= 2)
            .select("form", "n_lemmas", "lemmas",
                    F.col("best.lemma").alias("chosen"),
                    ((-F.col("best.neg")) / F.col("total")).alias("chosen_share")))


def lemmatize(tokens: DataFrame, dictionary: DataFrame, dictionary_rows: int | None = None,
              form_col: str = "normalized") -> DataFrame:
    """Add ``lemma``: the dictionary lemma of the exact form, else the form itself."""
    lookup = dictionary.select(F.col("form").alias("__form"), F.col("lemma").alias("__lemma"))
    joined = join_small(tokens, lookup, F.col(form_col) == F.col("__form"), "left",
                        small_rows=dictionary_rows)
    return (joined.withColumn("lemma", F.coalesce(F.col("__lemma"), F.col(form_col)))
            .drop("__form", "__lemma"))
