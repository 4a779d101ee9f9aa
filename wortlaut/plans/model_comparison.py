"""Release check: does a newly trained model annotate better than the stored annotations?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wortlaut import jobs
from wortlaut.operators.edit_alignment import add_edit_scores, labelled_words
from wortlaut.pipeline import AnnotationModel
from wortlaut.tables import read_table


def _words(annotated: DataFrame, name: str) -> DataFrame:
    return annotated.select("_id", labelled_words("text", "pos", "begin", "end", "tag").alias(f"{name}_pos"),
                            labelled_words("text", "lemma", "beginToken", "endToken", "result").alias(f"{name}_lemma"))


def compare_models_on_gold(stored: DataFrame, prepared: DataFrame, gold: DataFrame, model: AnnotationModel) -> DataFrame:
    """Edits and accuracies of stored and new annotations for each gold row that has both.

    Words are aligned with the fewest edits, so an extra token costs one edit and shifts nothing.
    Only the articles to be scored are annotated.
    """
    ids = gold.select("_id").distinct().join(stored.select("_id"), "_id", "left_semi")
    annotated = jobs.annotate_for_saving(model, prepared.join(ids, "_id", "left_semi"))
    rows = _words(gold, "gold").join(_words(stored, "stored"), "_id").join(_words(annotated, "new"), "_id")
    scored = add_edit_scores(rows, {f"{side}_{layer}": (f"{side}_{layer}", f"gold_{layer}")
                                    for side in ("stored", "new") for layer in ("pos", "lemma")})
    return scored.selectExpr("_id", *[f"{side}_{source} AS {side}_{name}" for side in ("stored", "new") for source, name in (
        ("pos_edits", "edits"), ("pos_accuracy", "accuracy_pos"), ("lemma_accuracy", "accuracy_lemma"))])


def compare_models_on_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    articles = jobs.store_to_flat(read_table(spark, tables_dir, "news_articles"))
    model = jobs.fit_model(articles, read_table(spark, tables_dir, "treebank_tokens"))
    return compare_models_on_gold(read_table(spark, tables_dir, "tagged_articles"), jobs.prepare.prepare_articles(articles),
                                  read_table(spark, tables_dir, "gold_articles"), model)
