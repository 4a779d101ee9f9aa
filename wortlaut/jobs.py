"""End-to-end jobs: annotate, fit, evaluate and export.

File job       crawler JSON lines -> prepare -> annotate -> slim + tag shares -> JSON lines
Store job      article collection -> prepare -> annotate -> slim + tag shares -> collection (upsert by id)
Fit job        articles + treebank -> six-stage model saved over a path
Evaluation     file articles -> saved model -> slim -> accuracy and recall against gold

Each job is one lazy plan ending in one write; the only Python in the plans is
the tagger's training pass.  Functions named ``*_job`` take a Spark session and
a folder of Parquet tables and return a DataFrame for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.operators import evaluate as ev
from wortlaut.operators import output, prepare
from wortlaut.pipeline import AnnotationModel, AnnotationPipeline
from wortlaut.schemas import SAVED_ARTICLE, SAVED_ARTICLE_WITH_SHARES
from wortlaut.session import materialize, scratch_path
from wortlaut.sources import sinks
from wortlaut.sources.articles import read_articles_json, read_gold_json, read_store_articles
from wortlaut.sources.conllu import read_conllu, write_conllu
from wortlaut.tables import read_table

SAVE_LAYERS = ("pos", "lemma")


# -- building blocks -------------------------------------------------------

def store_to_flat(articles: DataFrame) -> DataFrame:
    """Store articles with ``_id`` as its ``$oid`` and crawl time decoded."""
    return prepare.decode_crawl_time(prepare.flat_id(articles))


def annotate_for_saving(model: AnnotationModel, prepared: DataFrame) -> DataFrame:
    """Saved-article rows (slim ``pos`` and ``lemma``, ``pos_percentage``) for prepared articles."""
    annotated = model.annotate(prepared, SAVE_LAYERS)
    return output.prepare_for_saving(annotated)


def fit_model(articles: DataFrame, treebank: DataFrame, epochs: int = 5,
              path: str | None = None) -> AnnotationModel:
    """Fit the annotation model and save it over ``path`` when given."""
    model = AnnotationPipeline(treebank, epochs).fit(articles)
    if path is not None:
        model.save(path)
    return model


def saved_share_rows(saved: DataFrame) -> DataFrame:
    """Flat view of saved articles: ``_id, tag, percentage, n_tokens``."""
    return saved.select("_id", F.size("pos").alias("n_tokens"),
                        F.explode("pos_percentage").alias("s")).select(
        "_id", F.col("s.tag").alias("tag"), F.col("s.percentage").alias("percentage"), "n_tokens")


def token_rows(annotated: DataFrame) -> DataFrame:
    """Flat view of annotated articles: one row per normalized token."""
    zipped = F.arrays_zip(F.col("normalized").alias("n"), F.col("pos").alias("p"),
                          F.col("lemma").alias("l"))
    return annotated.select("_id", F.posexplode(zipped).alias("token_idx", "z")).select(
        "_id", F.col("token_idx").cast("int").alias("token_idx"),
        F.col("z.n.begin").alias("begin"), F.col("z.n.end").alias("end"),
        F.col("z.n.result").alias("normalized"), F.col("z.p.result").alias("tag"),
        F.col("z.l.result").alias("lemma"))


# -- jobs ------------------------------------------------------------------

def annotate_article_files(spark: SparkSession, source: str, destination: str,
                           treebank: DataFrame, model_path: str | None = None,
                           epochs: int = 5, limit: int | None = None) -> DataFrame:
    """File job: read crawler JSON lines, annotate, replace ``destination`` with saved articles.

    Uses the model at ``model_path`` when given, otherwise fits one from the
    treebank.  Returns the saved folder read back.
    """
    articles = read_articles_json(spark, source, limit).drop("corrupt_record")
    prepared = prepare.prepare_articles(articles)
    model = (AnnotationModel.read_from(spark, model_path) if model_path
             else fit_model(prepared, treebank, epochs))
    sinks.write_articles_json(annotate_for_saving(model, prepared), destination)
    return sinks.read_articles_json_back(spark, destination, SAVED_ARTICLE_WITH_SHARES)


def annotate_store_articles(spark: SparkSession, source: str, target: str, treebank: DataFrame,
                            source_format: str = "parquet", target_format: str = "parquet",
                            source_options: dict[str, str] | None = None,
                            target_options: dict[str, str] | None = None,
                            model_path: str | None = None, epochs: int = 5,
                            limit: int | None = None) -> None:
    """Store job: read the collection, annotate, upsert saved articles into ``target`` by id."""
    articles = store_to_flat(read_store_articles(spark, source, source_format, source_options, limit))
    prepared = prepare.prepare_articles(articles)
    model = (AnnotationModel.read_from(spark, model_path) if model_path
             else fit_model(prepared, treebank, epochs, None))
    saved = annotate_for_saving(model, prepared)
    sinks.merge_by_id(spark, saved, target, "_id", format=target_format, options=target_options)


def refresh_annotations(model: AnnotationModel, prepared: DataFrame, target: str) -> DataFrame:
    """Nightly job: annotate the articles that are new or changed and save them into ``target``.

    ``target`` is a collection that holds documents already.  An article is due if its document
    is missing, has another text or lacks a layer.  All other documents stay as they are, so
    running again changes nothing, and a run that broke off can be repeated.  Returns the
    ``_id`` of every document written.
    """
    spark = prepared.sparkSession
    stored = sinks.read_collection(spark, target).select(
        F.col("_id").alias("stored_id"), F.col("text").alias("stored_text"),
        (F.col("pos").isNotNull() & F.col("lemma").isNotNull()).alias("annotated"))
    current = ((F.col("_id") == F.col("stored_id")) & (F.col("text") == F.col("stored_text")) & F.col("annotated"))
    due = materialize(prepared.join(stored, current, "left_anti"), "due-articles")
    sinks.merge_by_id(spark, annotate_for_saving(model, due), target)
    return due.select("_id")


def export_annotated_corpus(model: AnnotationModel, prepared: DataFrame, destination: str) -> DataFrame:
    """Annotate articles with all layers and replace ``destination`` with CoNLL-U files.

    Returns the files read back, one row per token.  Sentences without tokens are not numbered.
    """
    annotated = materialize(model.annotate(prepared), "annotated-articles")
    layers = F.arrays_zip(F.col("normalized").alias("n"), F.col("pos").alias("p"), F.col("lemma").alias("l"))
    tokens = annotated.select("_id", F.posexplode(layers).alias("token_idx", "z")).select(
        "_id", "token_idx", F.col("z.n.metadata")["sentence"].cast("int").alias("sentence"),
        F.col("z.n.result").alias("form"), F.col("z.l.result").alias("lemma"), F.col("z.p.result").alias("upos"))
    write_conllu(tokens.select(
        "_id", F.dense_rank().over(Window.partitionBy("_id").orderBy("sentence")).alias("sentence_no"),
        F.row_number().over(Window.partitionBy("_id", "sentence").orderBy("token_idx")).alias("token_id"),
        "form", "lemma", "upos"), destination)
    return read_conllu(prepared.sparkSession, destination)


def evaluate_saved_model(spark: SparkSession, source: str, gold_path: str, model_path: str,
                         tags: Sequence[str] = ev.EVALUATION_RECALL_TAGS) -> DataFrame:
    """Evaluation job: annotate file articles with a saved model, score against gold JSON.

    All three scores come from one join, so the articles are annotated once.
    """
    articles = read_articles_json(spark, source).drop("corrupt_record")
    prepared = prepare.prepare_articles(articles)
    model = AnnotationModel.read_from(spark, model_path)
    saved = annotate_for_saving(model, prepared)
    gold = read_gold_json(spark, gold_path)
    return ev.score_against_gold(saved, gold, tags)


def export_tagged_articles(tagged: DataFrame, destination: str) -> DataFrame:
    """Saving step on stored predictions: shares added, ``destination`` replaced, read back."""
    sinks.write_articles_json(output.add_shares_to_slim(tagged), destination)
    return sinks.read_articles_json_back(tagged.sparkSession, destination, SAVED_ARTICLE_WITH_SHARES)


def write_articles_json_twice(articles: DataFrame, destination: str) -> DataFrame:
    """Write ``articles`` to ``destination`` twice (the second write replaces the first), read back."""
    sinks.write_articles_json(articles, destination)
    sinks.write_articles_json(articles, destination)
    return sinks.read_articles_json_back(articles.sparkSession, destination, articles.schema)


def prepare_feed_for_annotation(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """File job up to annotation input: read crawler lines, compose text, replace a Parquet table.

    Returns ``_id, crawl_time, long_url, text`` read back from ``destination``.
    """
    articles = read_articles_json(spark, source).drop("corrupt_record")
    prepared = prepare.prepare_articles(articles).select("_id", "crawl_time", "long_url", "text")
    prepared.write.mode("overwrite").parquet(destination)
    return spark.read.parquet(destination)


def article_tag_shares(model: AnnotationModel, prepared: DataFrame) -> DataFrame:
    """``_id, tag, n, percentage``: each tag's share of each article's tokens."""
    annotated = model.annotate(prepared, ("pos",))
    return output.pos_tag_shares(annotated.select("_id", output.slim_pos(F.col("pos")).alias("pos")))


# -- jobs over a table folder ----------------------------------------------

def _prepared_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_articles(store_to_flat(
        read_store_articles(spark, f"{tables_dir.rstrip('/')}/news_articles.parquet")))


def article_tag_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: annotate every stored article and report its tag shares."""
    prepared = _prepared_store(spark, tables_dir)
    model = fit_model(prepared, read_table(spark, tables_dir, "treebank_tokens"))
    return article_tag_shares(model, prepared)


def evaluate_store_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score a freshly fitted model's annotations of stored articles against gold.

    Gold annotations name store articles, so this measures the tagger and the
    lemma dictionary built here: per gold row, tag and lemma accuracy and the
    pooled recall of ADJ, NOUN and VERB, all from one annotation pass and one join.
    """
    prepared = _prepared_store(spark, tables_dir)
    model = fit_model(prepared, read_table(spark, tables_dir, "treebank_tokens"))
    gold = read_table(spark, tables_dir, "gold_articles")
    candidates = prepared.join(gold.select("_id").distinct(), "_id", "left_semi")
    return ev.score_against_gold(annotate_for_saving(model, candidates), gold)


def annotate_store_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = scratch_path(spark, "saved-articles")
    annotate_store_articles(spark, f"{tables_dir.rstrip('/')}/news_articles.parquet", target,
                            read_table(spark, tables_dir, "treebank_tokens"))
    return saved_share_rows(sinks.read_collection(spark, target))


def fit_annotation_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the model, then report the saved stages read back from the path."""
    path = scratch_path(spark, "annotation-model")
    fit_model(_prepared_store(spark, tables_dir), read_table(spark, tables_dir, "treebank_tokens"),
              path=path)
    loaded = AnnotationModel.read_from(spark, path)
    weights = loaded.weights.select(F.lit("4_pos").alias("stage"), F.col("fkey").alias("key"),
                                    F.size("vec").cast("long").alias("value"))
    lemmas = loaded.dictionary.select(F.lit("5_lemmatizer").alias("stage"), F.col("form").alias("key"),
                                      F.col("support").alias("value"))
    return weights.unionByName(lemmas)


def annotate_with_saved_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "annotation-model")
    prepared = _prepared_store(spark, tables_dir)
    fit_model(prepared, read_table(spark, tables_dir, "treebank_tokens"), path=path)
    annotated = AnnotationModel.read_from(spark, path).annotate(prepared)
    return token_rows(materialize(annotated, "annotated-articles"))


def fit_and_annotate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "annotation-model")
    prepared = _prepared_store(spark, tables_dir)
    model = fit_model(prepared, read_table(spark, tables_dir, "treebank_tokens"), path=path)
    return token_rows(materialize(model.annotate(prepared), "annotated-articles"))


def export_annotated_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = _prepared_store(spark, tables_dir)
    model = fit_model(prepared, read_table(spark, tables_dir, "treebank_tokens"))
    return export_annotated_corpus(model, prepared, scratch_path(spark, "corpus-conllu"))


def export_tagged_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    destination = scratch_path(spark, "exported-articles")
    tagged = read_table(spark, tables_dir, "tagged_articles")
    export_tagged_articles(tagged, destination)
    return export_tagged_articles(tagged, destination)


def pos_tag_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag shares of every stored prediction, one row per article and tag."""
    return output.pos_tag_shares(read_table(spark, tables_dir, "tagged_articles"))


def write_articles_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = read_table(spark, tables_dir, "tagged_articles")
    return write_articles_json_twice(tagged.select(*[f.name for f in SAVED_ARTICLE.fields]),
                                     scratch_path(spark, "articles-json"))
