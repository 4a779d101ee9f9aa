"""Scoring predicted annotations against gold annotations.

Predicted and gold rows are paired by an inner equi-join on the article id
(duplicate gold ids pair more than once; ids on one side only drop out).  Within
a pair, entries pair by array position with ``arrays_zip``, which pads the
shorter array with nulls, so offsets are ignored and the denominator is the
longer length.  Per-article scores are computed inside the row with array
functions; corpus reports explode the pairs and aggregate with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tags whose recall the evaluation job reports.
EVALUATION_RECALL_TAGS = ("ADJ", "NOUN", "VERB")


def join_with_gold(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """``_id, pos, lemma, gold_pos, gold_lemma`` for every matching pair of rows."""
    p = pred.select("_id", "pos", "lemma")
    g = gold.select("_id", F.col("pos").alias("gold_pos"), F.col("lemma").alias("gold_lemma"))
    return p.join(g, "_id", "inner")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def _matches(zipped: Column, left: str, right: str, field: str) -> Column:
    return F.size(F.filter(zipped, lambda x: x[left][field] == x[right][field]))


def pos_match_count(pos: Column, gold_pos: Column) -> Column:
    return _matches(F.arrays_zip(pos.alias("p"), gold_pos.alias("g")), "p", "g", "tag")


def lemma_match_count(lemma: Column, gold_lemma: Column) -> Column:
    return _matches(F.arrays_zip(lemma.alias("p"), gold_lemma.alias("g")), "p", "g", "result")


def longer(a: Column, b: Column) -> Column:
    """The longer of two array lengths; null when either array is null."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(F.size(a), F.size(b)))


def with_accuracy_parts(pairs: DataFrame) -> DataFrame:
    """Add match counts and denominators for tags and lemmas."""
    return pairs.select(
        "*",
        F.when(F.col("pos").isNotNull() & F.col("gold_pos").isNotNull(),
               pos_match_count(F.col("pos"), F.col("gold_pos"))).alias("pos_matches"),
        longer(F.col("pos"), F.col("gold_pos")).alias("pos_total"),
        F.when(F.col("lemma").isNotNull() & F.col("gold_lemma").isNotNull(),
               lemma_match_count(F.col("lemma"), F.col("gold_lemma"))).alias("lemma_matches"),
        longer(F.col("lemma"), F.col("gold_lemma")).alias("lemma_total"),
    )


def recall_selected(pos: Column, gold_pos: Column, tags: Sequence[str]) -> Column:
    """Share of positions with a listed gold tag where the prediction agrees."""
    if not tags:
        return F.lit(None).cast("double")
    zipped = F.arrays_zip(pos.alias("p"), gold_pos.alias("g"))
    selected = F.filter(zipped, lambda x: x["g"]["tag"].isin(list(tags)))
    hits = F.size(F.filter(selected, lambda x: x["p"]["tag"] == x["g"]["tag"]))
    return F.when(pos.isNotNull() & gold_pos.isNotNull(), _ratio(hits, F.size(selected)))


def evaluate_accuracy(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """Per pair: ``_id, accuracy_pos, accuracy_lemma``."""
    parts = with_accuracy_parts(join_with_gold(pred, gold))
    return parts.select(
        "_id",
        _ratio(F.col("pos_matches"), F.col("pos_total")).alias("accuracy_pos"),
        _ratio(F.col("lemma_matches"), F.col("lemma_total")).alias("accuracy_lemma"),
    )


def evaluate_tag_recall(pred: DataFrame, gold: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Per pair: ``_id, recall_pos_selected`` pooled over ``tags``."""
    pairs = join_with_gold(pred, gold)
    return pairs.select("_id", recall_selected(F.col("pos"), F.col("gold_pos"), tags)
                        .alias("recall_pos_selected"))


def score_against_gold(pred: DataFrame, gold: DataFrame,
                       tags: Sequence[str] = EVALUATION_RECALL_TAGS) -> DataFrame:
    """Accuracy of tags and lemmas and pooled recall of ``tags``, from one join."""
    parts = with_accuracy_parts(join_with_gold(pred, gold))
    return parts.select(
        "_id",
        _ratio(F.col("pos_matches"), F.col("pos_total")).alias("accuracy_pos"),
        _ratio(F.col("lemma_matches"), F.col("lemma_total")).alias("accuracy_lemma"),
        recall_selected(F.col("pos"), F.col("gold_pos"), tags).alias("recall_pos_selected"),
    )


def align_with_gold(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """One row per aligned position of every pair whose two ``pos`` arrays exist."""
    pairs = join_with_gold(pred, gold).where(F.col("pos").isNotNull() & F.col("gold_pos").isNotNull())
    exploded = pairs.select(
        "_id",
        F.posexplode(F.arrays_zip(F.col("pos").alias("p"), F.col("gold_pos").alias("g")))
        .alias("position", "x"),
    )
    return exploded.select(
        "_id",
        F.col("position").cast("int").alias("position"),
        F.col("x.p.begin").alias("pred_begin"),
        F.col("x.p.tag").alias("pred_tag"),
        F.col("x.g.begin").alias("gold_begin"),
        F.col("x.g.tag").alias("gold_tag"),
        F.coalesce(F.col("x.p.tag") == F.col("x.g.tag"), F.lit(False)).alias("match"),
    )


def _aligned_entries(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """Aligned positions with presence flags for both sides."""
    pairs = join_with_gold(pred, gold).where(F.col("pos").isNotNull() & F.col("gold_pos").isNotNull())
    return pairs.select(
        F.explode(F.arrays_zip(F.col("pos").alias("p"), F.col("gold_pos").alias("g"))).alias("x")
    ).select(
        F.col("x.p").isNotNull().alias("has_pred"),
        F.col("x.g").isNotNull().alias("has_gold"),
        F.col("x.p.tag").alias("pred_tag"),
        F.col("x.g.tag").alias("gold_tag"),
    )


def tag_confusion_matrix(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """``gold_tag, pred_tag, n`` over positions where both entries exist."""
    return (_aligned_entries(pred, gold)
            .where(F.col("has_pred") & F.col("has_gold"))
            .groupBy("gold_tag", "pred_tag").agg(F.count("*").alias("n")))


def per_tag_precision_recall(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """Corpus precision, recall and F1 per tag over aligned positions."""
    entries = _aligned_entries(pred, gold)
    votes = entries.select(F.explode(F.array(
        F.struct(F.col("gold_tag").alias("tag"), F.lit(1).alias("g"), F.lit(0).alias("p"),
                 (F.col("gold_tag") == F.col("pred_tag")).cast("int").alias("m")),
        F.struct(F.col("pred_tag").alias("tag"), F.lit(0).alias("g"), F.lit(1).alias("p"),
                 F.lit(0).alias("m")),
    )).alias("v")).where(F.col("v.tag").isNotNull())
    counts = votes.groupBy(F.col("v.tag").alias("tag")).agg(
        F.sum("v.g").cast("long").alias("n_gold"),
        F.sum("v.p").cast("long").alias("n_pred"),
        F.sum(F.coalesce(F.col("v.m"), F.lit(0))).cast("long").alias("n_match"),
    )
    precision = _ratio(F.col("n_match"), F.col("n_pred"))
    recall = _ratio(F.col("n_match"), F.col("n_gold"))
    f1 = (F.when(precision.isNull() | recall.isNull(), F.lit(None).cast("double"))
          .when((precision + recall) == 0, F.lit(0.0))
          .otherwise(2 * precision * recall / (precision + recall)))
    return counts.select("tag", "n_gold", "n_pred", "n_match",
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def corpus_accuracy_summary(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: pair count, micro and macro accuracy of tags and lemmas."""
    parts = with_accuracy_parts(join_with_gold(pred, gold))
    acc_pos = _ratio(F.col("pos_matches"), F.col("pos_total"))
    acc_lemma = _ratio(F.col("lemma_matches"), F.col("lemma_total"))
    summed = parts.agg(
        F.count("*").alias("n_pairs"),
        F.sum("pos_matches").alias("pm"), F.sum("pos_total").alias("pt"),
        F.avg(acc_pos).alias("macro_pos"),
        F.sum("lemma_matches").alias("lm"), F.sum("lemma_total").alias("lt"),
        F.avg(acc_lemma).alias("macro_lemma"),
    )
    return summed.select(
        "n_pairs",
        _ratio(F.col("pm"), F.col("pt")).alias("micro_pos"),
        "macro_pos",
        _ratio(F.col("lm"), F.col("lt")).alias("micro_lemma"),
        "macro_lemma",
    )


def accuracy_by_length_bucket(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """Tag accuracy per gold length bucket, mean over pairs and pooled."""
    parts = with_accuracy_parts(join_with_gold(pred, gold)).where(
        (F.size("pos") > 0) & (F.size("gold_pos") > 0))
    g = F.size("gold_pos")
    bucket = (F.when(g < 100, "0001-0099").when(g < 500, "0100-0499")
              .when(g < 1000, "0500-0999").otherwise("1000+"))
    return (parts.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("n_pairs"),
        F.avg(F.col("pos_matches") / F.col("pos_total")).alias("mean_accuracy"),
        (F.sum("pos_matches") / F.sum("pos_total")).alias("micro_accuracy"),
    ))
