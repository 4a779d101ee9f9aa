"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

Features are words and word beginnings, which stand for the forms of a word.  The model has one
weight per feature and K ordered thresholds.  For a text whose weights
add up to ``s``, P(grade > k) = sigmoid(s - threshold_k): all thresholds share the
weights.  The expected severity is the sum of these probabilities over k.

Review labels often say only toxic or not.  :func:`fit` then grades the toxic texts by how
many different words speak for toxicity, in thirds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortlaut.llm.words import Codebook, column_rows, hashed_sample, map_texts, one_text_per_id, word_code
from wortlaut.session import materialize

TRAINING_ROWS = 16_000
MODEL_FEATURES = 4096
MIN_TEXTS = 4  # that a feature needs
BEGINNING = 4  # letters
GRADES = 4  # 0 clean, 1 to 3 toxic
PUNCTUATION = ".,;:!?\"'()[]{}<>|*#%&$…“”„’-"


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray  # sorted codes of words and beginnings
    weights: np.ndarray
    thresholds: np.ndarray  # ascending


def _codes(word: str) -> tuple[int, int]:
    """Codes of a word and of its beginning."""
    bare = word.strip(PUNCTUATION).lower()
    return word_code(bare), word_code(bare[:BEGINNING] + "*")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _feature_sets(batches):
    words, beginnings = (Codebook(lambda w, i=i: _codes(w)[i]) for i in range(2))
    for text, toxic in column_rows(batches, "text", "toxic"):
        split = (text or "").split()
        codes = np.unique(np.concatenate([words.codes(split), beginnings.codes(split)]))
        yield pa.RecordBatch.from_pydict({"toxic": pa.array([int(toxic)], pa.int32()),
                                          "features": pa.array([codes.view(np.int64)], pa.list_(pa.int64()))})


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = MODEL_FEATURES,
        min_texts: int = MIN_TEXTS) -> SeverityModel:
    """Learn from at most ``rows`` labelled texts, chosen by the hash of their id; of an id's
    repeated rows one counts.

    The model keeps the ``features`` words and beginnings that tell toxic texts from others best,
    out of those in at least ``min_texts`` of the sampled texts.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out).  Without a
    labelled text, or with labels of one kind only, every text gets the same severity.
    """
    chosen = hashed_sample(labels.where("toxic is not null and doc_id is not null")
                           .groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id", rows)
    sample = materialize(one_text_per_id(docs, chosen).select("text", "toxic")
                         .transform(map_texts, _feature_sets, "toxic int, features array<long>"), "toxicity-sample")
    total, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, total):
        edge = -6.0 if n_toxic else 6.0
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), edge + np.arange(GRADES - 1))
    told = _telling_features(sample, total, n_toxic, features, min_texts)
    codes = np.array([r.feature for r in told], dtype=np.int64)
    order = np.argsort(codes)
    codes, odds = codes[order], np.array([r.odds for r in told])[order]

    def known(batches):
        for batch in batches:
            found = [np.searchsorted(codes, np.intersect1d(f, codes)) for f in batch.column("features").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))],
                                             names=["toxic", "places"])

    rows = sample.transform(map_texts, known, "toxic int, places array<int>").toPandas()
    weights, thresholds = _fit_ordinal(list(rows["places"]), rows["toxic"].to_numpy(dtype=bool), odds)
    return SeverityModel(codes.view(np.uint64), weights, thresholds)


def _telling_features(sample: DataFrame, total: int, n_toxic: int, most: int, min_texts: int) -> list:
    """``feature, odds``: what tells toxic texts from others best, by log odds and frequency."""
    counts = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where(F.col("n") >= min_texts))
    odds = (F.log((F.col("bad") + 0.5) / (n_toxic + 1))
            - F.log((F.col("n") - F.col("bad") + 0.5) / (total - n_toxic + 1)))
    telling = F.abs("odds") * F.sqrt("n")
    return (counts.withColumn("odds", odds).where(telling > 3).orderBy(telling.desc(), "feature")
            .select("feature", "odds").limit(most).collect())


def _fit_ordinal(places: list[np.ndarray], toxic: np.ndarray, odds: np.ndarray,
                 steps: int = 300, l2: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by full-batch Adam; ``places`` has each text's features."""
    row = np.repeat(np.arange(len(places)), [len(p) for p in places])
    column = np.concatenate(places).astype(np.int64)
    evidence = np.bincount(row, odds[column] > 2, len(places))
    cuts = np.quantile(evidence[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic, 1 + np.searchsorted(cuts, evidence, side="left"), 0)

    above = grade[:, None] > np.arange(GRADES - 1)[None, :]
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(len(odds)), -np.log(share / (1 - share))
    params = np.concatenate([weights, thresholds])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:len(odds)], params[len(odds):]
        score = np.bincount(row, weights[column], len(places))
        # P(grade = k) is a difference of neighbouring cumulative probabilities
        upper = np.column_stack([np.ones(len(places)), _sigmoid(score[:, None] - thresholds), np.zeros(len(places))])
        slope = upper * (1 - upper)
        at = np.arange(len(places))
        chance = np.maximum(upper[at, grade] - upper[at, grade + 1], 1e-9)
        low, high = slope[at, grade] / chance, slope[at, grade + 1] / chance
        by_threshold = (np.bincount(grade, low, GRADES + 1)[1:GRADES]
                        - np.bincount(grade + 1, high, GRADES + 1)[1:GRADES])
        gradient = np.concatenate([np.bincount(column, (high - low)[row], len(odds)), by_threshold]) / len(places)
        gradient[:len(odds)] += l2 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params = params - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        params[len(odds):] = np.maximum.accumulate(params[len(odds):])
    return params[:len(odds)], params[len(odds):]


def _scorer(model: SeverityModel):
    """A function giving P(grade > k), one row per text, for a list of whole texts."""
    places = {int(w): i for i, w in enumerate(model.features)}
    weights = np.append(model.weights, 0.0)  # the last is for whatever has no weight
    none, base = len(places), len(weights)

    def pair(word: str) -> int:
        """A word's two features in one number."""
        word_at, beginning_at = (places.get(code, none) for code in _codes(word))
        return word_at * base + beginning_at

    book = Codebook(pair, np.int64)

    def total(text: str | None) -> float:
        pairs = np.unique(book.codes((text or "").split()))
        return weights[np.unique(np.concatenate([pairs // base, pairs % base]))].sum()

    def above(texts: list[str | None]) -> np.ndarray:
        return _sigmoid(np.array(list(map(total, texts)), dtype=float)[:, None] - model.thresholds)

    return above


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (0 to 3), ``grade`` and ``toxic`` for each row of ``docs``.

    The whole text counts.  A null or empty text gets the severity of a text without telling
    words; repeated rows give repeated results.
    """
    def run(batches):
        scorer = _scorer(model)
        for batch in batches:
            above = scorer(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)),
                 pa.array((above >= 0.5).sum(1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)],
                names=["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_texts, run, "doc_id long, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns."""
    def run(batches):
        scorer = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column("text").to_pylist())[:, 0] < 0.5))

    return docs.transform(map_texts, run, docs.schema)


def toxic_severity(spark, tables_dir: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones.

    The labels say toxic or not.  Grades above 1 come from how many different words speak for
    toxicity, so they order toxic texts by density of such words, not by a reviewer's judgement.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score(docs, fit(docs, labels))
