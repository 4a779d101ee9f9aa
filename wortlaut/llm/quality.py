"""Text quality by positive-unlabelled learning.

Good texts are easy to vouch for; nobody lists everything that is bad about the rest.  The
classifier therefore learns from trusted good texts and from unlabelled web text, which mixes
good and bad.  It minimises the non-negative unbiased risk

    prior * E_good[loss(+)] + max(0, E_web[loss(-)] - prior * E_good[loss(-)])

where ``prior`` is the estimated share of good texts on the web.  Features are the shares of
neighbouring character kinds and of repeated words and lines, so form counts rather than topic
or language.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortlaut.llm.words import column_rows, hashed_sample, map_texts, one_text_per_id

TRAINING_ROWS = 6_000
PASS_SCORE = 0.3

# Character kinds: letters and other bytes, capitals, digits, blanks, line ends, each ASCII symbol.
_SYMBOLS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[32, 9]] = 3
_KINDS[[10, 13]] = 4
for _i, _c in enumerate(_SYMBOLS):
    _KINDS[ord(_c)] = 5 + _i
N_KINDS = 5 + len(_SYMBOLS)
N_FEATURES = N_KINDS * N_KINDS + 2


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float


def text_features(text: str | None) -> np.ndarray:
    """Square roots of shares in the whole text: neighbouring character kinds, then repetition."""
    kinds = np.frombuffer((text or "").encode("utf-8", "replace").translate(_KINDS.tobytes()), dtype=np.uint8)
    if len(kinds) < 2:
        return np.zeros(N_FEATURES, dtype=np.float32)
    pairs = kinds[:-1].astype(np.int32) * N_KINDS + kinds[1:]
    words, lines = text.split(), text.split("\n")
    doubled = sum(map(operator.eq, words, words[1:])) / max(len(words), 1)
    again = 1 - len(set(lines)) / len(lines)
    return np.sqrt(np.append(np.bincount(pairs, minlength=N_KINDS * N_KINDS) / len(pairs),
                             [doubled, again])).astype(np.float32)


def _sampled_features(batches):
    for text, good in column_rows(batches, "text", "good"):
        yield pa.RecordBatch.from_pydict({"good": pa.array([good], pa.bool_()),
                                          "x": pa.array([text_features(text).tobytes()], pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` trusted good texts and ``rows`` unlabelled ones.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad) of reviewed texts.  Only the
    good ones train the classifier; the share of good ones estimates the prior.  ``docs`` is
    the unlabelled text to learn from; of an id's repeated rows one counts.  Without any good text, every text scores 0.5.
    """
    reviewed = (labels.where("quality is not null and doc_id is not null")
                .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    prior = reviewed.agg(F.avg("quality")).first()[0]
    if not prior:
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    good = hashed_sample(reviewed.where("quality = 1").select("doc_id"), "doc_id", rows)
    web = hashed_sample(docs.where("doc_id is not null").select("doc_id").distinct(), "doc_id", rows)
    chosen = good.select("doc_id", F.lit(True).alias("good")).union(
        web.select("doc_id", F.lit(False).alias("good")))
    sample = (one_text_per_id(docs, chosen)
              .select("text", "good").transform(map_texts, _sampled_features, "good boolean, x binary").collect())
    features = np.array([np.frombuffer(r.x, dtype=np.float32) for r in sample])
    is_good = np.array([r.good for r in sample], dtype=bool)
    if not is_good.any() or is_good.all():
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    return _fit_pu(features[is_good], features[~is_good], min(float(prior), 0.99))


def _fit_pu(good: np.ndarray, web: np.ndarray, prior: float, steps: int = 400) -> QualityModel:
    """Full-batch Adam on the non-negative risk with the logistic loss."""
    used = np.flatnonzero(good.any(0) | web.any(0))
    add_one = lambda x: np.hstack([x[:, used], np.ones((len(x), 1), dtype=np.float32)])
    good, web = add_one(good), add_one(web)
    params = np.zeros(len(used) + 1, dtype=np.float32)
    params[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        at_good, at_web = good @ params, web @ params
        p_good, p_web = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_web))
        bad_risk = np.logaddexp(0, at_web).mean() - prior * np.logaddexp(0, at_good).mean()
        as_bad = p_web @ web / len(web) - prior * (p_good @ good) / len(good)
        if bad_risk >= 0:
            gradient = prior * ((p_good - 1) @ good) / len(good) + as_bad
        else:  # overfitted: go back until the risk of bad texts is no longer negative
            gradient = -as_bad
        gradient[:-1] += 1e-4 * params[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params = params - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    weights = np.zeros(N_FEATURES, dtype=np.float32)
    weights[used] = params[:-1]
    return QualityModel(weights, float(params[-1]), prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for each row.

    The whole text counts; null and empty texts get the score of a text without features.
    """
    def run(batches):
        for batch in batches:
            x = np.array([text_features(t) @ model.weights for t in batch.column("text").to_pylist()], dtype=float)
            p = 1 / (1 + np.exp(-np.clip(x + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array((p >= PASS_SCORE).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_texts, run, "doc_id long, score double, predicted int")


def held_out() -> F.Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(docs.where(~held_out()), labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
