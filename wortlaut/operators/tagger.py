"""Part-of-speech tagging with an averaged perceptron held in Spark tables.

Features
    Each word gets eight feature keys: a bias, the lower-cased word, its last
    two and three letters, its first character, its shape (with a marker for the
    sentence start), and the previous and next lower-cased words of the same
    sentence.  By default previous *tags* are not used, and tagging is one relational pass.

Tag sequences
    Trained with ``transitions``, the weights also hold a vector for each previous tag.  Training
    and tagging then look for the best sequence of tags in each sentence (Collins, 2002) instead of
    the best tag of each word.  :func:`score` tells from the weights which of the two to do.

Weights
    One row per feature key with a dense vector over the model's tags (sorted),
    plus the tag list.  Scoring looks up the vectors of each kind of feature with a
    join (a broadcast as long as all broadcast kinds together are under the
    bound), adds them up and takes the arg-max; ties go to the
    alphabetically first tag.  The whole scoring path is JVM-side.

Training
    Iterative parameter mixing (McDonald, Hall and Mann, 2010): sentences are
    hashed into shards; each epoch, every shard runs one online perceptron pass
    from the current weights inside ``mapInArrow`` and returns its
    weight changes; Spark averages each feature's changes over the shards that changed it.  The averaged
    perceptron (Collins, 2002) is the mean of the mixed weights over epochs.
    Shards receive only the weight rows of the features they contain and read their sentences
    in order, one batch after the other, so memory grows with the vocabulary only.  The
    result depends on the shard count, a parameter, not on Spark's partitioning.  Each epoch's tables are checkpointed to cut lineage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wortlaut.functions.text import normalize_pattern
from wortlaut.operators.joins import BROADCAST_BYTES, join_small
from wortlaut.operators.lemmas import treebank_word_rows
from wortlaut.operators.tag_sequences import best_tags, decode_sentences
from wortlaut.session import materialize

# Feature key shared by every word.
BIAS = "b"
# Keys of previous tags start with this; the one at a sentence start ends in "<s>".
PREVIOUS = "pt="
# Kinds of the other features, in their order behind the bias; a key is its kind, "=" and a value.
KINDS = ("w", "s2", "s3", "p1", "sh", "pw", "nw")
# Sentences are trained in this many shards, whatever the size of the treebank: more shards
# train in parallel, but each learns from fewer sentences at a time.
DEFAULT_SHARDS = 8
# Changed weights that a shard hands over at a time.
CHANGES_AT_ONCE = 10_000


# Word shape: upper-case letters become X, lower-case x, digits d (other
# characters stay), then runs longer than two are cut to two.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜ"
_LOWER = "abcdefghijklmnopqrstuvwxyzäöüß"
_DIGITS = "0123456789"


def _shape(word: Column) -> Column:
    mapped = F.translate(word, _UPPER + _LOWER + _DIGITS,
                         "X" * len(_UPPER) + "x" * len(_LOWER) + "d" * len(_DIGITS))
    return F.regexp_replace(mapped, "(.)\\1{2,}", "$1$1")


def with_features(df: DataFrame, partition_keys: list[str], order_col: str,
                  word_col: str, sentence_col: str | None = None) -> DataFrame:
    """Add ``fkeys``: the feature keys of each word in its sentence context.

    Neighbours come from a window over ``partition_keys`` ordered by
    ``order_col``; with ``sentence_col`` a neighbour only counts inside the same
    sentence, which lets article tokens reuse the per-text window ordering.
    """
    win = Window.partitionBy(*partition_keys).orderBy(order_col)
    word = F.col(word_col)
    low = F.lower(word)
    prev = F.lag(low).over(win)
    nxt = F.lead(low).over(win)
    if sentence_col is not None:
        sentence = F.col(sentence_col)
        prev = F.when(F.lag(sentence).over(win) == sentence, prev)
        nxt = F.when(F.lead(sentence).over(win) == sentence, nxt)
    start = F.when(prev.isNull(), F.lit("^")).otherwise(F.lit(""))
    return df.withColumn("fkeys", F.array(
        F.lit(BIAS),
        F.concat(F.lit("w="), low),
        F.concat(F.lit("s2="), F.substring(low, -2, 2)),
        F.concat(F.lit("s3="), F.substring(low, -3, 3)),
        F.concat(F.lit("p1="), F.substring(word, 1, 1)),
        F.concat(F.lit("sh="), _shape(word), start),
        F.concat(F.lit("pw="), F.coalesce(prev, F.lit("<s>"))),
        F.concat(F.lit("nw="), F.coalesce(nxt, F.lit("</s>"))),
    ))


def score(featured: DataFrame, keys: list[str], weights: DataFrame, tags: list[str],
          weight_rows: int | None = None, default_tag: str | None = None,
          carry: list[str] = (), sentence_keys: list[str] | None = None, order_col: str | None = None) -> DataFrame:
    """Tag each row of ``featured`` (``keys`` + ``fkeys``); returns ``keys + carry + [tag]``.

    Weights with transitions need ``sentence_keys`` and ``order_col``, which say what words
    form a sentence and how they follow each other; both are among ``keys`` and ``carry``.

    ``carry`` columns ride along, which avoids joining the tags back.  Without bias weights, rows
    with no known feature get ``default_tag``; otherwise the bias decides.
    """
    # Every token carries the bias feature, which would make it the hottest join
    # key; its single vector is added as a literal instead of being joined.
    shared = {r["fkey"]: r["vec"] for r in weights.where(
        (F.col("fkey") == BIAS) | F.col("fkey").startswith(PREVIOUS)).select("fkey", "vec").collect()}
    bias = shared.pop(BIAS, None)
    known_bias = bias is not None
    bias = bias or [0.0] * len(tags)
    # Each join looks up one kind of feature, so a word stays one row and nothing is grouped.
    row_bytes = 128 + 8 * len(tags)
    rows = _broadcast_rows(weights, weight_rows, row_bytes)
    found = featured.select(*keys, *carry, "fkeys")
    for place, kind in enumerate(KINDS, 1):
        vectors = weights.where(F.col("fkey").startswith(f"{kind}=")).select("fkey", F.col("vec").alias(f"vec_{kind}"))
        found = join_small(found, vectors, F.col("fkeys")[place] == F.col("fkey"), "left",
                           small_rows=rows[kind], row_bytes=row_bytes).drop("fkey")
    nothing = F.array(*[F.lit(0.0)] * len(tags))
    vectors = [F.coalesce(f"vec_{kind}", nothing) for kind in KINDS]
    scores = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), [*vectors, F.array(*map(F.lit, map(float, bias)))])
    scored = found.select(*keys, *carry, scores.alias("scores"), F.coalesce(*[f"vec_{kind}" for kind in KINDS]).isNotNull().alias("known"))
    if shared:
        if not sentence_keys or not order_col:
            raise ValueError("weights with tag transitions need sentence_keys and order_col")
        transitions = np.array([shared.get(key, [0.0] * len(tags)) for key in _previous_keys(tags)])
        decoded = decode_sentences(scored.select(*keys, *carry, "scores"), sentence_keys, order_col, transitions, tags)
        return decoded.select(*keys, *carry, "tag")
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    tag = F.element_at(F.array(*[F.lit(t) for t in tags]), best)
    if default_tag is not None and not known_bias:
        tag = F.when(F.col("known"), tag).otherwise(F.lit(default_tag))
    return scored.select(*keys, *carry, tag.alias("tag"))


def _broadcast_rows(weights: DataFrame, weight_rows: int | None, row_bytes: int) -> dict[str, int]:
    """For each kind of feature, the rows that are broadcast in all if it is, the smallest kinds first."""
    if weight_rows is not None and weight_rows * row_bytes <= BROADCAST_BYTES:
        return dict.fromkeys(KINDS, weight_rows)
    kinds = weights.groupBy(F.substring_index("fkey", "=", 1).alias("kind")).agg(F.count("*").alias("n"))
    sizes = {r["kind"]: r["n"] for r in kinds.collect()}
    order = sorted(KINDS, key=lambda kind: sizes.get(kind, 0))
    return dict(zip(order, accumulate(sizes.get(kind, 0) for kind in order)))


def _previous_keys(tags: list[str]) -> list[str]:
    return [PREVIOUS + tag for tag in (*tags, "<s>")]


def seen_word(form: Column, extra_letters: str = "") -> Column:
    """The word the tagger sees: the normalized form (as articles are tagged on normalized
    tokens), or the form itself when normalization leaves nothing (punctuation)."""
    normalized = F.regexp_replace(form, normalize_pattern(extra_letters), "")
    return F.when(normalized != "", normalized).otherwise(form)


def treebank_training_words(treebank: DataFrame, extra_letters: str = "") -> DataFrame:
    """Tagged word rows with the word the tagger sees: ``sent_id, tok_i, word, upos``."""
    rows = treebank_word_rows(treebank).where(F.col("upos") != "_")
    return rows.select(
        "sent_id",
        F.col("token_id").try_cast("int").alias("tok_i"),
        seen_word(F.col("form"), extra_letters).alias("word"),
        "upos",
    )


class _ShardWeights:
    """Weights of the features of one shard, numbered as its sentences bring them."""

    def __init__(self, n_tags: int):
        self.rows: dict[str | None, int] = {}
        self.matrix = np.zeros((1024, n_tags))
        self.start = [np.zeros((0, n_tags))]

    def numbers(self, keys: pa.Array) -> np.ndarray:
        """The row of each feature key in ``matrix``, which grows with new keys."""
        coded = keys.dictionary_encode(null_encoding="encode")
        places = np.array([self.rows.setdefault(key, len(self.rows)) for key in coded.dictionary.to_pylist()], dtype=np.int64)
        while len(self.matrix) < len(self.rows):
            self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)])
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def load(self, keys: pa.Array, vectors: pa.ListArray) -> None:
        """Take the weights that the pass starts with; they come before any sentence."""
        values = vectors.flatten().to_numpy().reshape(len(keys), -1)
        places = self.numbers(keys)
        self.matrix[places] = values
        self.start.append(values)

    def changes(self) -> Iterator[pa.RecordBatch]:
        """``fkey, delta`` of the features whose weights the pass changed."""
        start = np.concatenate(self.start)
        keys = np.array(list(self.rows), dtype=object)
        for at in range(0, len(keys), CHANGES_AT_ONCE):
            delta = self.matrix[at:min(at + CHANGES_AT_ONCE, len(keys))].copy()
            known = start[at:at + CHANGES_AT_ONCE]
            delta[:len(known)] -= known
            named = keys[at:at + CHANGES_AT_ONCE]
            changed = np.flatnonzero(np.any(delta != 0, axis=1) & np.array([key is not None for key in named]))
            yield pa.RecordBatch.from_arrays([pa.array(named[changed], pa.string()), pa.array(list(delta[changed]), pa.list_(pa.float64()))],
                                             ["fkey", "delta"])


def _learn_words(matrix: np.ndarray, features: np.ndarray, gold: np.ndarray) -> None:
    """One online perceptron pass over words, each tagged on its own."""
    for words, right in zip(features, gold):
        guess = int(matrix[words].sum(axis=0).argmax())
        if guess != right:
            matrix[words, right] += 1.0
            matrix[words, guess] -= 1.0


def _learn_sentences(matrix: np.ndarray, features: np.ndarray, gold: np.ndarray, lengths: np.ndarray, previous: np.ndarray) -> None:
    """One online perceptron pass over sentences, each tagged by its best tag sequence."""
    ends = np.cumsum(lengths)
    for begin, end in zip(ends - lengths, ends):
        words, right = features[begin:end], gold[begin:end]
        guess = best_tags(matrix[words].sum(1), np.array([end - begin]), matrix[previous])
        if (guess != right).any():
            for path, step in ((right, 1.0), (guess, -1.0)):
                np.add.at(matrix, (words, path[:, None]), step)
                np.add.at(matrix, (previous[np.append(len(previous) - 1, path[:-1])], path), step)


def _shard_pass_for(tags: list[str], transitions: bool):
    """Build the training function for a task's rows: each shard's weights, then its sentences in order."""
    def shard_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass over each shard once; returns weight changes per feature.

        Only the weights and one batch of sentences are in memory at a time.
        """
        shard = weights = None
        for batch in batches:
            part = batch.column("part").to_numpy()
            for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                piece = batch.slice(rows[0], len(rows))
                current, is_text = divmod(int(part[rows[0]]), 2)
                if current != shard:
                    if weights is not None:
                        yield from weights.changes()
                    shard, weights = current, _ShardWeights(len(tags))
                if not is_text:
                    weights.load(piece.column("fkey"), piece.column("vec"))
                    continue
                gold = piece.column("gold").flatten().to_numpy()
                features = weights.numbers(piece.column("fkeys").flatten()).reshape(len(gold), -1)
                if transitions:
                    previous = weights.numbers(pa.array(_previous_keys(tags), pa.string()))
                    _learn_sentences(weights.matrix, features, gold, piece.column("gold").value_lengths().to_numpy(), previous)
                else:
                    _learn_words(weights.matrix, features, gold)
        if weights is not None:
            yield from weights.changes()

    return shard_pass


def train_pos_weights(treebank: DataFrame, epochs: int = 5, shards: int = DEFAULT_SHARDS,
                      checkpoint: bool = True, extra_letters: str = "",
                      transitions: bool = False) -> tuple[DataFrame, list[str]]:
    """Learn averaged perceptron weights from a CoNLL-U table, with ``transitions`` for tag sequences.

    Returns ``(weights, tags)`` where ``weights`` has ``fkey, vec`` and ``tags``
    is the sorted tag list that indexes every vector.
    """
    words = treebank_training_words(treebank, extra_letters)
    tags = sorted(r["upos"] for r in words.select("upos").distinct().collect())
    n_tags = len(tags)
    tag_index = F.array_position(F.array(*[F.lit(t) for t in tags]), F.col("upos")) - 1

    featured = with_features(words, ["sent_id"], "tok_i", "word")
    # one row per sentence, its words in order; words without a number come last
    word = F.struct(F.col("tok_i").isNull(), "tok_i", tag_index.cast("int").alias("gold"), "fkeys")
    train = (featured.groupBy("sent_id").agg(F.sort_array(F.collect_list(word)).alias("words"))
             .select((F.pmod(F.xxhash64("sent_id"), F.lit(shards))).cast("int").alias("shard"), "sent_id",
                     F.col("words.gold").alias("gold"), F.flatten("words.fkeys").alias("fkeys")))
    train = materialize(train, "tagger-train") if checkpoint else train.cache()
    shard_features = train.select("shard", F.explode("fkeys").alias("fkey")).distinct()
    if transitions:
        shard_features = shard_features.union(train.select("shard").distinct().select(
            "shard", F.explode(F.array(*map(F.lit, _previous_keys(tags))))))
    shard_features = materialize(shard_features, "tagger-features") if checkpoint else shard_features.cache()

    spark = treebank.sparkSession
    vec_type = T.ArrayType(T.DoubleType())
    # One row per feature: current weights ``vec`` and their running sum ``tot``
    # over epochs, whose mean is the averaged perceptron.
    state = spark.createDataFrame([], T.StructType([
        T.StructField("fkey", T.StringType()), T.StructField("vec", vec_type),
        T.StructField("tot", vec_type)]))
    delta_schema = T.StructType([T.StructField("fkey", T.StringType()),
                                 T.StructField("delta", vec_type)])
    run_shard = _shard_pass_for(tags, transitions)
    sentences = train.select((2 * F.col("shard") + 1).alias("part"), "*")

    for _ in range(epochs):
        shard_weights = shard_features.join(state.select("fkey", "vec"), "fkey").select(
            (2 * F.col("shard")).alias("part"), "shard", "fkey", "vec")
        deltas = (shard_weights.unionByName(sentences, allowMissingColumns=True)
                  .repartitionById(shards, F.col("shard"))
                  .sortWithinPartitions("part", F.asc_nulls_last("sent_id"))
                  .mapInArrow(run_shard, delta_schema))
        mixed = deltas.groupBy("fkey").agg(
            *[F.avg(F.col("delta")[i]).alias(f"d{i}") for i in range(n_tags)])
        mixed = mixed.select("fkey", F.array(*[F.col(f"d{i}") for i in range(n_tags)]).alias("delta"))
        joined = state.join(mixed, "fkey", "full_outer")
        vec = _plus(F.col("vec"), F.col("delta"))
        state = joined.select("fkey", vec.alias("vec"), _plus(F.col("tot"), vec).alias("tot"))
        state = materialize(state, "tagger-state") if checkpoint else state.cache()
    averaged = state.select("fkey", F.transform("tot", lambda x: x / F.lit(float(epochs))).alias("vec"))
    return averaged, tags


def _plus(a: Column, b: Column) -> Column:
    """Element-wise sum of two vectors, a null vector counting as zero."""
    return (F.when(a.isNull(), b).when(b.isNull(), a)
            .otherwise(F.zip_with(a, b, lambda x, y: x + y)))


def commonest_tag(words: DataFrame, tag_col: str = "upos") -> str | None:
    """The most frequent tag (ties to the smallest); a single-row aggregate."""
    row = (words.groupBy(tag_col).count()
           .agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(tag_col).alias("t"))).alias("m"))
           .collect())
    return row[0]["m"]["t"] if row and row[0]["m"] is not None else None


def tag_tokens(normalized: DataFrame, token_keys: list[str], partition_keys: list[str],
               weights: DataFrame, tags: Iterable[str], weight_rows: int | None = None,
               default_tag: str | None = None, word_col: str = "normalized",
               order_col: str = "piece_idx", sentence_col: str | None = "sentence_idx") -> DataFrame:
    """Tag normalized article tokens; returns the input with a ``tag`` column."""
    tags = list(tags)
    featured = with_features(normalized, partition_keys, order_col, word_col, sentence_col)
    carry = [c for c in normalized.columns if c not in token_keys]
    sentence_keys = [*partition_keys, sentence_col] if sentence_col else partition_keys
    return score(featured, token_keys, weights, tags, weight_rows, default_tag, carry, sentence_keys, order_col)
