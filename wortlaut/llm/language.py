"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word can be
cut into pieces in many ways; its probability is the sum over all of them, which a forward
pass along the word adds up.  Pieces never cross words, so a text's log probability is the
sum over its words, and each distinct word needs one pass only.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wortlaut.llm.quality import held_out
from wortlaut.llm.words import column_rows, hashed_sample, map_texts

TRAINING_ROWS = 2_000
PIECE_BYTES = 6  # longest piece; keys hold up to 8 bytes
WORD_BYTES = 24  # longer words are scored in parts of this length
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: np.ndarray  # sorted 64-bit piece keys
    chances: np.ndarray  # pieces + 1 rows (the last is for no piece), one column per language


def read_pieces(path: str) -> np.ndarray:
    """Keys of the lower-case letter pieces of a rank file, and of every single byte."""
    pieces = {bytes([b]) for b in range(1, 256)}
    with open(path, "rb") as lines:
        for line in lines:
            piece = base64.b64decode(line.split()[0])
            text = piece.decode("utf-8", "ignore").strip()
            if len(piece) <= PIECE_BYTES and text.isalpha() and text == text.lower():
                pieces.add(piece)
    return np.unique(np.array([int.from_bytes(p, "big") for p in pieces], dtype=np.uint64))


def letters(word: str) -> str:
    """The word in lower case without anything that isn't a letter."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def word_parts(word: str) -> list[bytes]:
    """A blank and the word as bytes, in parts that the forward pass takes."""
    raw = b" " + word.encode("utf-8", "replace")
    return [raw] if len(raw) <= WORD_BYTES else [raw[i:i + WORD_BYTES] for i in range(0, len(raw), WORD_BYTES)]


class _Lattice:
    """All ways to cut parts into pieces.

    Parts are held longest first, so that those with a byte at some place come first.
    """

    def __init__(self, parts: list[bytes], pieces: np.ndarray):
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        flat = np.frombuffer(b"".join([p.ljust(WORD_BYTES, b"\0") for p in parts]), dtype=np.uint8)
        table = flat.reshape(-1, WORD_BYTES)[self.order].T.astype(np.uint64)
        self.edges = []  # end, length, and for each part that is so long the piece there
        for end in range(1, int(self.sizes[0]) + 1 if len(parts) else 0):
            live = int(np.searchsorted(-self.sizes, -end, side="right"))
            key = np.zeros(live, dtype=np.uint64)
            for size in range(1, min(end, PIECE_BYTES) + 1):
                key += table[end - size, :live] << np.uint64(8 * (size - 1))
                at = np.minimum(np.searchsorted(pieces, key), len(pieces) - 1)
                self.edges.append((end, size, np.where(pieces[at] == key, at, len(pieces))))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of every prefix: (end, part, language)."""
        sums = np.zeros((WORD_BYTES + 1, len(self.sizes), chances.shape[1]))
        sums[0] = 1
        for end, size, ids in self.edges:
            sums[end, :len(ids)] += sums[end - size, :len(ids)] * chances[ids]
        return sums

    def totals(self, sums: np.ndarray) -> np.ndarray:
        return sums[self.sizes, np.arange(len(self.sizes))]


def _part_logs(parts: list[bytes], model: LanguageModel, at_once: int = 50_000) -> np.ndarray:
    """Log probability of each part in each language."""
    logs = np.zeros((len(parts), len(model.languages)))
    for i in range(0, len(parts), at_once):
        lattice = _Lattice(parts[i:i + at_once], model.pieces)
        logs[i + lattice.order] = np.log(np.maximum(lattice.totals(lattice.forward(model.chances)), 1e-300))
    return logs


def _expected_counts(lattice: _Lattice, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations by their probability."""
    ahead = lattice.forward(chances)
    after = np.zeros_like(ahead)
    after[lattice.sizes, np.arange(len(lattice.sizes))] = 1
    for end, size, ids in reversed(lattice.edges):
        after[end - size, :len(ids)] += after[end, :len(ids)] * chances[ids]
    weight = counts[lattice.order] / np.maximum(lattice.totals(ahead), 1e-300)
    used = np.zeros_like(chances)
    for end, size, ids in lattice.edges:
        n = len(ids)
        share = ahead[end - size, :n] * chances[ids] * after[end, :n] * weight[:n]
        for k in range(chances.shape[1]):
            used[:, k] += np.bincount(ids, share[:, k], len(used))
    return used


def _count_words(batches):
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            for word in (text or "").split():
                key = lang, letters(word)
                counts[key] = counts.get(key, 0) + 1
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in counts], pa.string()),
            "word": pa.array([k[1] for k in counts], pa.string()),
            "n": pa.array(list(counts.values()), pa.int64())})


def fit(docs: DataFrame, vocabulary: str | None = None, rows: int = TRAINING_ROWS, rounds: int = 4) -> LanguageModel:
    """Learn piece probabilities by expectation maximisation.

    Learns from at most ``rows`` texts with a ``lang``, chosen by the hash of their id.
    ``vocabulary`` is a rank file; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    labelled = docs.where("lang is not null and doc_id is not null and text is not null")
    chosen = hashed_sample(labelled.select("doc_id"), "doc_id", rows)
    counted = (labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi")
               .select("text", "lang").transform(map_texts, _count_words, "lang string, word string, n long")
               .where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces) + 1, 0)))
    place = {lang: i for i, lang in enumerate(languages)}
    parts: dict[bytes, np.ndarray] = {}
    for lang, word, n in zip(counted["lang"], counted["word"], counted["n"]):
        for part in word_parts(word):
            parts.setdefault(part, np.zeros(len(languages)))[place[lang]] += n
    names, counts = list(parts), np.array(list(parts.values()))
    chances = np.ones((len(pieces) + 1, len(languages)))
    chances[-1] = 0
    chances /= chances.sum(0)
    for _ in range(rounds):
        used = np.zeros_like(chances)
        for i in range(0, len(names), 50_000):
            used += _expected_counts(_Lattice(names[i:i + 50_000], pieces), counts[i:i + 50_000], chances)
        used[:-1] += 0.05  # pieces not seen in a language stay possible
        chances = used / used.sum(0)
        chances[-1] = 0
    return LanguageModel(languages, pieces, chances)


class _WordScores:
    """Log probability of words in each language, each distinct word computed once."""

    def __init__(self, model: LanguageModel, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.clear()

    def clear(self) -> None:
        self.place = {"": 0}
        self.scores = np.zeros((1, len(self.model.languages)))

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log probabilities, and how many words with letters each text has."""
        if len(self.place) > self.limit:
            self.clear()
        split = [(t or "").split() for t in texts]
        new = list(set().union(*split).difference(self.place))
        if new:
            parts: dict[bytes, int] = {}
            rows, joined = [], []
            for word in new:
                bare = letters(word)
                at = [parts.setdefault(p, len(parts)) for p in word_parts(bare)] if bare else []
                if len(at) > 1:
                    joined.append((len(rows), at))
                rows.append(at[0] if at else -1)
            logs = np.vstack([_part_logs(list(parts), self.model), np.zeros(self.scores.shape[1])])
            scores = logs[rows]
            for row, at in joined:
                scores[row] = logs[at].sum(0)
            known = len(self.scores)
            self.place.update(zip(new, (known + i if row >= 0 else 0 for i, row in enumerate(rows))))
            self.scores = np.vstack([self.scores, scores])
        sums, sizes = np.zeros((len(texts), self.scores.shape[1])), np.zeros(len(texts), dtype=int)
        for i, words in enumerate(split):
            at = np.fromiter(map(self.place.__getitem__, words), dtype=np.int64, count=len(words))
            sums[i], sizes[i] = self.scores[at].sum(0), np.count_nonzero(at)
        return sums, sizes


def identify(docs: DataFrame, model: LanguageModel, texts_at_once: int = 1000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior probability) for each row.

    The whole text counts.  Texts that are null or have no letter are ``und`` with score 0, as
    are all texts if the model knows no language; equal scores go to the first language name.
    """
    def run(batches):
        words = _WordScores(model)
        for whole in batches:
            for start in range(0, whole.num_rows, texts_at_once):
                batch = whole.slice(start, texts_at_once)
                sums, sizes = words.of(batch.column("text").to_pylist())
                if model.languages:
                    best = sums.argmax(1)
                    posterior = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                known = [bool(n) and bool(model.languages) for n in sizes]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"),
                     pa.array([model.languages[best[i]] if k else UNDETERMINED for i, k in enumerate(known)], pa.string()),
                     pa.array([float(posterior[i]) if k else 0.0 for i, k in enumerate(known)], pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_texts, run, "doc_id long, lang_pred string, score double")


def document_language(spark, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify(docs, fit(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
