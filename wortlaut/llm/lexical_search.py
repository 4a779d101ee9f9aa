"""Ranked lexical search with upper bounds from hashed max-sketches.

A term's *impact* on a document grows with its occurrences and falls with the document's length.
Each document's impacts fold into a sketch of fixed width: every term hashes to a coordinate,
which keeps the largest impact that falls on it.  A query's term weights times the sketch can
then never be less than the document's true score.  One matrix product gives these bounds for all
queries and a batch of documents.  Documents are scored exactly by descending bound, until no
bound reaches the score of the k-th best document so far.

The score is the usual one of ranked retrieval (saturated occurrences, normalised length, rare
terms weigh more) in whole numbers, so it is the same wherever it is computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.llm.words import Codebook, map_texts
from wortlaut.session import materialize

BEST = 50
WIDTH = 1024  # coordinates of a sketch
QUERIES_AT_ONCE = 1000  # each block of queries is one more pass over the documents
SEED_SHARE = 64  # every so manieth document is searched first, for scores to beat

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are
# lower-cased.  Other ASCII characters become blanks, which works on UTF-8 bytes as they stand.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or b"").translate(_FOLD).split()


@dataclass(frozen=True)
class Corpus:
    """Counts over all documents that scores depend on."""
    documents: int  # with at least one term
    terms: int  # with repeats


def weight(corpus: Corpus, holding: int) -> int:
    """Weight of a term that ``holding`` documents hold."""
    return math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * holding + 1)))


def impacts(corpus: Corpus, occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Impact of terms that occur so often in documents of so many terms."""
    length = 50 + 50 * sizes * corpus.documents // max(corpus.terms, 1)
    return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * length)


def _count_terms(wanted: dict[bytes, int]):
    """For each partition: documents and terms (as terms -1 and -2), and documents holding each wanted term."""
    def run(batches):
        holding, documents, terms = np.zeros(len(wanted), dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = terms_of(text)
                documents += bool(found)
                terms += len(found)
                for term in wanted.keys() & set(found):
                    holding[wanted[term]] += 1
        yield pa.RecordBatch.from_pydict({"term": pa.array([-1, -2, *range(len(wanted))], pa.int32()),
                                          "n": pa.array([documents, terms, *holding], pa.int64())})
    return run


class _Batch:
    """Sketches and exact impacts of some documents."""

    def __init__(self, texts: list[bytes | None], book: Codebook, n_wanted: int, corpus: Corpus, width: int):
        found = [book.codes(terms_of(text)) for text in texts]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        row = np.repeat(np.arange(len(found)), sizes)
        pairs, occurrences = np.unique(row << 40 | np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
        row, term = pairs >> 40, pairs & (1 << 40) - 1
        values = impacts(corpus, occurrences, sizes[row])
        self.sketches = np.zeros((len(found), width))
        np.maximum.at(self.sketches, (row, term % width), values)
        wanted = term < n_wanted
        # a last pair that no search goes beyond
        self.pairs = np.append(pairs[wanted], np.iinfo(np.int64).max)
        self.values = np.append(values[wanted], 0)

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for one query."""
        asked = rows[:, None] << 40 | terms
        at = np.searchsorted(self.pairs, asked)
        return np.where(self.pairs[at] == asked, self.values[at], 0) @ weights


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], wanted: dict[bytes, int], corpus: Corpus, k: int,
            width: int, to_beat: dict[int, int]):
    """The best documents of a partition for each query, none of them below the score to beat."""
    def run(batches):
        lookup = np.zeros((width, len(queries)))
        for q, (_, terms, weights) in enumerate(queries):
            np.add.at(lookup[:, q], terms % width, weights)
        # wanted terms keep their numbers, others get the next free one
        others = iter(range(len(wanted), 1 << 40))
        book = Codebook(lambda term: wanted[term] if term in wanted else next(others), np.int64)
        least = np.array([to_beat.get(item, 1) for item, _, _ in queries])
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # scores, documents
        for batch in batches:
            texts = _Batch(batch.column("text").cast(pa.binary()).to_pylist(), book, len(wanted), corpus, width)
            doc_ids = batch.column("doc_id").to_numpy()
            bounds = texts.sketches @ lookup
            for q in np.flatnonzero(bounds.max(0, initial=0) >= least):
                _, terms, weights = queries[q]
                rows = np.flatnonzero(bounds[:, q] >= least[q])
                rows = rows[np.argsort(-bounds[rows, q], kind="stable")]
                start, step = 0, k
                while start < len(rows) and bounds[rows[start], q] >= least[q]:
                    some = rows[start:start + step]
                    scores = np.concatenate([best[q][0], texts.scores(some, terms, weights)])
                    documents = np.concatenate([best[q][1], doc_ids[some]])
                    kept = np.lexsort((documents, -scores))[:k]
                    kept = kept[scores[kept] >= least[q]]
                    best[q] = scores[kept], documents[kept]
                    if len(kept) == k:
                        least[q] = scores[kept[-1]]
                    start, step = start + step, 2 * step
        for (item, _, _), (scores, documents) in zip(queries, best):
            if len(scores):
                yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(scores), pa.int64()),
                                                  "doc_id": pa.array(documents, pa.int64()), "score": pa.array(scores, pa.int64())})
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = BEST, width: int = WIDTH) -> DataFrame:
    """The ``k`` best documents for each item's text: ``item_id, rank, doc_id, score``.

    Whole texts count.  Only scores above 0 are listed, and equal ones go to the smaller
    ``doc_id``.  Null texts have no terms.  Rows without a ``doc_id`` count in the statistics but
    are not listed; repeated ones are listed each.  Items with one ``item_id`` count as one with
    the terms of all.

    Items are searched in blocks, so that what a task has to know about them is bounded.
    """
    numbered = materialize(items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text"), "search-items")
    blocks = max(1, math.ceil(numbered.count() / QUERIES_AT_ONCE))
    found = [_search_block(docs, numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k, width)
             for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search_block(docs: DataFrame, items: DataFrame, k: int, width: int) -> DataFrame:
    asked: dict[int, set[bytes]] = {}
    for row in items.collect():
        asked.setdefault(row.item_id, set()).update(terms_of(row.text.encode()))
    wanted = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counted = {row.term: row.n for row in docs.select("text").transform(
        map_texts, _count_terms(wanted), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    corpus = Corpus(counted.get(-1, 0), counted.get(-2, 0))
    queries = []
    for item, terms in sorted(asked.items()):
        places = np.array(sorted(wanted[t] for t in terms), dtype=np.int64)
        queries.append((item, places, np.array([weight(corpus, counted.get(int(p), 0)) for p in places], dtype=np.int64)))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "item_id long, doc_id long, score long"
    # The k-th best score of some documents is one that the k best of all must reach.  With it,
    # tasks return few documents that others outdo.
    seeds = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SEED_SHARE)) == 0)
    first = _ranked(seeds.transform(map_texts, _search(queries, wanted, corpus, k, width, {}), schema), k)
    to_beat = {row.item_id: row.score for row in first.where(F.col("rank") == k).collect()}
    found = texts.transform(map_texts, _search(queries, wanted, corpus, k, width, to_beat), schema)
    return _ranked(found, k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
