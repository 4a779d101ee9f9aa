"""Near duplicates: all documents whose word shingles have a Jaccard similarity of 0.8 or more.

1. Every text becomes a set of five-word shingles.  Texts with one and the same set form a
   copy group, and only one of them goes on.
2. MinHash bands put sets that may be similar into common buckets; chains of buckets form
   candidate groups.
3. Inside a candidate group, sets meet by size class, in blocks: similar sets differ by one
   class at most.  For each pair, MinHash values are compared a few at a time, and the pair is
   dropped once the posterior probability of reaching the threshold falls below a tolerance.
   The rest is verified exactly on the shingle sets.
4. Tasks return how many partners each set has and which sets hang together, never the pairs.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.llm.words import Codebook, column_rows, map_texts, shingle_set, word_code
from wortlaut.operators.joins import join_small
from wortlaut.session import ROW_KEY, materialize, with_row_key

THRESHOLD = 0.8
BANDS, BAND_HASHES = 48, 7  # a pair at the threshold is missed once in 80,000 times
COMPARED, STEP = 128, 32  # MinHash values compared per pair, and how many at a time
TOLERANCE = 1e-6
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 20  # mean size of a block: whichever is reached first
ALONE, LEFT, RIGHT = 0, 1, 2  # part of a block in its cell

_RANDOM = np.random.default_rng(20_240_501)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)


def min_hashes(shingles: np.ndarray, count: int = BANDS * BAND_HASHES) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty(count, dtype=np.uint32)
    for i in range(0, count, 16):
        end = min(i + 16, count)
        out[i:end] = ((values ^ _SHIFTS[i:end, None]) * _FACTORS[i:end, None]).min(1)
    return out


@functools.lru_cache
def fewest_matches(threshold: float, compared: int, tolerance: float) -> int:
    """Fewest equal values of ``compared`` that leave a pair a chance to reach the threshold.

    With every similarity equally likely beforehand, it is beta distributed after m matches,
    and P(similarity >= threshold) is a binomial sum.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            return m
    return compared


def _sketches(batches):
    book = Codebook(word_code)
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            ids, sizes, keys, bands = [], [], [], []
            for doc_id, text in column_rows([whole.slice(start, 1000)], "doc_id", "text"):
                shingles = shingle_set(book.codes((text or "").split()))
                ids.append(doc_id)
                sizes.append(len(shingles))
                if not len(shingles):  # alike to nothing, not even to another empty text
                    keys.append(f"{doc_id}".encode())
                    bands.append([])
                    continue
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = min_hashes(shingles).reshape(BANDS, BAND_HASHES)
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) - (1 << 63) for i, r in enumerate(rows)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int32()), "set_key": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})


def _sets(batches):
    book = Codebook(word_code)
    for doc_id, text in column_rows(batches, "doc_id", "text"):
        shingles = shingle_set(book.codes((text or "").split()))
        yield pa.RecordBatch.from_pydict({
            "set_id": pa.array([doc_id], pa.int64()), "shingles": pa.array([shingles.tobytes()], pa.binary()),
            "hashes": pa.array([min_hashes(shingles, COMPARED).tobytes()], pa.binary())})


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` of an undirected graph of ``a, b`` pairs; the root is the smallest node.

    Alternates two steps until nothing changes: link all larger neighbours of a node to its
    smallest one, then all smaller ones.  Both keep the graph connected and end in stars.
    """
    def linked(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        met = both.join(lowest, "a")
        if larger:
            out = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = met.select(F.explode(F.array(F.struct(F.col("a"), F.col("low")),
                                               F.struct(F.col("b").alias("a"), F.col("low")))).alias("e")).select(
                F.col("e.a").alias("a"), F.col("e.low").alias("b"))
        return out.where("a <> b").distinct()

    now = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "edges")
    state = None
    while True:
        now = materialize(linked(linked(now, True), False), "edges")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = after


def _compare_cell(threshold: float):
    """Links inside one block of sets, or between two blocks."""
    def run(table: pa.Table) -> pa.Table:
        _, once = np.unique(table.column("set_id").to_numpy(), return_index=True)  # repeated rows
        table = table.take(pa.array(once))
        ids = np.array(table.column("set_id").to_pylist(), dtype=np.int64)
        copies = np.array(table.column("copies").to_pylist(), dtype=np.int64)
        side = np.array(table.column("side").to_pylist(), dtype=np.int64)
        raw = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        hashes = np.array([np.frombuffer(h, dtype=np.uint32) for h in table.column("hashes").to_pylist()])
        sizes = np.array([len(s) for s in raw])
        words, flat = np.unique(np.concatenate(raw), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        links, root = np.zeros(len(ids), dtype=np.int64), list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        marked = np.zeros(len(words), dtype=bool)
        for i in np.flatnonzero(side < RIGHT):
            others = np.arange(i + 1, len(ids)) if side[i] == ALONE else np.flatnonzero(side == RIGHT)
            equal = np.zeros(len(others), dtype=np.int64)
            for step in range(0, COMPARED, STEP):
                equal += (hashes[others, step:step + STEP] == hashes[i, step:step + STEP]).sum(1)
                alive = equal >= fewest_matches(threshold, step + STEP, TOLERANCE)
                others, equal = others[alive], equal[alive]
            if not len(others):
                continue
            marked[flat[starts[i]:starts[i + 1]]] = True
            common = np.array([np.count_nonzero(marked[flat[starts[j]:starts[j + 1]]]) for j in others])
            marked[flat[starts[i]:starts[i + 1]]] = False
            for j in others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]:
                links[i] += copies[j]
                links[j] += copies[i]
                a, b = find(i), find(int(j))
                if a != b:
                    root[max(a, b)] = min(a, b)
        met = np.flatnonzero(links)
        return pa.table({"set_id": pa.array(ids[met], pa.int64()), "links": pa.array(links[met], pa.int64()),
                         "linked_to": pa.array([ids[find(int(i))] for i in met], pa.int64())})
    return run


def _cells(sets: DataFrame, threshold: float) -> DataFrame:
    """One row per set (``component, size, set_id``) and cell in which it meets others.

    A cell is one block of a size class, or a pair of blocks of the same or neighbouring
    classes.  Large candidate groups thus spread over many small cells.
    """
    classed = sets.withColumn("size_class", F.floor(F.log("size") / -math.log(threshold) + 1e-9).cast("int"))
    counts = classed.groupBy("component", "size_class").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    by_class = Window.partitionBy("component").orderBy("size_class")
    for name, step in (("above", 1), ("below", -1)):
        counts = counts.withColumn(name, F.coalesce(F.sum("blocks").over(by_class.rangeBetween(step, step)), F.lit(0)))

    mine, size_class = F.col("block"), F.col("size_class")

    def cells(blocks: str, of_block) -> F.Column:
        numbers = F.filter(F.sequence(F.lit(0), F.col(blocks).cast("int")), lambda b: b < F.col(blocks))
        return F.transform(numbers, of_block)

    def cell(lower_class, step: int, left, right, side) -> F.Column:
        return F.struct(lower_class.alias("class"), F.lit(step).alias("step"), left.alias("left"),
                        right.alias("right"), side.alias("side"))

    met = F.concat(
        cells("blocks", lambda b: cell(size_class, 0, F.least(mine, b), F.greatest(mine, b),
                                       F.when(mine == b, ALONE).when(mine < b, LEFT).otherwise(RIGHT))),
        cells("above", lambda b: cell(size_class, 1, mine, b, F.lit(LEFT))),
        cells("below", lambda b: cell(size_class - 1, 1, b, mine, F.lit(RIGHT))))
    return (classed.join(counts, ["component", "size_class"])
            .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
            .select("component", "set_id", F.explode(met).alias("cell"))
            .select("component", "set_id", "cell.*"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents with a similarity of ``threshold`` or more, exact
    copies among them.  Chains of links form a class, named by its smallest ``doc_id``.

    Case and white space don't count.  A text of one to four words is one shingle.  Null and
    empty texts have no links and are classes of their own, repeated rows count as copies, and
    rows without a ``doc_id`` are left out.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.transform(
        map_texts, _sketches, "doc_id long, size int, set_key binary, bands array<long>"), "sketches")
    sets = materialize(sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.min_by("bands", "doc_id").alias("bands")), "shingle-sets")

    buckets = sets.select("set_id", F.explode("bands").alias("bucket"))
    met = buckets.select(F.col("set_id").alias("a"), F.min("set_id").over(Window.partitionBy("bucket")).alias("b"))
    grouped = components(met).select(F.col("node").alias("set_id"), F.col("root").alias("component"))
    candidates = materialize(sets.select("set_id", "copies", "size").join(grouped, "set_id"), "candidates")
    wanted = candidates.select(F.col("set_id").alias("doc_id"))
    shingles = materialize(join_small(texts, wanted, "doc_id", "left_semi", candidates.count()).transform(
        map_texts, _sets, "set_id long, shingles binary, hashes binary"), "candidate-shingles")

    cells = _cells(candidates, threshold).join(candidates.select("set_id", "copies"), "set_id").join(shingles, "set_id")
    found = materialize(cells.groupBy("component", "class", "step", "left", "right").applyInArrow(
        _compare_cell(threshold), "set_id long, links long, linked_to long"), "links")
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("set_id").alias("a"), F.col("linked_to").alias("b")))
    known = (sets.select("set_key", "set_id", "copies").join(links, "set_id", "left")
             .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("set_key", F.coalesce("root", "set_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (sketches.select("doc_id", "set_key").join(materialize(known, "classes"), "set_key")
            .select("doc_id", "class_id", "n_links"))


def keep_one_per_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near duplicates of another: each class keeps its smallest id.

    Rows are told apart whatever their ids: of repeated rows one stays, and rows without a
    ``doc_id`` stay only if no row of their class has one.
    """
    rows = with_row_key(docs)
    classes = near_duplicates(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), threshold).where("n_links > 0")
    members = materialize(classes.select(F.col("doc_id").alias(ROW_KEY), "class_id").join(
        rows.select(ROW_KEY, "doc_id"), ROW_KEY), "class-members")
    kept = members.groupBy("class_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW_KEY)).alias("first")).select(f"first.{ROW_KEY}")
    extra = materialize(members.select(ROW_KEY).join(kept, ROW_KEY, "left_anti"), "extra-rows")
    return join_small(rows, extra, ROW_KEY, "left_anti", extra.count()).select(*docs.columns)


def document_classes(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
