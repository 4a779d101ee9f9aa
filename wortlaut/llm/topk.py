"""Exact top-k search by inner product with one KD-tree per shard.

Rows are dealt to shards of bounded size.  Each shard's tree splits at medians and keeps a
tight box around the vectors of each node.  The largest inner product that a query can reach
inside a box bounds all scores there, so a best-first search opens the most promising boxes
and stops once no box can beat the k-th best score so far.  All queries of a shard search it
first; then they go to the other shards, together with the k-th score that they already have.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortlaut.session import materialize

SHARD_ROWS = 20_000
LEAF_ROWS = 128


class BoxTree:
    """KD-tree over integer vectors for inner-product search."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Products of large values need whole numbers; small ones are exact as floats, too.
        largest = float(np.abs(vectors).max(initial=0)) if vectors.size else 0.0
        self.exact_below = 2.0 ** 53 / max(largest * max(vectors.shape[1], 1), 1.0)
        self.ids, self.vectors, self.nodes = ids, vectors, []
        self.order = np.arange(len(ids))
        if len(ids):
            self._build(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.floats = self.vectors.astype(np.float64)

    def _build(self, start: int, end: int) -> int:
        rows = self.order[start:end]
        inside = self.vectors[rows]
        low, high = inside.min(0), inside.max(0)
        node = len(self.nodes)
        self.nodes.append([low.astype(np.float64), high.astype(np.float64), int(self.ids[rows].min()), start, end, 0, 0])
        if end - start > LEAF_ROWS:
            axis = int((high.astype(np.float64) - low).argmax()) if vectors_have_width(low, high) else 0
            # equal values are split by id, so copies of one vector form small nodes, too
            self.order[start:end] = rows[np.lexsort((self.ids[rows], inside[:, axis]))]
            middle = (start + end) // 2
            self.nodes[node][5:] = self._build(start, middle), self._build(middle, end)
        return node

    def search(self, query: np.ndarray, k: int, own: int | None, worst: tuple | None) -> list[tuple[int, int]]:
        """The best (score, -id) pairs that beat ``worst``, the k-th pair known so far."""
        best: list[tuple[int, int]] = []
        if not self.nodes or not k:
            return best
        as_float = query.astype(np.float64)
        up, down = np.maximum(as_float, 0), np.minimum(as_float, 0)
        exact = float(np.abs(as_float).max(initial=0)) < self.exact_below

        def bound(node: int) -> tuple[float, int]:
            low, high, first = self.nodes[node][:3]
            top = float(up @ high + down @ low)
            return (top if exact else top + abs(top) * 1e-9 + 1), -first

        queue = [(-bound(0)[0], self.nodes[0][2], 0)]
        while queue:
            top, first, node = heapq.heappop(queue)
            if worst is not None and (-top, -first) < worst:
                continue
            _, _, _, start, end, left, right = self.nodes[node]
            if left:
                for child in (left, right):
                    value, negative_id = bound(child)
                    if worst is None or (value, negative_id) >= worst:
                        heapq.heappush(queue, (-value, -negative_id, child))
                continue
            scores = self.floats[start:end] @ as_float if exact else self.vectors[start:end] @ query
            picked = np.flatnonzero(scores >= worst[0]) if worst is not None else np.arange(end - start)
            for i in picked:
                pair = int(scores[i]), -int(self.ids[start + i])
                if -pair[1] == own or (worst is not None and pair <= worst):
                    continue
                if len(best) < k:
                    heapq.heappush(best, pair)
                else:
                    heapq.heappushpop(best, pair)
                if len(best) == k:
                    worst = max(worst, best[0]) if worst is not None else best[0]
        return best


def vectors_have_width(low: np.ndarray, high: np.ndarray) -> bool:
    return len(low) > 0 and bool((high > low).any())


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _search_shard(k: int):
    """Search one shard (the left side) for all queries sent to it (the right side)."""
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table, queries: pa.Table) -> pa.Table:
        vectors, asked = rows.column("vector").to_pylist(), queries.column("asked").to_pylist()
        width = max(map(len, [*vectors, *asked, []]))
        tree = BoxTree(np.array(rows.column("vec_id").to_pylist(), dtype=np.int64), _matrix(vectors, width))
        out: list[tuple[int, int, int]] = []
        for query, vector, score, vec_id in zip(queries.column("query_id").to_pylist(), _matrix(asked, width),
                                                queries.column("worst_score").to_pylist(),
                                                queries.column("worst_id").to_pylist()):
            worst = None if score is None else (score, -vec_id)
            out += [(query, -i, s) for s, i in tree.search(vector, k, query, worst)]
        ids, found, scores = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(scores, pa.int64())})
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself left out.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers).  Returns ``query_id,
    rank, vec_id, score``; equal scores go to the smaller id.  Vectors that are null or hold
    nulls take no part; shorter vectors count as filled up with zeros; repeated rows count
    once.  Fewer than ``k`` other rows give fewer results.
    """
    usable = (vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
              .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    stored = materialize(usable.withColumn("is_query", is_query), "vectors")
    shards = max(1, math.ceil(stored.count() / shard_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = stored.select(shard.alias("shard"), "vec_id", "vector")
    queries = stored.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), shard.alias("home"))
    schema = "query_id long, vec_id long, score long"

    def searched(asked: DataFrame) -> DataFrame:
        return rows.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(_search_shard(k), schema)

    none = F.lit(None).cast("long")
    first = materialize(searched(queries.select(
        F.col("home").alias("shard"), "query_id", "asked", none.alias("worst_score"), none.alias("worst_id"))), "home-hits")
    kth = (first.groupBy("query_id").agg(F.count("*").alias("n"), F.min(F.struct("score", -F.col("vec_id"))).alias("last"))
           .where(F.col("n") == k).select("query_id", F.col("last.score").alias("worst_score"),
                                          (-F.col("last.col2")).alias("worst_id")))
    elsewhere = (queries.join(kth, "query_id", "left")
                 .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "home",
                         "query_id", "asked", "worst_score", "worst_id").where("shard <> home"))
    found = first if shards == 1 else first.unionByName(searched(elsewhere.drop("home")))
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct("score", (-F.col("vec_id")).alias("negative_id"))), asc=False), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), (-F.col("hit.negative_id")).alias("vec_id"), F.col("hit.score").alias("score"))


def whole_numbers(embedding: str) -> Column:
    """floor(1024 x) of each component; null if any component is null or not finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * 1024).cast("long")))


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors.select(F.col("vec_id").cast("long"), whole_numbers("embedding").alias("vector")),
                 F.col("vec_id") % 100 == 0)
