"""Exact search against brute force; resharding by sizes, moves and slots."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from wortlaut.llm import sharding, topk


def brute_force(rows, queries, k):
    """Best k by score, then id, for each query."""
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in itertools.zip_longest(rows[q], v, fillvalue=0)), i) for i, v in rows.items() if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return out


def test_top_k_equals_brute_force_with_many_copies(spark):
    rng = np.random.default_rng(3)
    rows = {i: [int(x) for x in rng.integers(-300, 300, 6)] for i in range(1500)}
    rows |= {i: [100, 5, -7, 0, 0, 1] for i in range(1500, 2300)}  # a third of all rows are copies
    rows |= {9000: [], 9001: [2 ** 40, 1], 9002: [0] * 6}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<long>")
    got = topk.top_k(vectors.unionByName(vectors.limit(5)), F.col("vec_id") % 100 == 0, k=7, shard_rows=600)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, [i for i in rows if i % 100 == 0], 7))


def test_top_k_of_few_and_odd_vectors(spark):
    rows = [(0, [0.5, 1.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [1.0, -0.001])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    whole = vectors.select("vec_id", topk.whole_numbers("embedding").alias("vector"))
    assert [tuple(r) for r in topk.top_k(whole, F.col("vec_id") == 0).collect()] == [(0, 1, 5, 512 * 1024 - 2 * 1024)]
    assert topk.top_k(whole.limit(0), F.col("vec_id") == 0).count() == 0


def test_transfers_move_only_the_surplus():
    old, new = [50, 10, 0, 20, 40], [40, 40, 40, 0, 0]
    flow = sharding.transfers(old, new)
    assert [sum(r) for r in flow] == old and [sum(c) for c in zip(*flow)] == new
    stayed = sum(flow[i][i] for i in range(5))
    assert stayed == sum(min(a, b) for a, b in zip(old, new))


def test_resharding_evens_out_sizes(spark, tmp_path):
    # made-up rows: one old shard holds most of them; some texts repeat or are null
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, F.repeat(F.lit("é"), (F.col("id") % 90).cast("int"))).alias("text"),
                                    F.lit("clash").alias("slot"), F.lit("kept").alias("note"))
    old = F.when(F.col("doc_id") % 3 > 0, 0).otherwise(F.col("doc_id") % 7)
    written = sharding.reshard(docs, old, 5, str(tmp_path / "shards")).withColumn("size", sharding.text_bytes())
    shards = written.groupBy("shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(shards) == 5 and sum(s.n for s in shards) == 3000
    assert max(s.size for s in shards) - min(s.size for s in shards) < 0.01 * sum(s.size for s in shards)
    assert all(s.n == s.slots == s["last"] + 1 for s in shards)
    sizes = {r[0]: r[1] for r in written.groupBy("old_shard").sum("size").collect()}
    moved = written.where("shard <> old_shard").agg(F.sum("size")).first()[0]
    fair = sum(sizes.values()) / 5
    least = sum(max(0, size - (fair if i < 5 else 0)) for i, size in sizes.items())
    assert moved < 1.02 * least
    assert written.where("note = 'kept'").count() == 3000


def test_resharding_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.reshard(docs, F.lit(0), 4, str(tmp_path / "none")).count() == 0
