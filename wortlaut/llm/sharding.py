"""Resharding by minimum-cost flow: even out shards while moving as few bytes as possible.

Rows of each old shard are grouped into blocks by size class and hash; only the blocks' total
sizes are looked at.  A minimum-cost flow from old shard sizes to new capacities says how many
bytes each old shard keeps and how many it gives to which other shard.  Blocks are then cut
along these amounts.  Large texts come first and stay, so that the cuts fall between small ones
and shards come out nearly equal.  At last the rows are written, one folder per new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.session import scratch_path

BUCKETS = 512  # hash groups per old shard and size class; more of them suit tables beyond 100 TB


def text_bytes(text: str = "text") -> Column:
    """Bytes that a text takes in a shard: its UTF-8 bytes and a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def transfers(old_sizes: Sequence[int], capacities: Sequence[int]) -> list[list[int]]:
    """Bytes to move from each old to each new shard, staying where possible.

    Successive cheapest paths: keeping a byte in its shard costs nothing, moving it costs one,
    and a byte that was placed before may be placed anew.  Sizes and capacities have equal sums.
    """
    n, m = len(old_sizes), len(capacities)
    flow = [[0] * m for _ in range(n)]
    left, room = list(old_sizes), list(capacities)
    while any(left):
        far = float("inf")
        cost: list[float] = [0 if left[i] else far for i in range(n)] + [far] * m
        came: list[int] = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    step = 0 if i == j else 1
                    if cost[i] + step < cost[n + j]:
                        cost[n + j], came[n + j], changed = cost[i] + step, i, True
                    if flow[i][j] and cost[n + j] - step < cost[i]:
                        cost[i], came[i], changed = cost[n + j] - step, n + j, True
        node = n + min((j for j in range(m) if room[j]), key=lambda j: cost[n + j])
        path = [node]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[node - n], *(flow[b][a - n] for a, b in steps if a >= n)])
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[node - n] -= amount
    return flow


def _assign_blocks(blocks: list[tuple[int, int, int, int]], flow: list[list[int]]) -> list[tuple[int, int, int, int]]:
    """(old shard, size class, bucket, new shard) of each block, cut along the flow."""
    out, filled = [], {}
    for old, size_class, bucket, size in sorted(blocks, key=lambda b: (b[0], -b[1], b[2])):
        row = flow[old]
        order = sorted((j for j in range(len(row)) if row[j]), key=lambda j: (j != old, j))
        done = filled.get(old, 0)
        middle, target = done + size / 2, 0
        for target in order:
            middle -= row[target]
            if middle < 0:
                break
        out.append((old, size_class, bucket, target))
        filled[old] = done + size
    return out


def plan_shards(rows: DataFrame, n_shards: int, buckets: int = BUCKETS) -> DataFrame:
    """``rows`` with the new ``shard`` of each.

    ``rows`` has ``old_shard`` (0 or more), ``size`` in bytes and ``bucket_key``, a long that
    spreads the rows of a shard.  The driver sees one row per block: at most 64 size classes
    times ``buckets`` per old shard, however many rows there are.
    """
    keyed = (rows.withColumn("size_class", F.floor(F.log2("size")).cast("int"))
             .withColumn("bucket", F.pmod("bucket_key", F.lit(buckets)).cast("int")))
    block = ["old_shard", "size_class", "bucket"]
    blocks = [tuple(r) for r in keyed.groupBy(*block).agg(F.sum("size")).collect()]
    if not blocks:
        return keyed.drop("size_class").withColumn("shard", F.lit(0))
    old_sizes = [0] * max(n_shards, 1 + max(b[0] for b in blocks))
    for old, _, _, size in blocks:
        old_sizes[old] += size
    total = sum(old_sizes)
    capacities = [total * (i + 1) // n_shards - total * i // n_shards for i in range(n_shards)]
    assigned = rows.sparkSession.createDataFrame(
        _assign_blocks(blocks, transfers(old_sizes, capacities)), "old_shard int, size_class int, bucket int, shard int")
    return keyed.join(F.broadcast(assigned), block).drop("size_class")


def reshard(docs: DataFrame, old_shard: Column, n_shards: int, path: str) -> DataFrame:
    """Write ``docs`` to ``path`` in ``n_shards`` folders of nearly equal bytes; return them.

    The result has the columns of ``docs`` and ``old_shard``, ``shard`` and ``slot``, a gapless
    number within the shard.  Null texts take one byte.  Repeated rows are all kept.  Columns of
    ``docs`` with these names, or named ``size`` or ``bucket``, are replaced.
    """
    made = ["old_shard", "shard", "slot", "size", "bucket", "bucket_key"]
    rows = (docs.drop(*made).withColumn("old_shard", old_shard.cast("int")).withColumn("size", text_bytes())
            .withColumn("bucket_key", F.xxhash64("doc_id")))
    planned = plan_shards(rows, n_shards)
    group = ["shard", "old_shard", "bucket"]
    counts = planned.groupBy(*group).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("old_shard", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy(*group).orderBy("bucket_key", "doc_id", F.crc32("text"))
    result = (planned.withColumn("slot", F.row_number().over(order) - 1).join(F.broadcast(offsets), group)
              .withColumn("slot", F.col("slot") + F.col("offset")).drop("offset", "bucket", "bucket_key", "size"))
    result.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(result.schema).parquet(path)


def even_shards(spark, tables_dir: str, n_shards: int = 16) -> DataFrame:
    """Documents laid out by source, where large sources overfill their shards, evened out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(n_shards))
    written = reshard(docs, by_source, n_shards, scratch_path(spark, "shards"))
    return written.select(
        F.col("doc_id").cast("long"), text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
