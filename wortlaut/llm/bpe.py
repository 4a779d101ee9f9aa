"""Byte-level BPE encoding and decoding of whole texts.

BPE merges bytes only inside pre-tokens, the matches of a split pattern.  A long text is cut
into overlapping chunks that tasks pre-tokenise on their own.  A chunk may begin inside a
pre-token, but soon its boundaries agree with those of the chunk before: from the first common
boundary on, both see the same pre-tokens.  There the chunks are stitched, and the pieces
between two stitches are encoded on their own.  Texts of one chunk need no stitching and are
encoded where they are read.
"""

from __future__ import annotations

import base64
import functools
import os

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.llm.words import map_texts

VOCABULARY = "byte_bpe_50k.tiktoken"
# What the public vocabulary was trained with: contractions, words, numbers, symbols, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 200_000
OVERLAP_CHARS = 2_000


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode_column(source: str, target: str, path: str):
    """Replace a text column by the token ids of each text."""
    def run(batches):
        encode = encoding(path).encode_ordinary
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = pa.array([encode(t or "") for t in batch.column(source).to_pylist()], pa.list_(pa.int32()))
                names = [n for n in batch.schema.names if n != source]
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [ids], names=[*names, target])
    return run


def boundaries(text: str) -> list[int]:
    """Ends of pre-tokens of ``text`` where it can be cut.

    Left out are ends that what follows ``text`` could move, and those behind a blank: how blanks
    are split depends on the next character, which the piece before the cut would not see.
    """
    return [m.end() for m in regex.finditer(SPLIT_PATTERN, text)
            if m.end() < len(text) and not text[m.end() - 1].isspace()]


def _chunk_boundaries(chunk_chars: int, overlap: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("chunk").to_pylist()
            edges = [[0, *boundaries(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([[e for e in x if e < overlap] for x in edges], pa.list_(pa.int32())),
                 pa.array([[e - chunk_chars for e in x if e >= chunk_chars] for x in edges], pa.list_(pa.int32()))],
                names=[*batch.schema.names, "head", "tail"])
    return run


def long_text_pieces(texts: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Cut texts into pieces that can be encoded on their own: ``row_key, piece_no, piece``.

    ``texts`` has a unique ``row_key`` and ``text``.  Where two chunks share no boundary in
    their overlap (a word longer than that, say), the rest of the text is one piece.
    """
    chunks = (texts.withColumn("at", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))))
              .select("row_key", "at", F.substring("text", F.col("at") * chunk_chars + 1,
                                                   F.lit(chunk_chars + overlap)).alias("chunk")))
    chunks = chunks.repartition("row_key", "at")
    edges = chunks.transform(map_texts, _chunk_boundaries(chunk_chars, overlap),
                              "row_key long, at int, chunk string, head array<int>, tail array<int>")
    order = Window.partitionBy("row_key").orderBy("at")
    begin = F.when(F.col("at") == 0, 0).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    stitched = (edges.withColumn("begin", begin)
                .withColumn("sound", F.min(F.col("begin").isNotNull()).over(order))
                .withColumn("begin", F.when(F.col("sound"), F.col("begin")).otherwise(0))
                .withColumn("next_sound", F.lead("sound").over(order))
                .withColumn("end", F.when(F.col("next_sound"), F.lead("begin").over(order) + chunk_chars)
                            .when(~F.col("next_sound"), chunk_chars).otherwise(chunk_chars + overlap))
                .withColumn("piece_no", F.sum(F.col("sound").cast("int")).over(order)))
    part = F.substring("chunk", F.col("begin") + 1, F.col("end") - F.col("begin"))
    return (stitched.groupBy("row_key", "piece_no")
            .agg(F.sort_array(F.collect_list(F.struct("at", part.alias("part")))).alias("parts"))
            .select("row_key", "piece_no", F.array_join("parts.part", "").alias("piece")))


def encode(docs: DataFrame, path: str | None = None, chunk_chars: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``; null texts have no tokens.

    Every row is encoded on its own, so repeated rows and repeated ids do no harm.
    """
    path = vocabulary_path(path)
    others = [c for c in docs.columns if c != "text"]
    short = docs.where(f"text is null or length(text) <= {chunk_chars}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    schema = f"{fields}, token_ids array<int>"
    in_place = short.select(*others, "text").transform(map_texts, _encode_column("text", "token_ids", path), schema)

    long = docs.where(f"length(text) > {chunk_chars}").withColumn(
        "row_key", F.xxhash64(*[F.col(c) for c in docs.columns]))
    pieces = long_text_pieces(long.select("row_key", "text").dropDuplicates(["row_key"]), chunk_chars, overlap)
    ids = pieces.transform(map_texts, _encode_column("piece", "ids", path), "row_key long, piece_no long, ids array<int>")
    joined = ids.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("piece_no", "ids"))).alias("all"))
    stitched = (long.select(*others, "row_key").join(joined, "row_key")
                .select(*others, F.flatten("all.ids").alias("token_ids")))
    return in_place.unionByName(stitched)


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of all ``token_ids`` in a row, in their place."""
    path = vocabulary_path(path)

    def run(batches):
        to_bytes = encoding(path).decode_bytes
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                names = [n for n in batch.schema.names if n != "token_ids"]
                raw = pa.array([to_bytes(i or []) for i in batch.column("token_ids").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [raw], names=[*names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "token_ids")
    return tokens.transform(map_texts, run, f"{fields}, decoded binary")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded bytes of every text."""
    tokens = encode(docs.select(F.col("doc_id").cast("long"), "text"), path)
    ids = tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        "token_ids")
    return decode(ids, path).select("doc_id", "n_tokens", "ids_sha256",
                                    F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token digests of every document with the default vocabulary."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
