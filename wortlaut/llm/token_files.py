"""Token ids in compact files: canonical Huffman codes of limited length, decoded by table.

Frequent ids get short codes, learned from the counts of all ids.  The files hold *segments*,
runs of whole documents in the order of their ids.  A segment is one stream of bits with a
checkpoint, the offset of a bit, for every 1,024 ids.  Decoding can start at each checkpoint,
so the blocks between them are decoded side by side, one id of every block at a time.

A folder of token files has two tables: ``code`` (``id``, ``bits``), from which the canonical
codes follow, and ``segments``.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wortlaut.llm.words import Codebook, map_texts
from wortlaut.session import ROW_KEY, materialize, scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1  # closes each document
LONGEST_CODE = 18  # bits; the decoding table has two to the power of this many entries
BLOCK_IDS = 1024
SEGMENT_IDS = 1 << 20
ID_TYPE = "<u2"  # of ids on their way to the files; the default vocabulary has less than 65,536
WORDS_KEPT = 600_000  # words and pieces of words that a task remembers
# Words of these characters can be cut into pieces without the tokenizer's costly preparation:
# visible ASCII and the letters of Western and Central Europe.  The pieces are its own.
_LETTERS = "a-zß-öø-įı-ž"
_COMMON_WORD = re.compile("[!-~À-ÖØ-öø-įı-ž]*")
_WORD_PIECE = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[^0-9{_LETTERS}]+")
SEGMENT_SCHEMA = ("part int, ids_before long, n_ids long, doc_ids array<long>, doc_sizes array<int>, "
                  "checkpoints array<long>, bits binary")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of single words as bytes, each distinct word encoded once and remembered."""

    def __init__(self, path: str, id_type: str):
        self.tokenizer, self.id_type = Tokenizer.from_file(path), id_type
        self.tokenizer.encode_special_tokens = True
        self.byte_letters = _byte_letters()
        self.pieces = Codebook(self._encode_piece, limit=WORDS_KEPT)
        self.words = Codebook(self._encode_word, limit=WORDS_KEPT)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.id_type).tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_letters)
        return self._bytes([token.id for token in self.tokenizer.model.tokenize(written)])

    def _encode_word(self, word: str) -> bytes:
        if _COMMON_WORD.fullmatch(word):
            return b"".join(map(self.pieces.__getitem__, _WORD_PIECE.findall(word.lower())))
        return self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def encode_words(docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID, id_type: str = ID_TYPE) -> DataFrame:
    """``doc_id, ids`` for each row: the ids of the whole text and ``end_id``, as ``id_type``.

    ``vocabulary`` is a tokenizer file of the same kind as the default one in ``TOKENIZER_DIR``:
    lower case, and no piece crosses a blank.  Names of special tokens inside a text are ordinary
    text.  A null or empty text has the end id only.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def run(batches):
        encoder = WordEncoder(path, id_type)
        end = np.array([end_id], dtype=id_type).tobytes()
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_texts, run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame, id_type: str = ID_TYPE) -> tuple[np.ndarray, np.ndarray]:
    """All ids that occur, ascending, and how often; as many as the vocabulary has at most."""
    def run(batches):
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype=id_type), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    counted = (tokens.select("ids").transform(map_texts, run, "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id"))
    return counted["id"].to_numpy(dtype=np.int64), counted["n"].to_numpy(dtype=np.int64)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code: the shortest total with no code over ``longest`` bits.

    Package-merge: each level pairs up the items of the level before and merges the pairs with
    the symbols; how many levels choose a symbol is its length.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    longest = max(longest, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    weights = items = counts[order]
    is_symbol = [np.ones(n, dtype=bool)]
    for _ in range(longest - 1):
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        is_symbol.append(rank < n)
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for symbols in reversed(is_symbol):
        chosen = int(symbols[:taken].sum())
        lengths[:chosen] += 1
        taken = 2 * (taken - chosen)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class HuffmanCode:
    """Canonical code of the symbols ``ids`` with the given lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order], lengths[order]
        self.width = int(self.lengths.max(initial=1))
        self.spans = 1 << (self.width - self.lengths)  # entries of the decoding table for each symbol

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Length and code of every id; codes stand at the upper end of 64 bits."""
        size = int(self.ids.max(initial=0)) + 1
        lengths, codes = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.uint64)
        lengths[self.ids] = self.lengths
        codes[self.ids] = (np.cumsum(self.spans) - self.spans).astype(np.uint64) << np.uint64(64 - self.width)
        return lengths, codes

    def decoder(self) -> np.ndarray:
        """For every run of ``width`` bits the id it begins with, times 32, plus the code's length."""
        table = np.zeros(1 << self.width, dtype=np.int64)
        table[:self.spans.sum()] = np.repeat(self.ids << 5 | self.lengths, self.spans)
        return table


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as a stream of bits, and the offset of the first bit of every block."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    word, shift = begins >> 6, begins & 63
    stream = np.zeros((int(ends[-1]) >> 6) + 2, dtype=np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))  # the first code that begins in each word
    stream[word[first]] = np.bitwise_or.reduceat(codes[ids] >> shift.astype(np.uint64), first)
    over = np.flatnonzero(shift + sizes > 64)
    stream[word[over] + 1] |= codes[ids[over]] << (64 - shift[over]).astype(np.uint64)
    return stream.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], begins[::BLOCK_IDS]


def unpack(bits: bytes, checkpoints: np.ndarray, n_ids: int, table: np.ndarray) -> np.ndarray:
    """The ids of a stream, one of each block at a time."""
    width = len(table).bit_length() - 1
    # the last block may be short, and is read on into zeros
    raw = np.frombuffer(bits + bytes(BLOCK_IDS * width // 8 + 8), dtype=np.uint8).astype(np.int64)
    four = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at = np.array(checkpoints, dtype=np.int64)
    out = np.empty((BLOCK_IDS, len(at)), dtype="<u4")
    for row in out:
        found = table[four[at >> 3] >> (32 - width - (at & 7)) & (len(table) - 1)]
        row[:] = found >> 5
        at += found & 31
    return out.T.reshape(-1)[:n_ids]


def _segments(code: HuffmanCode, id_type: str):
    """Segments of one sorted partition."""
    def segment(part: int, before: int, docs: list[tuple]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(i for _, i in docs), dtype=id_type)
        bits, checkpoints = pack(ids, *encoder) if len(ids) else (b"", np.empty(0, np.int64))
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "ids_before": pa.array([before], pa.int64()),
            "n_ids": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([[d for d, _ in docs]], pa.list_(pa.int64())),
            "doc_sizes": pa.array([[len(i) // id_bytes for _, i in docs]], pa.list_(pa.int32())),
            "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())), "bits": pa.array([bits], pa.binary())})

    encoder, id_bytes = code.encoder(), np.dtype(id_type).itemsize

    def run(batches):
        docs, held, before, part = [], 0, 0, 0
        for batch in batches:
            for part, doc_id, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids"))):
                docs.append((doc_id, ids or b""))
                held += len(ids or b"") // id_bytes
                if held >= SEGMENT_IDS:
                    yield segment(part, before, docs)
                    docs, held, before = [], 0, before + held
        if docs:
            yield segment(part, before, docs)

    return run


def write_ids(tokens: DataFrame, path: str, id_type: str = ID_TYPE) -> None:
    """Write ``tokens`` (``doc_id``, ``ids``) to the new folder ``path`` in the order of ``doc_id``.

    ``ids`` holds whole numbers from 0 to below two to the power of 27 as ``id_type``; null counts
    as empty.  Rows without a ``doc_id`` come first, and rows with the same one
    stay in the order of the input; all are kept.
    """
    stored = materialize(tokens.select("doc_id", "ids", F.monotonically_increasing_id().alias(ROW_KEY)), "token-ids")
    ids, counts = count_ids(stored.where("ids is not null"), id_type)
    lengths = code_lengths(counts)
    code = list(zip(ids.tolist(), lengths.tolist()))
    tokens.sparkSession.createDataFrame(code, "id long, bits long").coalesce(1).write.parquet(f"{path}/code")
    order = ["doc_id", ROW_KEY]
    (stored.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("part"), "doc_id", "ids")
     .transform(map_texts, _segments(HuffmanCode(ids, lengths), id_type), SEGMENT_SCHEMA)
     .write.parquet(f"{path}/segments"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of a folder written by :func:`write_ids`.

    ``ids`` holds unsigned 32-bit integers, least significant byte first.  ``start`` is the number of ids of all documents before, so that a position in the whole
    collection can be found.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()
    code = HuffmanCode(code["id"].to_numpy(dtype=np.int64), code["bits"].to_numpy(dtype=np.int64))

    def run(batches):
        table = code.decoder()
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_sizes"], dtype=np.int64)
                raw = unpack(row["bits"], row["checkpoints"], row["n_ids"], table).tobytes()
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                    "ids": pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends, sizes)], pa.binary())})

    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    # one row for each partition that was written
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    placed = segments.join(F.broadcast(parts), "part").withColumn("start", F.col("part_start") + F.col("ids_before"))
    return (placed.select("start", "n_ids", "doc_ids", "doc_sizes", "checkpoints", "bits")
            .transform(map_texts, run, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back: place, number and checksum of each one's ids."""
    path = scratch_path(spark, "token-files")
    write_ids(encode_words(spark.read.parquet(f"{tables_dir}/documents.parquet")), path)
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
