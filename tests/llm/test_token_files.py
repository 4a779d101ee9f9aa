"""Token files: codes against their definition, and round trips of ids."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wortlaut.llm import token_files

# made-up texts: odd blanks, marks that combine, contractions, names of special tokens
TEXTS = ["", " ", "Two  words\n\nand\tmore here", "it's WE'LL 12345 don't", "é ́a ẞ ΣΣ Σ",
         "<|endoftext|> and <|startoftext|>x", "a\x1cb \x85 c d e", "漢字 かな 🙂🙂 ﻿", "x" * 3000, "L'Été d'ÉTÉ: Ÿž-İı ſ×÷ ŉ«ŁÓDŹ»12.5€ (don't)…", "word " * 5000, None,
         " ".join(chr(a) + chr(b) for a in range(33, 0x180) for b in (39, 65, 97, 0xB7, 0xE9))]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes() for t in texts]


def shortest_total(counts, longest):
    """Fewest bits over all lengths that a prefix code can have, by trying them all."""
    import itertools

    return min(int(np.dot(counts, lengths)) for lengths in itertools.product(range(1, longest + 1), repeat=len(counts))
               if sum(2.0 ** -n for n in lengths) <= 1)


@pytest.mark.parametrize("counts, longest", [([1, 1, 2, 4, 8], 3), ([1, 1, 2, 4, 8], 4), ([5, 5, 5], 2), ([1, 100], 5), ([1, 2, 3, 50, 60, 70], 4)])
def test_lengths_are_the_shortest_possible(counts, longest):
    lengths = token_files.code_lengths(np.array(counts), longest)
    assert lengths.max() <= longest and sum(2.0 ** -n for n in lengths) == 1
    assert int(np.dot(counts, lengths)) == shortest_total(counts, longest)


def test_streams_of_bits_can_be_decoded_from_checkpoints():
    rng = np.random.default_rng(1)
    ids = (rng.zipf(1.3, 20_000) % 40_000).astype(np.int64)
    used, counts = np.unique(ids, return_counts=True)
    code = token_files.HuffmanCode(used, token_files.code_lengths(counts))
    bits, checkpoints = token_files.pack(ids, *code.encoder())
    assert (token_files.unpack(bits, checkpoints, len(ids), code.decoder()) == ids).all()
    third = token_files.unpack(bits, checkpoints[2:3], token_files.BLOCK_IDS, code.decoder())
    assert (third == ids[2 * token_files.BLOCK_IDS:3 * token_files.BLOCK_IDS]).all()


def test_odd_texts_keep_their_ids_order_and_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 700)
    rows = [(9 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "the same id"), (3, "the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(5)
    token_files.write_ids(token_files.encode_words(docs), str(tmp_path / "ids"))
    got = token_files.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -99 if i is None else i)
    assert sorted((r.doc_id or 99, bytes(r.ids)) for r in got) == sorted(
        zip([r[0] or 99 for r in rows], plain_ids([t for _, t in rows])))
    sizes = [len(r.ids) // 4 for r in got]
    assert [r.start for r in got] == [sum(sizes[:i]) for i in range(len(got))]


def test_no_documents_give_empty_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_ids(token_files.encode_words(docs), str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_documents_equal_encoding_them_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    start, expected = 0, []
    for doc, ids in zip(docs, plain_ids([d.text for d in docs])):
        expected.append((doc.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.document_token_files(spark, sf001).collect())) == expected
