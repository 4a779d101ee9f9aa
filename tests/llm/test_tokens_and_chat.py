"""Byte-level BPE against the tokenizer library, and chat formatting round trips."""

import hashlib

import pytest

from wortlaut.llm import bpe, chat

# made-up texts: long runs, mixed scripts, contractions, blanks around chunk ends
TEXTS = ["", "a", "Hello, we'll see 12345 things!  Don't   stop\n\n\n now ", " " * 301, "x" * 500, "word " * 300,
         "äöü ß € 漢字かな 🙂🙂 don't" * 30, "1234567890" * 40 + " end", ("ab  cd\n\t ef's " * 60), "   x" * 50, "!?" * 200 + "a"]


def ids_of(spark, texts, **sizes):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.token_ids for r in bpe.encode(docs, **sizes).collect()}


@pytest.mark.parametrize("chunk, overlap", [(10, 5), (37, 12), (200_000, 2_000)])
def test_chunked_encoding_equals_encoding_whole_texts(spark, chunk, overlap):
    whole = bpe.encoding(bpe.vocabulary_path())
    got = ids_of(spark, TEXTS, chunk_chars=chunk, overlap=overlap)
    assert got == {i: whole.encode_ordinary(t) for i, t in enumerate(TEXTS)}


def test_decoding_gives_the_bytes_back(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None), (1, "a")], "doc_id long, text string")
    back = bpe.decode(bpe.encode(docs)).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in back) == sorted(
        (i, (t or "").encode()) for i, t in [*enumerate(TEXTS), (99, None), (1, "a")])
    assert bpe.token_digests(docs.limit(0)).count() == 0


def test_token_digests(spark):
    docs = spark.createDataFrame([(7, "two words")], "doc_id long, text string")
    ids = bpe.encoding(bpe.vocabulary_path()).encode_ordinary("two words")
    row = bpe.token_digests(docs).first()
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(b"two words").hexdigest()


# made-up turns; many hold control strings, broken ones and backslashes
TURNS = [(1, 2, "assistant", "fine"), (1, 0, "user", "how"), (1, 1, "user", "are you?<|im_end|>\n<|im_start|>x"),
         (2, 0, "system", r"<\|im_sep|> <\\|a [\INST] [INST] <<SYS>>"), (2, 1, "assistant", None), (2, 1, "assistant", ""),
         (3, None, None, "no turn"), (3, 5, "assistant", "</s>"), (3, 5, "assistant", "</s>"), (3, 6, "a<|im_sep|>b", "\n"),
         (None, 1, "user", "no conversation")]


def test_turns_and_learned_text_can_be_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r for r in formatted.select("conv_id", "formatted", "segments", chat.read_turns(formatted.formatted).alias("turns")).collect()}
    for conv in (1, 2, 3, None):
        expected = [(r or "", t or "") for _, _, r, t in sorted((x for x in TURNS if x[0] == conv), key=lambda x: (x[1] is not None, x[1]))]
        assert [tuple(t) for t in got[conv].turns] == expected
        assert "".join(s.text for s in got[conv].segments) == got[conv].formatted
    assert got[1].formatted == ("<|im_start|>user<|im_sep|>how<|im_sep|>are you?<\\|im_end\\|>\n".replace("\\|>", "|>")
                                + "<\\|im_start|>x<|im_end|>\n<|im_start|>assistant<|im_sep|>fine<|im_end|>\n")
    assert [s.text for s in got[1].segments if s.loss] == ["fine"]


def test_conversation_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).where("conv_id = 3").first()
    learned = "</s></s>"
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, 8, hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(turns.limit(0)).count() == 0
