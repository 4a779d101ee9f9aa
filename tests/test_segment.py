"""Segmentation: pieces, tokens, normalization and sentences, with span properties."""

import pytest
from pyspark.sql import functions as F

from wortlaut.operators import segment

TEXTS = [
    # made-up sentences exercising the split and cleanup rules
    "2,7 09:15 12/34 3-4 d'accord Make-or-buy-Frage",
    "1.000 U.S.A Ende.Über z.B. ums\u00a0Leben CO₂-Preis Bus- sozio-ökonomische CDU/CSU Café geht’s $§$",
    'Am 31. Dezember kam Dr. Roth. "Gut!" Er ging z.B. heim.Dann nicht.',
    "",
    "   \n\n  ",
    "Titel ohne Punkt\n\nErster Absatz. (Zweiter) Satz?! „Zitat“ …",
    # astral characters and decomposed umlauts shift UTF-16 offsets but not code points
    "Heute 🔥 gab es Zu\u0308ge. Morgen 𝔘berall Bu\u0308cher!",
]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    return segment.distinct_documents(df).cache()


def _by_text(docs, table, cols):
    joined = table.join(docs, segment.DOC_KEY)
    out = {}
    for r in joined.collect():
        out.setdefault(r["text"], []).append(tuple(r[c] for c in cols))
    return {k: sorted(v) for k, v in out.items()}


def test_normalized_forms_follow_cleanup_rule(spark, docs):
    norm = segment.normalized_tokens(segment.pieces(docs))
    got = {t: [n for _, n in v] for t, v in _by_text(docs, norm, ["token_idx", "normalized"]).items()}
    assert got[TEXTS[0]] == ["2,7", "09:15", "12/34", "3-4", "d'accord", "Make-or-buy-Frage"]
    assert got[TEXTS[1]] == ["1.000", "USA", "Ende", "Über", "z", "B", "ums", "Leben", "CO₂-Preis",
                             "Bus", "sozioökonomische", "CDUCSU", "Caf", "gehts"]


def test_sentences_respect_abbreviations_and_ordinals(spark, docs):
    pieces = segment.pieces(docs)
    sents = segment.sentences(pieces, docs)
    got = _by_text(docs, sents, ["sentence_idx", "sentence"])[TEXTS[2]]
    assert [s.split()[0] for _, s in got] == ["Am", '"Gut!"', "Er"]


def test_blank_line_starts_a_sentence(spark, docs):
    sents = segment.sentences(segment.pieces(docs), docs)
    got = _by_text(docs, sents, ["sentence_idx", "sentence"])[TEXTS[5]]
    assert got[0][1] == "Titel ohne Punkt"


def test_spans_slice_back_and_ascend(spark, docs):
    toks = segment.tokens(segment.pieces(docs))
    rows = _by_text(docs, toks, ["token_idx", "begin", "end", "token"])
    for text, tokens in rows.items():
        assert [t[0] for t in tokens] == list(range(len(tokens)))
        prev_end = -1
        for _, begin, end, token in tokens:
            assert text[begin:end + 1] == token
            assert begin > prev_end
            prev_end = end
    assert "" not in rows and "   \n\n  " not in rows


def test_pieces_are_covered_by_their_tokens(spark, docs):
    pieces = segment.pieces(docs)
    toks = segment.tokens(pieces)
    joined = (toks.join(pieces.select(*segment.DOC_KEY, "begin", "end", "piece")
                        .withColumnRenamed("begin", "pb").withColumnRenamed("end", "pe"),
                        segment.DOC_KEY)
              .where((F.col("begin") >= F.col("pb")) & (F.col("end") <= F.col("pe"))))
    rebuilt = joined.groupBy(*segment.DOC_KEY, "pb", "piece").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("begin", "token"))),
                                 lambda x: x["token"]), "").alias("joined"))
    assert rebuilt.where(F.col("joined") != F.col("piece")).count() == 0


def test_same_result_at_any_partition_count(spark, docs):
    one = segment.tokens(segment.pieces(docs.repartition(1))).collect()
    many = segment.tokens(segment.pieces(docs.repartition(7))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_long_runs_and_line_separators_are_removed(spark):
    run = "=" * 100_000
    words = [run + "x", "a" + run + "b", "y" + run, run, "Haus\u2028", "Haus\u2029", "Ha\u0085us", "Ende.\u2028"]
    df = spark.createDataFrame([(w,) for w in words], "text string")
    docs = segment.distinct_documents(df)
    pieces = segment.pieces(docs)
    got = _by_text(docs, segment.normalized_tokens(pieces), ["begin", "end", "normalized"])
    assert got == {words[0]: [(100_000, 100_000, "x")], words[1]: [(0, 100_001, "ab")], words[2]: [(0, 0, "y")],
                   words[4]: [(0, 3, "Haus")], words[5]: [(0, 3, "Haus")], words[6]: [(0, 4, "Haus")], words[7]: [(0, 3, "Ende")]}
    tokens = _by_text(docs, segment.tokens(pieces), ["begin", "token"])
    assert all(text[b:b + len(t)] == t for text, found in tokens.items() for b, t in found)


def test_a_common_text_is_spread_over_salts(spark):
    copies = spark.range(2000).selectExpr("cast(id as string) as _id", "'the same text' as text")
    docs = segment.distinct_documents(copies)
    assert docs.count() == segment.TEXT_SALTS
    joined = segment.with_doc_key(copies).drop("text").join(docs, segment.DOC_KEY)
    assert joined.count() == 2000


def test_long_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(segment, "TASK_CHARACTERS", 100)
    texts = spark.range(500).select(F.col("id").cast("string").alias("_id"), F.format_string("Artikel %d ist da.", "id").alias("text"))
    docs = segment.distinct_documents(texts)
    assert docs.rdd.getNumPartitions() >= 500 * len("Artikel 1 ist da.") // 100
    assert docs.count() == 500


def test_no_task_annotates_more_than_a_few_million_characters(spark):
    texts = spark.range(25).select(F.col("id").cast("string").alias("_id"),
                                   F.concat(F.col("id"), F.lit(" "), F.repeat(F.lit("Haus "), 200_000)).alias("text"))
    assert segment.distinct_documents(texts).rdd.getNumPartitions() >= 12


def test_edges_are_cut_into_single_tokens(spark):
    texts = spark.createDataFrame([("„(Ja)“, ... sagte er.  ?! Nein“»",)], "text string")
    pieces = segment.pieces(segment.distinct_documents(texts)).cache()
    tokens = [r["token"] for r in segment.tokens(pieces).orderBy("token_idx").collect()]
    assert tokens == ["„", "(", "Ja", ")", "“", ",", ".", ".", ".", "sagte", "er. ", "?", "!", "Nein", "“", "»"]
    assert [r[0] for r in pieces.orderBy("piece_idx").select("tokens_before").collect()] == [0, 6, 9, 10, 11, 13]
    assert [r[0] for r in pieces.orderBy("piece_idx").select("sentence_idx").collect()] == [0, 0, 1, 1, 2, 3]
