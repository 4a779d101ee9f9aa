"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from wortlaut.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k):
    """``docs`` and ``items`` are pairs of id and text."""
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    total, n_docs = sum(c.total() for _, c in counts), sum(bool(c) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc, found in counts:
            score = 0
            for term in set(TERM.findall((text or "").translate(UPPER))) & found.keys():
                m = 100 - 50 + (50 * found.total() * n_docs) // total
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += w * ((1_000_000_000 * found[term]) // (1000 * found[term] + 20 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_terms_are_those_of_the_pattern():
    text = "Don't STOP; Äpfel-Öl_x 12,5 €uro a b \x85 漢字\t\x1c~é"
    assert lexical_search.terms_of(text.encode()) == [t.encode() for t in TERM.findall(text.translate(UPPER))]


def test_best_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 12)
    monkeypatch.setattr(lexical_search, "SEED_SHARE", 4)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(words, weights=range(200, 0, -1), k=rng.randrange(1, 80))) for _ in range(400)]
    texts += [texts[0]] * 150 + [None, "", "...", "W1 " * 3000]  # a group of copies, odd texts, a long one
    docs = list(enumerate(texts)) + [(None, texts[3]), (7, texts[7])]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(30)] + [(40, None), (41, "unknown"), (42, texts[0]), (None, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(6)
    got = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), 20,
                                width=16)  # many terms share a coordinate
    assert sorted(map(tuple, got.collect())) == brute_force(docs, [i for i in items if i[0] is not None], 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_documents_for_benchmark_items(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()],
                           [tuple(r) for r in items.select("item_id", "text").collect()], 50)
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, sf001).collect())) == expected
