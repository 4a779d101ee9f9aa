"""Source divergence against counting every term of every group."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wortlaut.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, least=30, top=50):
    """``docs`` are (text, lang, source)."""
    holding, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = Counter(TERM.findall((text or "").translate(UPPER)))
        holding[lang or ""].update(terms.keys())
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= least]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + (1_000_000_000 * (count[t] + 5)) // (total + 5 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(share[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, source string").withColumn("value", F.lit("clash"))


def test_small_sources_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", 20)  # so that sources take several blocks
    rows = [(f"The word {chr(97 + i % 5)}x and É{i % 3} ÉE don't {'more ' * (i % 4)}", "a\0 :b" if i % 3 else "de", f"s{i % 7}") for i in range(90)]
    rows += [(None, None, None), ("nul\0l: and:more", "de", "s1"), ("", "en", None), ("alone", "en", "x"), (None, "de", "silent"), ("the the", None, "y")] + [("the", "de", "s1")] * 40
    got = source_divergence.source_divergence(table(spark, rows), 3, 2)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 2)


def test_no_documents(spark):
    assert source_divergence.source_divergence(table(spark, [("a", "b", "c")]).limit(0)).count() == 0


def test_documents_equal_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()]
    assert sorted(map(tuple, source_divergence.document_source_divergence(spark, sf001).collect())) == brute_force(rows)
