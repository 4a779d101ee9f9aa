"""Report queries against DuckDB SQL over the same tables, and approximate ones against brute force."""

import math
from collections import Counter

import pytest

from tests.conftest import tables
from tests.oracle import duckdb_rows
from wortlaut.plans import  predictions, store, terms


def _lemma_counts(folder):
    _, rows = duckdb_rows(folder, "SELECT unnest(lemma).result AS l FROM tagged_articles WHERE lemma IS NOT NULL")
    return Counter(r[0] for r in rows if r[0] is not None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, scale):
    folder = tables(scale)
    true = _lemma_counts(folder)
    n = sum(true.values())
    got = {r["lemma"]: r["approx_n"] for r in predictions.approx_top_lemmas_job(spark, folder).collect()}
    assert all(lemma in got for lemma, c in true.items() if c >= 0.01 * n)
    assert all(true[lemma] >= 0.005 * n and abs(c - true[lemma]) <= 0.001 * n for lemma, c in got.items())


def test_length_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    _, rows = duckdb_rows(folder, "SELECT news_site, length(text) FROM news_articles "
                                  "WHERE text IS NOT NULL AND news_site IS NOT NULL")
    by_site = {}
    for site, length in rows:
        by_site.setdefault(site, []).append(length)
    for r in store.approx_body_length_quantiles_job(spark, folder).collect():
        lengths = sorted(by_site[r["news_site"]])
        n = len(lengths)
        assert r["n"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def _shingles(text, size=5):
    words = [w for w in text.replace(" ", " ").split() if w]
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_near_duplicates_match_brute_force(spark):
    folder = tables("sf0.01")
    _, rows = duckdb_rows(folder, "SELECT _id.\"$oid\", text FROM news_articles WHERE text IS NOT NULL")
    sets = {i: _shingles(t) for i, t in rows}
    sets = {i: s for i, s in sets.items() if s}
    ids = sorted(sets)
    true = {}
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                true[(a, b)] = j
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in store.near_duplicate_articles_job(spark, folder).collect()}
    assert set(got) <= set(true)
    assert len(got) >= 0.95 * len(true)
    assert all(abs(got[k] - true[k]) < 1e-9 for k in got)


def test_sample_is_per_site_and_fresh(spark):
    folder = tables("sf0.01")
    rows = store.stratified_annotation_sample_job(spark, folder).collect()
    counts = Counter(r["news_site"] for r in rows)
    _, cand = duckdb_rows(folder, """
        SELECT news_site, count(*) FROM news_articles
        WHERE news_site IS NOT NULL AND title || intro || text IS NOT NULL
          AND _id."$oid" NOT IN (SELECT _id FROM gold_articles)
        GROUP BY news_site""")
    assert counts == {site: min(5, n) for site, n in cand}
    assert len({r["_id"] for r in rows}) == len(rows)
