"""Treebank files, and alignment by edits against trying all alignments."""

import functools
import random

from wortlaut.operators.edit_alignment import fewest_edits
from wortlaut.plans import model_comparison


def all_alignments(ours, theirs):
    @functools.cache
    def best(i, j):
        if i == len(ours) or j == len(theirs):
            return len(ours) - i + len(theirs) - j, 0
        (word, label), (other, other_label) = ours[i], theirs[j]
        options = [(1 + best(i + 1, j)[0], best(i + 1, j)[1]), (1 + best(i, j + 1)[0], best(i, j + 1)[1])]
        edits, equal = best(i + 1, j + 1)
        options.append((edits + (word is None or word != other), equal - (label is not None and label == other_label)))
        return min(options)

    edits, equal = best(0, 0)
    return edits, -equal


def test_fewest_edits_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        ours, theirs = ([(rng.choice(["a", "b", "c", None]), rng.choice(["X", "Y", None])) for _ in range(rng.randrange(8))] for _ in range(2))
        as_dicts = lambda entries: [{"word": w, "label": t} for w, t in entries]
        assert fewest_edits(as_dicts(ours), as_dicts(theirs)) == all_alignments(ours, theirs)


def test_an_extra_token_shifts_nothing(spark):
    schema = ("_id string, text string, pos array<struct<begin:int,end:int,tag:string>>, "
              "lemma array<struct<beginToken:int,endToken:int,result:string>>")
    words = [(0, 2, "DET"), (4, 7, "NOUN"), (9, 13, "VERB")]
    lemmas = [(b, e, t.lower()) for b, e, t in words]
    gold = spark.createDataFrame([("a", "Der Hund bellt", words, lemmas), ("b", "x", None, []), ("z", "x", [], [])], schema)
    stored = spark.createDataFrame([("a", "x Der Hund bellt", [(0, 0, "X")] + [(b + 2, e + 2, t) for b, e, t in words], None),
                                    ("b", "x", [], [])], schema)

    class Model:  # stands for a trained one
        def annotate(self, articles, layers):
            full = "transform({0}, e -> struct(e.{1} AS begin, e.{2} AS end, e.{3} AS result)) AS {0}"
            return gold.join(articles.select("_id"), "_id").selectExpr(
                "_id", "'u' AS long_url", "now() AS crawl_time", "text", full.format("pos", "begin", "end", "tag"),
                full.format("lemma", "beginToken", "endToken", "result"))

    got = model_comparison.compare_models_on_gold(stored, gold.select("_id", "text"), gold, Model())
    assert sorted(map(tuple, got.collect())) == [("a", 1, 3 / 4, None, 0, 1.0, 1.0), ("b", None, None, None, None, None, None)]
