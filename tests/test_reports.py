"""Reports on small made-up tables, with results worked out by hand."""
from wortlaut.plans import alignment, predictions, revisions, scoring, store, terms

ARTICLE = ("_id struct<`$oid`:string>, crawl_time struct<`$date`:struct<`$numberLong`:string>>, long_url string, "
           "news_site string, title string, intro string, text string")
SPANS = "pos array<struct<begin:int,end:int,tag:string>>, lemma array<struct<beginToken:int,endToken:int,result:string>>"
SAVED = f"_id string, long_url string, crawl_time timestamp, text string, {SPANS}"
JANUARY, FEBRUARY, MARCH = "1577880000000", "1580558400000", "1583064000000"


def article(key, millis, site, title, intro="", text=""):
    return ((key,), ((millis,),), f"https://site.example/{key}", site, title, intro, text)


def test_sites_without_a_common_tag_have_similarity_zero(spark):
    news = spark.createDataFrame([article(k, JANUARY, s, "t") for k, s in (("a", "x"), ("b", "y"), ("c", "z"))], ARTICLE)
    tagged = spark.createDataFrame([("a", None, None, "t", [(0, 0, "NOUN")], None), ("b", None, None, "t", [(0, 0, "VERB")], None),
                                    ("c", None, None, "t", [(0, 0, "NOUN")], None)], SAVED)
    got = {(r.site_a, r.site_b): r.cosine for r in predictions.site_tag_profile_similarity(tagged, news).collect()}
    assert got == {("x", "y"): 0.0, ("x", "z"): 1.0, ("y", "z"): 0.0}


def test_audit_lists_columns_that_hold_only_nulls(spark):
    news = spark.createDataFrame([article("a", JANUARY, "x", "u\u0308", None, "a\u00a0b")], ARTICLE)
    words = spark.createDataFrame([("a", None)], "form string, lemma string")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in store.unicode_normalization_audit(news, words, news.select("text")).collect()}
    assert got == {("news_articles", "title"): (1, 1, 0), ("news_articles", "intro"): (0, 0, 0), ("news_articles", "text"): (1, 0, 1),
                   ("treebank_tokens", "form"): (1, 0, 0), ("treebank_tokens", "lemma"): (0, 0, 0), ("gold_articles", "text"): (1, 0, 1)}


def test_span_problems(spark):
    rows = [("good", None, None, "ab cd", [(0, 1, "X"), (3, 4, "Y")], [(0, 1, "ab"), (3, 4, "cd")]),
            ("bad", None, None, "ab cd", [(0, 3, "X"), (3, 9, "Y")], [(0, 3, "ab")]), ("none", None, None, "ab", None, [])]
    stored = spark.createDataFrame(rows, SAVED)
    got = {(r._id, r.issue, r.n) for r in scoring.span_integrity_check(stored, stored.limit(0)).collect()}
    assert got == {("bad", "out_of_text", 1), ("bad", "not_ascending", 1), ("bad", "layer_mismatch", 1), ("none", "null_layer", 1)}


def test_near_duplicates_pair_every_copy(spark):
    body = " ".join(f"wort{i}" for i in range(60))
    texts = {"a": body, "b": body, "c": body + " nachtrag", "d": "zu kurz", "e": "zu kurz", "f": None}
    news = spark.createDataFrame([((i,), t) for i, t in texts.items()], "_id struct<`$oid`:string>, text string")
    got = {(r.id_a, r.id_b): r.jaccard for r in store.near_duplicate_articles(news).collect()}
    assert got == {("a", "b"): 1.0, ("a", "c"): 56 / 57, ("b", "c"): 56 / 57}


def test_majority_tags_count_words_behind_emoji(spark):
    treebank = spark.createDataFrame(
        [("s1", "1", "Haus", "NOUN"), ("s1", "2", "geht", "VERB"), ("s1", "3", "Tür", "NOUN")],
        "sent_id string, token_id string, form string, upos string")
    gold = spark.createDataFrame(
        [("😀 Haus geht neu", [(2, 5, "NOUN"), (7, 10, "VERB"), (12, 14, "ADJ")]), ("leer", None)],
        "text string, pos array<struct<begin:int,end:int,tag:string>>")
    assert scoring.majority_tag_baseline(treebank, gold).first() == (3, 2, 2 / 3)


def test_revisions_compare_each_version_with_the_one_before(spark):
    # three crawls of one story, the first without a readable time, and a story crawled once
    rows = [(("b",), ((JANUARY,),), "https://site.example/s?utm_source=x", "x", "Titel", None, "eins zwei zwei drei"),
            (("a",), None, "https://site.example/s", "x", "Titel", None, "eins zwei"),
            (("c",), ((FEBRUARY,),), "https://site.example/s", "x", "Neu", "", "drei zwei\u00a0eins zwei"),
            (("d",), ((MARCH,),), "https://site.example/other", "x", "Titel", None, "eins")]
    got = {tuple(r) for r in revisions.article_revision_history(spark.createDataFrame(rows, ARTICLE)).collect()}
    url = "https://site.example/s"
    assert got == {(url, 2, "b", "a", None, False, False, True, 2, 0),
                   (url, 3, "c", "b", (int(FEBRUARY) - int(JANUARY)) // 1000, True, True, True, 0, 0)}


def tagged_words(key, text, tags):
    """A stored prediction whose entries are the words of ``text``, each its own lemma."""
    pos, lemma, begin = [], [], 0
    for word, tag in zip(text.split(" "), tags):
        end = begin + len(word.rstrip(",")) - 1
        pos.append((begin, end, tag))
        lemma.append((begin, end, word.rstrip(",")))
        begin += len(word) + 1
    return key, None, None, text, pos, lemma


def test_terms_end_at_punctuation_and_other_tags(spark):
    stored = spark.createDataFrame([
        tagged_words("a", "rote alte Haus Tür kleine Anna", ["ADJ", "ADJ", "NOUN", "NOUN", "ADJ", "PROPN"]),
        tagged_words("b", "😀 Haus, Tür kleine Anna geht kleine Anna", ["X", "NOUN", "NOUN", "ADJ", "PROPN", "VERB", "ADJ", "PROPN"]),
        tagged_words("c", "rote alte", ["ADJ", "ADJ"]), ("d", None, None, "x", None, [])], SAVED)
    got = {tuple(r) for r in terms.multiword_terms(stored).collect()}
    assert got == {("rote alte Haus Tür", 1, 1), ("kleine Anna", 3, 2)}


def test_alignment_finds_the_first_disagreement(spark):
    prepared = spark.createDataFrame([("a", "Der „Hund“ bellt laut"), ("b", "...")], "_id string, text string")
    gold = spark.createDataFrame([
        ("a", "Der „Hund“ bellt laut", [(0, 2, "DET"), (4, 9, "NOUN"), (11, 15, "VERB"), (17, 20, "ADV")]),
        ("a", "Der „Hund“ bellt laut", [(0, 2, "DET"), (4, 15, "NOUN")]), ("a", "Der", [(0, 2, "DET")]), ("a", "Der", [(0, 9, "DET")]),
        ("b", "...", []), ("b", None, None), ("elsewhere", "Der", [(0, 2, "DET")])],
        "_id string, text string, pos array<struct<begin:int,end:int,tag:string>>")
    got = sorted((tuple(r) for r in alignment.annotation_layer_alignment(prepared, gold).collect()), key=repr)
    assert got == sorted([
        ("a", 4, 4, None, None, None, None, None), ("a", 4, 2, 1, "Hund", 5, "„Hund“ bellt", 4),
        ("a", 4, 1, 1, "Hund", 5, None, None), ("a", 4, 1, 0, "Der", 0, None, 0), ("b", 0, 0, None, None, None, None, None)], key=repr)
