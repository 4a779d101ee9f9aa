"""Source divergence: how far the sources of a language differ in the words they use.

``CountVectorizer`` turns every document into an exact sparse vector of term counts.  Its terms
carry their language, so that one model keeps, for each language, all terms that enough of its
documents hold.  The vectors of a source are added up, and smoothed shares of the sums are
compared: source with source over all terms, and source with language for the terms that stand
out.

Two sources are compared by the terms that at least one of them has.  All other terms have one
and the same small share in a source and are accounted for at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.session import materialize

MIN_DOCUMENTS = 30  # that hold a term
TOP_TERMS = 50  # reported for each source
ALL_TERMS = 2 ** 31 - 1
SMOOTHING = 5  # added to each count
WHOLE = 1_000_000_000  # what shares add up to, nearly
BLOCK_ENTRIES = 1 << 22  # counts of the sources that one task compares with others

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are lower-cased.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalpha())
_MARK = ":"  # between language and term; neither a term nor the hexadecimal language holds it


def _with_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, terms``, nulls counting as empty strings; each term follows its language.

    All that stands between terms becomes blanks, and the language follows each of them.
    """
    text, lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "lang", "source"))
    blanked = F.translate(text, _UPPER + _BETWEEN, _LOWER + " " * len(_BETWEEN))
    mark = F.concat(F.hex("lang"), F.lit(_MARK))
    return docs.select(lang.alias("lang"), source.alias("source"), blanked.alias("blanked")).select(
        "lang", "source", F.array_remove(F.split(F.concat(
            mark, F.replace("blanked", F.lit(" "), F.concat(F.lit(" "), mark))), " "), mark).alias("terms"))


def fit_terms(terms: DataFrame, min_documents: int = MIN_DOCUMENTS) -> CountVectorizerModel:
    """Model of all terms in at least so many documents of their language.

    Only the number of documents decides, so each one shows a term once.  Some rows with an empty
    term join in, as a model without any term can't be fitted.
    """
    empty = terms.sparkSession.range(min_documents).select(F.array(F.lit("")).alias("terms"))
    counter = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_documents), vocabSize=ALL_TERMS)
    return counter.fit(terms.select(F.array_distinct("terms").alias("terms")).union(empty))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term, in whole numbers and at least 1."""
    part = (count + SMOOTHING).cast("decimal(28,0)") * F.lit(WHOLE)
    return 1 + F.call_function("div", part, F.greatest(total + SMOOTHING * n_terms, F.lit(1)))


def _compare_sources(table: pa.Table) -> pa.Table:
    """Divergence of each pair of sources of one block, or of two."""
    rows = table.select(["source", "side", "n_terms", "rest"]).to_pylist()
    ids = [np.array(x, dtype=np.int64) for x in table.column("term_ids").to_pylist()]
    shares = [np.array(x, dtype=np.int64) for x in table.column("shares").to_pylist()]
    known = np.full(max((int(i.max(initial=-1)) for i in ids), default=-1) + 1, -1, dtype=np.int64)
    out: list[tuple[str, str, int]] = []
    for a, one in enumerate(rows):
        if one["side"] > 0:
            continue
        known[ids[a]] = shares[a]
        for b, other in enumerate(rows):
            if other["side"] == 0 and b <= a:
                continue
            mine = known[ids[b]]
            mine[mine < 0] = one["rest"]
            # all terms as if the other source had none of them, then those it has
            value = (np.abs(shares[a] - other["rest"]).sum() + (one["n_terms"] - len(ids[a])) * abs(one["rest"] - other["rest"])
                     + (np.abs(mine - shares[b]) - np.abs(mine - other["rest"])).sum())
            out += [(one["source"], other["source"], int(value)), (other["source"], one["source"], int(value))]
        known[ids[a]] = -1
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"source": pa.array(columns[0], pa.string()), "item": pa.array(columns[1], pa.string()),
                     "value": pa.array(columns[2], pa.int64())})


def _source_pairs(groups: DataFrame, shares: DataFrame, vocabulary_size: int) -> DataFrame:
    """``lang, source, item, value`` for all pairs of sources of a language.

    Sources are dealt to blocks of bounded size, and each pair of blocks is one task.
    """
    vectors = shares.groupBy("lang", "source").agg(F.collect_list(F.struct("term_id", "share")).alias("v"))
    per_block = max(1, BLOCK_ENTRIES // max(vocabulary_size, 1))
    numbered = Window.partitionBy("lang").orderBy("source")
    blocked = groups.select("lang", "source", "n_terms", "rest",
                            F.floor((F.row_number().over(numbered) - 1) / per_block).cast("int").alias("block"),
                            F.floor((F.count("*").over(Window.partitionBy("lang")) - 1) / per_block).cast("int").alias("last"))
    met = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    cells = (blocked.join(vectors, ["lang", "source"], "left")
             .select("lang", "source", "n_terms", "rest", "block", met,
                     F.coalesce("v.term_id", F.array().cast("array<int>")).alias("term_ids"),
                     F.coalesce("v.share", F.array().cast("array<long>")).alias("shares"))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "source", "n_terms", "rest", "term_ids", "shares"))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = _compare_sources(table)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    return cells.groupBy("lang", "low", "high").applyInArrow(run, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has the other sources of the language (``item``) and how far their shares of
    all terms differ in sum.  Part ``term`` has the ``top_terms`` terms that the source uses more
    than its language does, and by how much.  Ranks start at 1 with the highest value; equal ones
    go by item.  Terms are kept if ``min_documents`` documents of the language hold them.

    Null and empty texts have no terms, but their sources are listed.  Null languages and sources
    count as empty strings, and repeated rows as documents of their own.
    """
    spark = docs.sparkSession
    terms = _with_terms(docs)
    model = fit_terms(terms, min_documents)
    names = spark.createDataFrame(list(enumerate(model.vocabulary)), "term_id int, word string").where("word <> ''")
    vocabulary = materialize(names.select("term_id", F.substring_index("word", _MARK, -1).alias("item"),
                                          F.unhex(F.substring_index("word", _MARK, 1)).cast("string").alias("lang")), "kept-terms")
    sparse = F.unwrap_udt("counts")
    counts = materialize(
        model.transform(terms).select("lang", "source", F.explode_outer(F.arrays_zip(
            sparse["indices"].alias("term_id"), sparse["values"].alias("n"))).alias("e"))
        .groupBy("lang", "source", F.col("e.term_id").alias("term_id")).agg(F.sum("e.n").cast("long").alias("n")), "source-counts")

    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    zero = F.lit(0).cast("long")
    groups = (counts.groupBy("lang", "source").agg(F.coalesce(F.sum("n"), zero).alias("total")).join(sizes, "lang", "left")
              .withColumn("n_terms", F.coalesce("n_terms", zero))
              .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
              .withColumn("rest", _share(zero, F.col("total"), F.col("n_terms"))))
    groups = materialize(groups, "source-totals")
    shares = materialize(
        counts.where("term_id is not null").withColumn("lang_n", F.sum("n").over(Window.partitionBy("term_id")))
        .join(groups, ["lang", "source"])
        .select("lang", "source", "term_id", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"),
                _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share")), "source-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(groups, shares, vocabulary.count()).withColumn("rank", F.row_number().over(order))
    telling = (shares.where("share > lang_share").join(vocabulary.drop("lang"), "term_id")
               .select("lang", "source", "item", (F.col("share") - F.col("lang_share")).alias("value"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(
        telling.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
