"""Documents, pieces, tokens, normalized tokens and sentences as Spark tables.

Design
------
Annotation works on a flat *piece table* rather than on per-row arrays:

* Copies of a text share their annotation.  Texts are keyed by two independent
  hashes and a salt of the article id (``DOC_KEY``) and de-duplicated with one aggregation,
  which is also the only shuffle of the annotation path: every window below is
  partitioned by the same key and reuses that distribution.  Identical bodies
  (re-crawls, repeated feed lines) cost little extra, and a text shared by a
  third of all rows is spread over the salts.
* Offsets come from length-preserving rewrites: split characters (white space,
  U+00A0 and glued full stops) become spaces, ``split`` cuts the
  text into pieces that carry their leading spaces, and a running sum of piece
  lengths gives each piece's end offset.  Offsets are 0-based code points with
  an inclusive end.
* A *piece* is a maximal run between split characters.  Normalization works on
  pieces; the token layer splits leading and trailing punctuation off each piece
  with per-row array functions (linear, no window).
* Sentences are numbered by a running count of sentence ends over the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import (
    EDGE_PUNCTUATION,
    GLUED_FULL_STOP,
    KEPT_LETTERS,
    cut,
    fixed_width,
    normalize_pattern,
)

DOC_KEY = ["doc_hash", "doc_check", "doc_salt"]
# A text shared by many articles is annotated at most this many times, each time for a part of
# them, so that no task has to join all of its copies back.
TEXT_SALTS = 32
# Characters of text that one task cuts into pieces.  Pieces take many times the room of the text,
# so tasks are sized by it and not by the shuffled bytes.
TASK_CHARACTERS = 2_000_000

# Characters turned into spaces before cutting pieces.  Line feeds are kept
# (as themselves) so that blank lines and list items can start sentences.
_BLANKED = "[ \\t\\r\\f\\x{000B}\\x{00A0}]"
# Between a piece and the blanks that lead the next one.
_PIECE_END = "(?<=[^ \\n])(?=[ \\n])"

# Abbreviations whose full stop does not end a sentence.
DEFAULT_ABBREVIATIONS = (
    "Abb", "Abs", "Art", "bzw", "ca", "Chr", "Dr", "etc", "evtl", "Fr", "geb",
    "gest", "ggf", "Hr", "Hrsg", "inkl", "Jh", "Mio", "Mrd", "Nr", "Prof", "sog",
    "St", "Str", "Tel", "usw", "vgl",
)

# Closing quotes or brackets allowed between a sentence-final mark and the space.
_CLOSERS = "\"'»«“”’)\\]"
# Opening characters skipped when looking at the word of a piece.
_OPENERS = "\"'»«„“‚(\\["
# Bullets that open a list item at the start of a line.
_BULLETS = "[-–—•*·]|[0-9]{1,3}[.)]|[a-z][)]"


def with_doc_key(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the text key: two hashes of the text, and a salt from the article's ``_id`` if any."""
    text = F.col(text_col)
    salt = F.pmod(F.xxhash64("_id"), F.lit(TEXT_SALTS)).cast("int") if "_id" in df.columns else F.lit(0)
    return df.withColumns({"doc_hash": F.xxhash64(text), "doc_check": F.hash(text), "doc_salt": salt})


def distinct_documents(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per text key and non-null text: ``doc_hash, doc_check, doc_salt, text``.

    The rows are hash-partitioned by the text key; the aggregation and later windows and
    groupings on the key run without another exchange.  The number of partitions grows with the
    length of all texts, which is summed up first.
    """
    texts = articles.where(F.col(text_col).isNotNull())
    characters = texts.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    partitions = max(int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     -(-characters // TASK_CHARACTERS))
    return (with_doc_key(texts, text_col).repartition(partitions, *DOC_KEY).groupBy(*DOC_KEY)
            .agg(F.first(text_col).alias("text")))


def assemble_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Whole text as one span: ``begin = 0``, ``end = length - 1``, text unchanged."""
    return docs.select(
        *[c for c in docs.columns if c != text_col],
        F.lit(0).alias("begin"),
        (F.length(text_col) - 1).alias("end"),
        F.col(text_col).alias("result"),
    )


def document_annotation(text: Column) -> Column:
    """The document layer as an array of one full annotation."""
    return F.array(F.struct(
        F.lit("document").alias("annotatorType"),
        F.lit(0).alias("begin"),
        (F.length(text) - 1).alias("end"),
        text.alias("result"),
        F.create_map().cast("map<string,string>").alias("metadata"),
        F.array().cast("array<float>").alias("embeddings"),
    ))


def _sentence_final(piece: Column, abbreviations: tuple[str, ...]) -> Column:
    """Whether a piece ends its sentence by punctuation."""
    closers = f"[{_CLOSERS}]?$"
    stem = F.regexp_replace(
        F.regexp_replace(piece, f"[.!?{_CLOSERS}]+$", ""), f"^[{_OPENERS}]+", "")
    no_stop_words = F.array(*[F.lit(a) for a in abbreviations])
    exempt = (F.array_contains(no_stop_words, stem) | F.array_contains(no_stop_words, F.lower(stem))
              | stem.rlike("^\\p{L}$")
              | stem.rlike("^[0-9]{1,2}$"))
    full_check = (piece.rlike(f"[!?]{closers}")
                  | (piece.rlike(f"[.]{closers}") & ~exempt))
    # most pieces do not end in punctuation; skip the full check for them
    marks = F.lit(".!?" + _CLOSERS.replace("\\", "") + "\u0085\u2028\u2029")  # "$" passes over line ends
    return F.when(F.length(F.rtrim(piece, marks)) < F.length(piece), full_check).otherwise(F.lit(False))


def pieces(docs: DataFrame, abbreviations: tuple[str, ...] = DEFAULT_ABBREVIATIONS,
           extra_letters: str = "") -> DataFrame:
    """Cut texts into pieces with offsets, normalized form and sentence number.

    Input: ``doc_hash, doc_check, text`` (one row per key).  Output columns:
    ``doc_hash, doc_check, piece_idx, begin, end, piece, normalized,
    sentence_idx, tokens_before``.
    """
    blanked = F.regexp_replace(F.col("text"), F.lit(f"{_BLANKED}|{GLUED_FULL_STOP}"), F.lit(" "))
    raw = docs.select(
        *DOC_KEY,
        F.posexplode(F.split(blanked, _PIECE_END)).alias("piece_idx", "m"),
    ).where(F.ltrim(F.col("m"), F.lit(" \n")) != "")  # blanks at the end of the text are no piece
    piece = F.ltrim(F.col("m"), F.lit(" \n"))
    # one token for each punctuation character at the edges and one for what lies between
    rest = F.ltrim(piece, F.lit(EDGE_PUNCTUATION))
    core = F.length(F.rtrim(rest, F.lit(EDGE_PUNCTUATION)))
    n_tokens = F.length(piece) - core + F.when(core > 0, 1).otherwise(0)
    line_start = F.col("m").contains("\n")
    flagged = raw.select(
        *DOC_KEY, "piece_idx",
        F.length("m").alias("m_len"),
        piece.alias("piece"),
        n_tokens.cast("int").alias("n_tokens"),
        # a blank line before the piece, or a bullet at the start of a line
        F.when(line_start, F.col("m").rlike("\\n[ ]*\\n") | piece.rlike(f"^(?:{_BULLETS})$"))
        .otherwise(F.lit(False)).alias("breaks"),
    ).withColumn("ends", _sentence_final(F.col("piece"), abbreviations))

    order = Window.partitionBy(*DOC_KEY).orderBy("piece_idx")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spans = flagged.select(
        *DOC_KEY, "piece_idx", "piece",
        (F.sum("m_len").over(running) - 1).cast("int").alias("end"),
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("int").alias("tokens_before"),
        ((F.col("piece_idx") > 0)
         & (F.coalesce(F.lag("ends").over(order), F.lit(False)) | F.col("breaks"))).alias("starts"),
    )
    removed = normalize_pattern(extra_letters)
    # characters the cleanup removes at either edge of the piece; the normalized
    # token's span runs from the first to the last kept character.  Pieces made
    # only of always-kept letters (most words) skip the replacement.
    plain = F.col("piece").rlike(f"^[{KEPT_LETTERS}]+\\z")
    # One pass marks removed characters; patterns that repeat alternatives would need a stack
    # frame for each character of a long run.
    mark = F.lit("\u0001")
    marked = F.when(plain, F.col("piece")).otherwise(F.regexp_replace("piece", removed, "\u0001"))
    lead_removed = F.length("piece") - F.length(F.ltrim(marked, mark))
    trail_removed = F.length("piece") - F.length(F.rtrim(marked, mark))
    begin = F.col("end") - F.length("piece") + 1
    return spans.select(
        *DOC_KEY, "piece_idx",
        begin.cast("int").alias("begin"),
        "end", "piece",
        F.replace(marked, mark, F.lit("")).alias("normalized"),
        (begin + lead_removed).cast("int").alias("norm_begin"),
        (F.col("end") - trail_removed).cast("int").alias("norm_end"),
        F.sum(F.col("starts").cast("int")).over(running).cast("int").alias("sentence_idx"),
        "tokens_before",
    )


def piece_tokens(piece_table: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each piece and ``tokens``, its tokens as ``(begin, token)``.

    Leading and trailing punctuation of the piece become tokens of one character.
    """
    rest = F.ltrim("piece", F.lit(EDGE_PUNCTUATION))
    core = F.rtrim(rest, F.lit(EDGE_PUNCTUATION))
    lead = F.substring(F.col("piece"), F.lit(1), F.length("piece") - F.length(rest))
    trail = F.substring(rest, F.length(core) + 1, F.length(rest))

    def singles(chars: Column, start: Column) -> Column:
        return F.transform(
            F.filter(F.split(chars, ""), lambda c: c != ""),
            lambda c, i: F.struct((start + i).alias("begin"), c.alias("token")))

    none = F.array().cast("array<struct<begin:int,token:string>>")
    lead_len = F.length(lead)
    core_len = F.length(core)
    core_token = F.when(core_len > 0, F.array(F.struct(
        (F.col("begin") + lead_len).alias("begin"), core.alias("token")))).otherwise(none)
    # most pieces have no punctuation at an edge
    return piece_table.select(*columns, F.concat(
        F.when(lead != "", singles(lead, F.col("begin"))).otherwise(none),
        core_token,
        F.when(trail != "", singles(trail, F.col("begin") + lead_len + core_len)).otherwise(none),
    ).alias("tokens"))


def tokens(piece_table: DataFrame) -> DataFrame:
    """Token layer: leading and trailing punctuation of each piece become tokens.

    Output: ``doc_hash, doc_check, token_idx, begin, end, token, sentence_idx``.
    """
    exploded = piece_tokens(piece_table, *DOC_KEY, "sentence_idx", "tokens_before").select(
        *DOC_KEY, "sentence_idx", "tokens_before",
        F.posexplode("tokens").alias("i", "t"),
    )
    return exploded.select(
        *DOC_KEY,
        (F.col("tokens_before") + F.col("i")).cast("int").alias("token_idx"),
        F.col("t.begin").cast("int").alias("begin"),
        (F.col("t.begin") + F.length("t.token") - 1).cast("int").alias("end"),
        F.col("t.token").alias("token"),
        "sentence_idx",
    )


def normalized_tokens(piece_table: DataFrame) -> DataFrame:
    """Pieces whose normalized form is not empty, numbered from 0 in text order.

    Output: ``doc_hash, doc_check, token_idx, piece_idx, begin, end, normalized,
    sentence_idx``.  The span runs from the piece's first to its last kept
    character, so punctuation stripped at the edges lies outside it.
    """
    kept = piece_table.where(F.col("normalized") != "")
    order = Window.partitionBy(*DOC_KEY).orderBy("piece_idx")
    return kept.select(
        *DOC_KEY,
        (F.row_number().over(order) - 1).cast("int").alias("token_idx"),
        "piece_idx", F.col("norm_begin").alias("begin"), F.col("norm_end").alias("end"),
        "normalized", "sentence_idx",
    )


def sentences(piece_table: DataFrame, docs: DataFrame) -> DataFrame:
    """Sentence spans: first and last offset of the pieces of each sentence.

    ``docs`` supplies the text for the sentence strings; joining on the text key is
    co-partitioned with the piece table.  Each text is converted once and its sentences are cut
    from there, so the time grows with the text's length.
    """
    spans = (piece_table.groupBy(*DOC_KEY, "sentence_idx")
             .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
             .groupBy(*DOC_KEY).agg(F.collect_list(F.struct("sentence_idx", "begin", "end")).alias("spans")))
    cut_out = F.transform(F.array(fixed_width(F.col("text"))), lambda wide: F.transform("spans", lambda s: F.struct(
        s["sentence_idx"].alias("sentence_idx"), s["begin"].alias("begin"), s["end"].alias("end"),
        cut(wide, s["begin"], s["end"]).alias("sentence"))))[0]
    return (spans.join(docs, DOC_KEY).select(*DOC_KEY, F.explode(cut_out).alias("s"))
            .select(*DOC_KEY, "s.sentence_idx", "s.begin", "s.end", "s.sentence"))
