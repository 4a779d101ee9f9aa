"""Reading articles from crawler JSON-lines files and from the article store.

Crawler files
    Hourly JSON-lines batches.  :func:`read_articles_json` is the plain file
    reader (declared schema, permissive mode, malformed lines kept as rows with
    ``corrupt_record``).  :func:`read_feed_lines` additionally keeps each line's
    file and 1-based line number, which incremental ingestion needs for its
    tie-breaks.  Large files are read in several splits; the numbers come from
    counts per split (:func:`number_lines`).

Article store
    :func:`read_store_articles` reads a collection through any Spark data source
    (Parquet by default; ``format="mongodb"`` with connector options for a
    MongoDB collection when the connector is on the class path) and drops the
    metadata fields by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wortlaut.functions.text import millis_string_to_timestamp
from wortlaut.operators.prepare import drop_metadata, limit_articles
from wortlaut.schemas import CORRUPT_COLUMN, FEED_ARTICLE, GOLD_ARTICLE
from wortlaut.session import materialize

ARTICLE_COLUMNS = ["_id", "crawl_time", "long_url", "title", "intro", "text"]
_OID = "struct<`$oid`: string>"
_MILLIS = "struct<`$numberLong`: string>"


def oid_of_raw(raw_id: Column) -> Column:
    """``$oid`` text of a raw ``_id`` JSON value; null unless it is an object with ``$oid``."""
    return F.from_json(raw_id, _OID)["$oid"]


def millis_of_raw_date(raw_date: Column) -> Column:
    """``$numberLong`` text of a raw ``$date`` value; null unless ``$date`` is an object."""
    return F.from_json(raw_date, _MILLIS)["$numberLong"]


def _flatten_feed(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Flat article columns from rows read with :data:`FEED_ARTICLE`."""
    millis = millis_of_raw_date(F.col("crawl_time")["$date"])
    return parsed.select(
        *keep,
        oid_of_raw(F.col("_id")).alias("_id"),
        millis_string_to_timestamp(millis).alias("crawl_time"),
        "long_url", "news_site", "title", "intro", "text",
        F.col(CORRUPT_COLUMN),
    )


def read_articles_json(spark: SparkSession, path: str, limit: int | None = None,
                       keep_site: bool = False) -> DataFrame:
    """Read crawler JSON lines into flat articles with decoded crawl time.

    Columns: ``_id, crawl_time, long_url, title, intro, text, corrupt_record``
    (plus ``news_site`` when ``keep_site``), one row per non-empty line.  Malformed lines give a row whose
    article columns are null and whose ``corrupt_record`` holds the line.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where("value <> ''")
    flat = parse_article_lines(lines, "value").drop("value")
    if not keep_site:
        flat = flat.drop("news_site")
    return limit_articles(flat, limit)


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """``file_name, split_start, line`` of text files read below ``root``, also in a stream.

    ``file_name`` is relative to ``root``, ``split_start`` where in the file its split begins.
    """
    relative = F.regexp_replace(F.col("_metadata.file_path"), F.lit("^.*?" + _literal(root.split(":", 1)[-1]) + "/"), F.lit(""))
    return files.select(relative.alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
                        F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` from :func:`file_lines`; numbers count from 1 in each file.

    The lines are written once with their place in the task that read them, so that a split keeps
    its place whatever tasks read it.  A split's first number follows from the sizes of those before.
    """
    stored = materialize(lines.withColumn("place", F.monotonically_increasing_id()), "feed-lines")
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stored.groupBy("file_name", "split_start").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_name", "split_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return stored.join(shifts, ["file_name", "split_start"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``: ``file_name, line_no, line``.

    ``file_name`` is the path relative to ``path``; ``line_no`` counts from 1.
    A final line break does not open an extra line.
    """
    root = path.rstrip("/")
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return number_lines(file_lines(files, root))


def _literal(text: str) -> str:
    """Quote a string for use inside a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def valid_object(line: Column) -> Column:
    """True when a line is one JSON object (parses, and starts with '{').

    A repeated key is valid JSON, whose last value counts; :func:`accept_repeated_keys` has to be
    called first.  The parser ignores what follows a value, so the line is made part of a larger
    object whose last key must be reached.
    """
    last = "end of the crawler line"
    whole = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit(f',"{last}":1}}')))
    return F.variant_get(whole, f'$["{last}"]', "int").isNotNull() & line.rlike("^[ \\t\\r\\n]*\\{")


def accept_repeated_keys(lines: DataFrame) -> DataFrame:
    """``lines``, in a session that parses objects with a repeated key, too."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return lines


def string_oid(line: Column) -> Column:
    """True when the line's ``_id.$oid`` is a JSON string (any text)."""
    v = F.try_parse_json(line)
    return F.schema_of_variant(F.variant_get(v, '$._id["$oid"]', "variant")) == F.lit("STRING")


def parse_article_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON lines with the declared article schema, keeping other columns.

    Adds ``_id, crawl_time, long_url, news_site, title, intro, text,
    corrupt_record``; a line that is not one JSON object gets null article
    columns and ``corrupt_record = line``.
    """
    keep = [c for c in lines.columns]
    parsed = accept_repeated_keys(lines).withColumn("__j", F.from_json(
        F.col(line_col), FEED_ARTICLE,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}))
    ok = valid_object(F.col(line_col))
    expanded = parsed.select(*keep, ok.alias("__ok"),
                             *[F.when(ok, F.col("__j")[f.name]).alias(f.name)
                               for f in FEED_ARTICLE.fields if f.name != CORRUPT_COLUMN],
                             F.when(~ok, F.col(line_col)).alias(CORRUPT_COLUMN))
    return _flatten_feed(expanded, keep)


def read_store_articles(spark: SparkSession, source: str | None = None, format: str = "parquet",
                        options: dict[str, str] | None = None, limit: int | None = None) -> DataFrame:
    """Read the article collection and drop its metadata fields.

    Crawl time stays in its nested store form.  ``limit`` applies right after
    the read, before any filtering, in no defined order.
    """
    reader = spark.read.format(format).options(**(options or {}))
    df = reader.load(source) if source is not None else reader.load()
    return limit_articles(drop_metadata(df), limit)


def read_gold_json(spark: SparkSession, path: str) -> DataFrame:
    """Read gold annotations (JSON lines) with the declared gold schema, unchanged."""
    return spark.read.schema(GOLD_ARTICLE).json(path)
