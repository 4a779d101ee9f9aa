"""Projections, filters and limits that turn raw articles into annotation input.

All operators are ``DataFrame -> DataFrame`` and purely row-local: none of them
shuffles, so Catalyst fuses them into the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wortlaut.functions.text import compose_text as compose_columns
from wortlaut.functions.text import millis_string_to_timestamp
from wortlaut.schemas import METADATA_COLUMNS


def drop_metadata(articles: DataFrame) -> DataFrame:
    """Drop the store's metadata fields by name; any other column passes through."""
    return articles.drop(*METADATA_COLUMNS)


def crawl_millis(crawl_time: Column) -> Column:
    """The ``$date.$numberLong`` string of a nested store crawl time."""
    return crawl_time.getField("$date").getField("$numberLong")


def decode_crawl_time(articles: DataFrame, column: str = "crawl_time") -> DataFrame:
    """Replace the nested millisecond crawl time by a UTC timestamp in whole seconds.

    Truncates toward zero ('1575834314719' is 2019-12-08 19:45:14) and turns
    unreadable values (null parts, 'NaN') into null.
    """
    return articles.withColumn(column, millis_string_to_timestamp(crawl_millis(F.col(column))))


def limit_articles(articles: DataFrame, n: int | None) -> DataFrame:
    """Keep at most ``n`` rows in no defined order; ``None`` keeps all."""
    return articles if n is None else articles.limit(n)


def compose_text(articles: DataFrame) -> DataFrame:
    """Join title, intro and text with ' $§$ ' into ``text``; drop title and intro.

    ``concat`` propagates null, so one missing part makes the composed text null.
    """
    return (articles
            .withColumn("text", compose_columns(F.col("title"), F.col("intro"), F.col("text")))
            .drop("title", "intro"))


def drop_empty_text(articles: DataFrame, column: str = "text") -> DataFrame:
    """Remove rows whose text is null or exactly the empty string."""
    return articles.where(F.col(column) != F.lit(""))


def replace_patterns(articles: DataFrame, replacements: Sequence[tuple[str, str]],
                     column: str = "text") -> DataFrame:
    """Apply regex replacements in order, each on the previous result, in one projection."""
    expr = F.col(column)
    for pattern, replacement in replacements:
        expr = F.regexp_replace(expr, F.lit(pattern), F.lit(replacement))
    return articles.withColumn(column, expr)


# Replacements that flatten white space and remove the part separator:
# no-break space to space, runs of white space to one space, '$§$' removed.
WHITESPACE_CLEANUP = [
    ("\u00a0", " "),
    ("[ \\t\\n\\r\\f\\x{000B}]+", " "),
    ("\\$§\\$", ""),
]


def prepare_articles(articles: DataFrame) -> DataFrame:
    """Compose the text, then drop rows whose composed text is missing."""
    return articles.transform(compose_text).transform(drop_empty_text)


def flat_id(articles: DataFrame, column: str = "_id") -> DataFrame:
    """Replace a store id struct by its ``$oid`` string; string ids pass through."""
    field = articles.schema[column].dataType
    if field.typeName() == "struct":
        return articles.withColumn(column, F.col(column).getField("$oid"))
    return articles
