"""Declared schemas of the article, annotation and gold tables.

Sources are read with these schemas instead of inferring them, which saves a
pass over the input and keeps malformed records from changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Nested store shapes in Extended JSON form.
OID = T.StructType([T.StructField("$oid", T.StringType())])
MILLIS = T.StructType([T.StructField("$numberLong", T.StringType())])
STORE_DATE = T.StructType([T.StructField("$date", MILLIS)])

# Metadata the annotation jobs never use; dropped by name so unknown columns survive.
METADATA_COLUMNS = [
    "published_time", "short_url", "news_site", "description",
    "keywords", "authors", "image_links", "links",
]

CORRUPT_COLUMN = "corrupt_record"

# An article as the document store holds it.
STORE_ARTICLE = T.StructType([
    T.StructField("_id", OID),
    T.StructField("crawl_time", STORE_DATE),
    T.StructField("published_time", STORE_DATE),
    T.StructField("long_url", T.StringType()),
    T.StructField("short_url", T.StringType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("intro", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("image_links", T.ArrayType(T.StringType())),
    T.StructField("links", T.ArrayType(T.StringType())),
])

# An article line as crawlers write it.  ``_id`` and ``$date`` are read as raw
# JSON text: crawlers write ``$date`` either as {"$numberLong": ...} or as an
# ISO-8601 string, and a typed struct would turn the whole line corrupt.
FEED_ARTICLE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("crawl_time", T.StructType([T.StructField("$date", T.StringType())])),
    T.StructField("long_url", T.StringType()),
    T.StructField("news_site", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("intro", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# Slim annotation entries as saved.
POS_ENTRY = T.StructType([
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("tag", T.StringType()),
])
LEMMA_ENTRY = T.StructType([
    T.StructField("beginToken", T.IntegerType()),
    T.StructField("endToken", T.IntegerType()),
    T.StructField("result", T.StringType()),
])
POS_SHARE = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("percentage", T.DoubleType()),
])

# A full annotation, the shape annotators produce before slimming.
ANNOTATION = T.StructType([
    T.StructField("annotatorType", T.StringType()),
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("result", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("embeddings", T.ArrayType(T.FloatType())),
])

# Hand-checked gold annotations (crawl time as epoch milliseconds).
GOLD_ARTICLE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("long_url", T.StringType()),
    T.StructField("crawl_time", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("pos", T.ArrayType(POS_ENTRY)),
    T.StructField("lemma", T.ArrayType(LEMMA_ENTRY)),
])

# Saved articles (crawl time as a timestamp).
SAVED_ARTICLE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("long_url", T.StringType()),
    T.StructField("crawl_time", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("pos", T.ArrayType(POS_ENTRY)),
    T.StructField("lemma", T.ArrayType(LEMMA_ENTRY)),
])

SAVED_ARTICLE_WITH_SHARES = T.StructType(
    SAVED_ARTICLE.fields + [T.StructField("pos_percentage", T.ArrayType(POS_SHARE))]
)
