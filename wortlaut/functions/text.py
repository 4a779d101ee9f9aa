"""Column expressions shared by the article operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between title, intro and body of an article.
PART_SEPARATOR = " $§$ "

# Characters at which text is split into pieces: space, tab, line feed,
# carriage return, form feed, vertical tab and the no-break space U+00A0.
SPLIT_WHITESPACE = "[ \\t\\n\\r\\f\\x{000B}\\x{00A0}]"

# A full stop glued between a character other than A-Z/0-9 and a letter, digit
# or underscore of any script also splits text, and belongs to no piece.
GLUED_FULL_STOP = "(?<=[^A-Z0-9])[.](?=[\\p{L}\\p{Nd}_])"

# Characters split off the edges of a piece as tokens of their own.
EDGE_PUNCTUATION = ".,;:!?()\"„“”»«"

# Characters a normalized token always keeps: ASCII letters and digits, the
# letters ä ö ü Ä Ö Ü ß Ø ø ć, and these code points (degree sign, superscripts,
# subscripts and a few symbols): 00B0 00B2 00B3 00B9 02AF 0345 0656 0670 0711
# 17D2 1D62-1D6A 2070 2071 2074-208E 2090-209C 2121 213B 2207 29B5 2A27 2C7C
# FC5B-FC5D FC63 FC90 FCD9.
KEPT_LETTERS = "A-Za-z0-9äöüÄÖÜßØøć"
KEPT_CODE_POINTS = [
    "00B0", "00B2", "00B3", "00B9", "02AF", "0345", "0656", "0670", "0711",
    "17D2", "1D62-1D6A", "2070", "2071", "2074-208E", "2090-209C", "2121",
    "213B", "2207", "29B5", "2A27", "2C7C", "FC5B-FC5D", "FC63", "FC90", "FCD9",
]


def _code_point_class(items: list[str]) -> str:
    parts = []
    for item in items:
        if "-" in item:
            lo, hi = item.split("-")
            parts.append(f"\\x{{{lo}}}-\\x{{{hi}}}")
        else:
            parts.append(f"\\x{{{item}}}")
    return "".join(parts)


def normalize_pattern(extra_letters: str = "") -> str:
    """Regex whose matches a normalized token loses.

    Conditionally kept: , : / . before an ASCII digit; - before an ASCII letter
    or digit; ' before an ASCII letter.  "Next" means next in the same piece.
    """
    kept = KEPT_LETTERS + _code_point_class(KEPT_CODE_POINTS) + extra_letters
    return (
        "[,:/.](?![0-9])"
        "|-(?![A-Za-z0-9])"
        "|'(?![A-Za-z])"
        f"|[^{kept},:/.'\\-]"
    )


def compose_text(title: Column, intro: Column, body: Column) -> Column:
    """title + separator + intro + separator + body; null if any part is null."""
    return F.concat(title, F.lit(PART_SEPARATOR), intro, F.lit(PART_SEPARATOR), body)


def millis_string_to_timestamp(millis: Column) -> Column:
    """Decimal millisecond string to a UTC timestamp truncated to whole seconds.

    Unreadable strings (empty, ``NaN``, letters) give null instead of failing.
    """
    ms = millis.try_cast("decimal(38,6)")
    return F.timestamp_seconds((ms / F.lit(1000)).cast("bigint"))


def millis_string_to_long(millis: Column) -> Column:
    """Digits-only millisecond string to bigint; anything else gives null."""
    return F.when(millis.rlike("^[0-9]+\\z"), millis.try_cast("bigint"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def month_of(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def story_url(url: Column) -> Column:
    """URL cut before its first '?', the whole URL when there is none."""
    return F.substring_index(url, "?", 1)


# A maximal run of characters other than split white space.
WORD = "[^ \\t\\n\\r\\f\\x{000B}\\x{00A0}]+"


def word_count(text: Column) -> Column:
    """Number of words between split white space."""
    return F.regexp_count(text, F.lit(WORD))


def fixed_width(text: Column) -> Column:
    """Text in four bytes a character, where an offset is found without reading what precedes it."""
    return F.encode(text, "UTF-32")


def cut(wide: Column, begin: Column, end: Column) -> Column:
    """Characters ``begin`` to ``end`` (from 0, inclusive) of a :func:`fixed_width` text.

    Null for a span that is empty, unknown or not inside the text.
    """
    inside = (begin >= 0) & (end >= begin) & (4 * end < F.octet_length(wide))
    return F.when(inside, F.decode(F.substring(wide, 4 * begin + 1, 4 * (end - begin + 1)), "UTF-32"))
