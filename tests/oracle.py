"""Helpers that run DuckDB SQL over a table folder and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, digits: int = 9):
    """A hashable, comparable form of a Spark or DuckDB value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def compare(spark_df, tables_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between a Spark result and DuckDB SQL (empty when they match)."""
    s_cols = spark_df.columns
    s_rows = sorted((tuple(normalize(v, digits) for v in r) for r in spark_df.collect()), key=_key)
    d_cols, d_raw = duckdb_rows(tables_dir, sql)
    d_rows = sorted((tuple(normalize(v, digits) for v in r) for r in d_raw), key=_key)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}")
    from collections import Counter

    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_s = list((s_count - d_count).elements())
    only_d = list((d_count - s_count).elements())
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in spark, e.g. {only_s[:2]}")
        problems.append(f"{len(only_d)} rows only in duckdb, e.g. {only_d[:2]}")
    return problems
