"""Comparing query results as multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame, Row


def plain(v, digits: int = 6):
    """A hashable, engine-neutral form of a value."""
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, plain(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(plain(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return round(float(v), digits)
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(plain(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> None:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}")
