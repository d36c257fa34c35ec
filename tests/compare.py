"""Multiset comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, Decimal):
        return ("f", float(f"{float(v):.12g}"))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def assert_same_rows(actual, expected, limit=5):
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    msg = (f"{len(actual)} actual vs {len(expected)} expected rows; "
           f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; "
           f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}")
    assert not missing and not extra, msg
