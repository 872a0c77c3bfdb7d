"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql: str, float_round: int = 6) -> int:
    """Rows of ``df`` equal the rows of ``sql`` (as multisets); returns the count."""
    got = rows_of_spark(df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))

    def sortkey(row):
        return _key(tuple(round(x, float_round) if isinstance(x, float) else x for x in row))

    for g, w in zip(sorted(got, key=sortkey), sorted(want, key=sortkey)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b), (g, w)
    return len(got)
