"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def dict_rows(records, columns) -> list[tuple]:
    return [tuple(canon(r[c]) for c in columns) for r in records]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)
    return sorted(a, key=key) == sorted(b, key=key)
