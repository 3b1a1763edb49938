"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def same(a, b, tol=1e-9):
    a, b = norm(a), norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_rows_equal(got, want, columns, ordered=True, tol=1e-9):
    g = [tuple(norm(r[c]) for c in columns) for r in got]
    w = [tuple(norm(r[c]) for c in columns) for r in want]
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert same(x, y, tol), f"row {i} differs:\n got  {x}\n want {y}"
