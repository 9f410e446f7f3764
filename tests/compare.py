"""Order-insensitive comparison of query results with tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (dt.date, dt.datetime)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ if v is not None else ""), v if v is not None else 0)
                 if not isinstance(v, float) else (False, "num", round(v, 6)) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    out = [tuple(float(v) if isinstance(v, int) and not isinstance(v, bool) else v for v in r) for r in out]
    return sorted(out, key=_key)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual, expected, context=""):
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"{context}: row width differs at {i}"
        for j, (x, y) in enumerate(zip(ra, re)):
            assert close(x, y), f"{context}: row {i} col {j}: {x!r} != {y!r}\n  actual {ra}\n  expect {re}"
