"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sorts by the exact values first: floating-point figures may differ in their last digits."""
    exact = [(x is None, str(type(x)), x if x is not None else 0) for x in row if not isinstance(x, float)]
    return exact, [x for x in row if isinstance(x, float)]


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(got, want, columns=None):
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        if not all(close(a, b) for a, b in zip(x, y)):
            raise AssertionError(f"row {i} differs{' ' + str(columns) if columns else ''}:\n got  {x}\n want {y}")
