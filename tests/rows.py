"""Row comparison helpers: multiset equality with a float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((1, f"{float(v):.6g}"))
        elif isinstance(v, (datetime.datetime, datetime.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, label: str = "") -> None:
    actual = sorted((tuple(r) for r in actual), key=_sort_key)
    expected = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e)), f"{label}: {a} != {e}"
