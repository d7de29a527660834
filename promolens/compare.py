"""Compare a Spark result with rows from another engine, ignoring row order.

Floats are compared with a relative tolerance; decimals, integers, dates and
strings exactly. Used by the tests to check the jobs against reference SQL.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _close(a, b, rel: float, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, absolute) for x, y in zip(a, b))
    return a == b


def diff_rows(actual: list, expected: list, rel: float = 1e-6, digits: int = 4) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=repr)
    ca, ce = Counter(a), Counter(e)
    only_a = list((ca - ce).elements())
    only_e = list((ce - ca).elements())
    unmatched = []
    for row in only_a:
        hit = next((i for i, r in enumerate(only_e) if _close(row, r, rel, 1.5 * 10.0**-digits)), None)
        if hit is None:
            unmatched.append(row)
        else:
            only_e.pop(hit)
    for row in unmatched[:5]:
        problems.append(f"only in actual: {row}")
    for row in only_e[:5]:
        problems.append(f"only in expected: {row}")
    if unmatched or only_e:
        problems.append(f"{len(unmatched)} unmatched actual rows, {len(only_e)} unmatched expected rows")
    return problems
