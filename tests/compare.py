"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(left: list[tuple], right: list[tuple], ordered: bool) -> str | None:
    """None if the two row lists agree, else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    if ordered:
        for i, (a, b) in enumerate(zip(left, right)):
            if len(a) != len(b) or not all(close(x, y) for x, y in zip(a, b)):
                return f"row {i} differs: {a} vs {b}"
        return None
    ca, cb = Counter(left), Counter(right)
    if ca == cb:
        return None
    key = lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)
    sl, sr = sorted(left, key=key), sorted(right, key=key)
    return same_rows(sl, sr, ordered=True)
