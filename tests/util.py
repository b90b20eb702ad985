"""Helpers for comparing query results as multisets."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(a: Counter, b: Counter, n: int = 3) -> str:
    return f"only left: {list((a - b).items())[:n]}\nonly right: {list((b - a).items())[:n]}"
