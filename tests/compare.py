"""Comparing result rows as bags, tolerant to float rounding in the last digits."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def bag_diff(left, right, limit: int = 5) -> str:
    a, b = as_bag(left), as_bag(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left ({sum((a - b).values())}): {only_a}\nonly right ({sum((b - a).values())}): {only_b}"


def same_bag(left, right) -> bool:
    return as_bag(left) == as_bag(right)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
