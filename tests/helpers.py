"""Comparison helpers: results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return round(value, 9)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def assert_same_bag(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).items())[:limit]
    extra = list((actual - expected).items())[:limit]
    raise AssertionError(f"rows differ: {sum((expected - actual).values())} missing, "
                         f"{sum((actual - expected).values())} unexpected\nmissing: {missing}\nunexpected: {extra}")


def duck_for_odd():
    """Path of the small tables with nulls and repeats, and a DuckDB connection to them."""
    from tests.conftest import data_dir, duck_for
    root = f"{data_dir()}/odd"
    return root, duck_for(root)
