"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare_rows(spark_rows, other_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists (empty when they match).

    Numbers compare with a small tolerance; unless ``ordered`` the rows are
    compared as multisets.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in other_rows]
    if not ordered:
        left = normalize_rows(left)
        right = normalize_rows(right)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems


def collect(df: DataFrame):
    return df.collect()
