"""Comparison of query results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    """A comparable plain value: NaN as 'NaN', missing as None, times as UTC text."""
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.strftime("%Y-%m-%d")
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:+030.6f}") if isinstance(v, float) and not isinstance(v, bool)
                 else (1, repr(v)) for v in row)


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= max(1e-6, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_cols, actual, expected_cols, expected, rel: float = 1e-9) -> None:
    """Same columns, and the same rows in any order (floats within ``rel``).

    Rows are plain tuples (Spark ``collect()``, DuckDB ``fetchall()``), which
    keep null and NaN apart.
    """
    assert list(actual_cols) == list(expected_cols), (list(actual_cols), list(expected_cols))
    a = sorted(rows(actual), key=_key)
    e = sorted(rows(expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
