"""Comparison of a Spark result with an expected pandas frame, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (bool,)):
        return bool(value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, bool):
        return value
    if isinstance(value, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (int, float, Decimal)):
        return float(value)
    if isinstance(value, str):
        return value
    return str(value)


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((0, "") if v is None else (1, v if not isinstance(v, bool) else int(v))
                                            for v in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, label: str = "") -> None:
    assert list(got.columns) == list(expected.columns), f"{label}: columns {list(got.columns)} != {list(expected.columns)}"
    assert len(got) == len(expected), f"{label}: {len(got)} rows != {len(expected)} expected"
    g_rows, e_rows = _rows(got), _rows(expected)
    bad = []
    for g, e in zip(g_rows, e_rows):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{label}: {len(bad)} differing rows, first: got {bad[0][0]} expected {bad[0][1]}"
