"""Order-free comparison of result tables."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, Decimal):  # DuckDB hands decimals over as floats
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, bad[:5]
