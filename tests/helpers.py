"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import math

import numpy as np
import pandas as pd


def norm(v):
    """A canonical text form of one value, so Spark and DuckDB results compare exactly."""
    if v is None or v is pd.NaT:
        return "NULL"
    if isinstance(v, float) and math.isnan(v):
        return "NULL"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        return f"{float(v):.4f}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([norm(x) for x in v])
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return str(v)


def canonical(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = df[cols].map(norm)
    return out.sort_values(cols).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None) -> None:
    cols = cols or list(got.columns)
    g, e = canonical(got, cols), canonical(expected, cols)
    if not g.equals(e):
        diff = g.merge(e, how="outer", indicator=True)
        raise AssertionError(
            f"{len(g)} rows against {len(e)} expected; differing rows:\n"
            + diff[diff["_merge"] != "both"].head(10).to_string()
        )
