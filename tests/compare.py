"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import math
import os
from pathlib import Path

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    if hasattr(v, "date") and type(v).__name__ == "date":
        return pd.Timestamp(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    return (2, str(v))


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def _close(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (
        f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}")
    cols = list(expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re in zip(a, e):
        assert all(_close(x, y, tol) for x, y in zip(ra, re)), f"row differs:\n{ra}\n{re}"


def present_folders(*names: str) -> list[str]:
    """The named table folders that exist under TEST_DATA_DIR (the small
    folder with nulls and repeated keys may be absent)."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return [n for n in names if (root / n).is_dir()]


def odd_or_smallest() -> str:
    """The folder with nulls and repeated keys when present, else sf0.001."""
    return (present_folders("odd") or ["sf0.001"])[0]
