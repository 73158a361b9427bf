"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(v):
    """Sort key that tolerates None and mixed types."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6) if not math.isnan(v) else float("inf"))
    if isinstance(v, (int, bool)):
        return (1, float(v))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def rows_of(table, columns: list[str]) -> list[tuple]:
    """Rows of a pyarrow table as tuples, NULL kept apart from NaN."""
    data = table.select(columns).to_pylist()
    return [tuple(_norm(rec[c]) for c in columns) for rec in data]


def sql_table(con, sql: str):
    return con.execute(sql).to_arrow_table()


def assert_same_rows(spark_df, duck_table, rel: float = 1e-9, abs_tol: float = 1e-6,
                     columns: list[str] | None = None) -> None:
    """Assert both results hold the same multiset of rows (floats approximately).

    ``duck_table`` is a pyarrow table, or a DuckDB relation/result.
    """
    if not hasattr(duck_table, "to_pylist"):
        duck_table = duck_table.to_arrow_table()
    cols = columns or list(spark_df.columns)
    assert set(cols) <= set(duck_table.column_names), (
        f"column mismatch: {cols} vs {duck_table.column_names}")
    got = sorted(rows_of(spark_df.toArrow(), cols), key=lambda r: tuple(_key(v) for v in r))
    want = sorted(rows_of(duck_table, cols), key=lambda r: tuple(_key(v) for v in r))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel, abs_tol), f"row {i} differs:\n spark {g}\n sql   {w}"
