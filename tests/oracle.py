"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "float", round(x, 6)) for x in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
            if str(x)[:10] != str(y)[:10]:
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> int:
    """Both sides as sorted row lists with equal columns; floats within tolerance."""
    cols = spark_df.columns
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    right = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    bad = [(a, b) for a, b in zip(left, right) if not rows_equal(a, b, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(left)
