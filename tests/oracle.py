"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 and str(v)[10:] in ("", " 00:00:00") else str(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                ignore: tuple[str, ...] = ()):
    got = spark_df.toPandas()
    cols = [c for c in spark_df.columns if c not in ignore]
    assert list(expected.columns) == list(spark_df.columns), (list(expected.columns), spark_df.columns)
    g = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(got, cols)}
    e = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(expected, cols)}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(e) == len(expected), "duplicate keys in the expected result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    bad = [(k, g[k], e[k]) for k in e if not _close(g[k], e[k], rel)]
    assert not bad, bad[:5]
    return len(g)
