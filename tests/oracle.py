"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("box_scores", "players", "teams", "schedule", "injuries", "roster", "profile_cache")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, dt.datetime) and v.time() == dt.time():
                v = v.date()
            if hasattr(v, "isoformat") and not isinstance(v, str):
                v = v.isoformat()
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))


def same(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and the expected pandas frame (order-free)."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    problems = []
    if sorted(got.columns) != sorted(cols):
        return [f"columns differ: {list(got.columns)} vs {cols}"]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    g, e = _rows(got, cols), _rows(expected, cols)
    for i, (x, y) in enumerate(zip(g, e)):
        if not all(same(a, b, rel) for a, b in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
