"""Compare a query's DataFrame with DuckDB SQL over the same Parquet tables.

Used by the test suite: the SQL states what a query returns, DuckDB computes
it independently, and the two row sets must agree up to float tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd

TABLE_NAMES = ["stations", "charging_sessions", "route_requests", "road_legs", "pair_predictions", "city_boundaries"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, (int, float)) else (1, float(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when the Spark rows equal the DuckDB rows (as multisets)."""
    got = spark_df.toPandas()
    want = duckdb_rows(sql, data_dir)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"first differing row: spark {x} vs duckdb {y}"
    return True, f"{len(a)} rows agree"
