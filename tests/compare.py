"""Result comparison helpers: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ["log_events", "baseline_logs", "landing_lines", "service_repos", "sent_incidents"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime.combine(v, datetime.min.time())
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual if ordered else sorted(actual, key=_sort_key)
    e = expected if ordered else sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_)
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x} != {y}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {x} != {y}"
            else:
                assert x == y, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())
