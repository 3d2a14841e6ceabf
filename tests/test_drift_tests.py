"""Drift significance tests against a brute-force computation of the same statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from logscope.operators import monitor
from logscope.plans.common import load_logs


def brute(pdf: pd.DataFrame) -> dict:
    pdf = pdf.copy()
    pdf["w"] = pdf["ingest_timestamp"].dt.floor("h").dt.tz_localize(None)
    groups = {w: g for w, g in pdf.groupby("w")}
    out = {}
    for w, cur in groups.items():
        prev = groups.get(w - pd.Timedelta(hours=1))
        if prev is None:
            continue
        e1, n1 = cur["severity"].isin(["ERROR", "CRITICAL"]).sum(), len(cur)
        e0, n0 = prev["severity"].isin(["ERROR", "CRITICAL"]).sum(), len(prev)
        p = (e1 + e0) / (n1 + n0)
        se = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
        z = (e1 / n1 - e0 / n0) / se if se > 0 else None
        c1 = cur["severity"].fillna("<null>").value_counts()
        c0 = prev["severity"].fillna("<null>").value_counts()
        cats = sorted(set(c1.index) | set(c0.index))
        chi = 0.0
        for c in cats:
            o1, o0 = c1.get(c, 0), c0.get(c, 0)
            tot = o1 + o0
            x1, x0 = n1 * tot / (n1 + n0), n0 * tot / (n1 + n0)
            chi += (o1 - x1) ** 2 / x1 + (o0 - x0) ** 2 / x0
        d1, d0 = np.sort(cur["duration_ms"].dropna().to_numpy()), np.sort(prev["duration_ms"].dropna().to_numpy())
        ks = None
        if len(d1) and len(d0):
            grid = np.union1d(d1, d0)
            ks = float(np.max(np.abs(np.searchsorted(d1, grid, "right") / len(d1) - np.searchsorted(d0, grid, "right") / len(d0))))
        out[w.to_pydatetime()] = (z, chi if len(cats) > 1 else None, ks)
    return out


def test_statistics_match_brute_force(spark, sf001):
    logs = load_logs(spark, sf001)
    got = monitor.drift_tests(logs).collect()
    want = brute(logs.select("ingest_timestamp", "severity", "duration_ms").toPandas())
    assert len(got) == 3 * len(want) and len(want) > 0
    index = {"error_rate": 0, "severity": 1, "duration_ms": 2}
    for r in got:
        expected = want[r.window_start_time][index[r.column_name]]
        if expected is None:
            assert r.statistic is None
        else:
            assert math.isclose(r.statistic, expected, rel_tol=1e-9, abs_tol=1e-12), (r, expected)
            assert 0.0 <= r.p_value <= 1.0


def test_p_values(spark):
    from tests.builders import T, frame, row
    from datetime import timedelta
    rows = [row(T - timedelta(minutes=90) + timedelta(seconds=i), severity="ERROR" if i < 10 else "INFO", duration_ms=float(i))
            for i in range(100)]
    rows += [row(T - timedelta(minutes=30) + timedelta(seconds=i), severity="ERROR" if i < 30 else "INFO", duration_ms=float(i) + 50)
             for i in range(100)]
    out = {r.column_name: r for r in monitor.drift_tests(frame(spark, rows)).filter(F.col("window_start_time") == F.lit(T - timedelta(minutes=60))).collect()}
    z = out["error_rate"].statistic
    assert math.isclose(out["error_rate"].p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-6)
    chi = out["severity"].statistic
    # Two severity categories: one degree of freedom.
    assert math.isclose(out["severity"].p_value, math.erfc(math.sqrt(chi / 2)), rel_tol=1e-9)
    lam = out["duration_ms"].statistic * math.sqrt(100 * 100 / 200)
    series = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * lam * lam) for j in range(1, 101))
    assert math.isclose(out["duration_ms"].p_value, series, rel_tol=1e-9)
