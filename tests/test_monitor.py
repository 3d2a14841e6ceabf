"""Profiles against brute force, drift adjacency, and the incremental refresh against a full recomputation."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from logscope.operators import monitor
from logscope.plans.common import load_baseline_logs, load_logs
from logscope.plans.monitor import read_monitor_store, refresh_monitor
from tests.builders import T, failed_request, frame, request, row
from tests.compare import assert_same_rows, rows_of


def test_hourly_profile_matches_pandas(spark, odd):
    logs = load_logs(spark, odd)
    prof = monitor.profile_metrics(logs, granularities=("1 hour",), slices=("service",))
    got = rows_of(prof.filter(F.col("slice_key").isNull()).select(
        "window_start_time", "num_rows", "error_rate", "http_5xx_rate", "p95_duration_ms", "deployment_sha_count").toPandas())
    pdf = logs.select("ingest_timestamp", "severity", "status_code", "duration_ms", "deployment_sha").toPandas()
    pdf["w"] = pdf["ingest_timestamp"].dt.floor("h")
    want = []
    for w, g in pdf.groupby("w"):
        d = g["duration_ms"].dropna().to_numpy()
        want.append((w.to_pydatetime().replace(tzinfo=None), len(g), float(g["severity"].isin(["ERROR", "CRITICAL"]).mean()),
                     float((g["status_code"] >= 500).mean()), float(np.quantile(d, 0.95)) if len(d) else None,
                     int(g["deployment_sha"].dropna().nunique())))
    assert_same_rows(got, want, rel=1e-9)


def test_consecutive_drift_needs_adjacent_window(spark):
    rows = [("1 hour", datetime(2024, 1, 1, h), None, None, n, 0.1, 0.0, 1.0, 2.0, 1) for h, n in ((0, 10), (1, 30), (5, 30))]
    prof = spark.createDataFrame(rows, "granularity string, window_start_time timestamp, slice_key string, slice_value string, "
                                       "num_rows bigint, error_rate double, http_5xx_rate double, p95_duration_ms double, "
                                       "p99_duration_ms double, deployment_sha_count bigint")
    drift = monitor.consecutive_drift(prof).filter(F.col("column_name") == "num_rows").collect()
    assert len(drift) == 1
    r = drift[0]
    assert (r.metric_value, r.baseline_metric_value, r.delta, r.delta_pct, r.drift_type) == (30.0, 10.0, 20.0, 200.0, "CONSECUTIVE")


def test_refresh_equals_full_recomputation(spark, sf001):
    logs = load_logs(spark, sf001)
    base = load_baseline_logs(spark, sf001)
    store = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "store")
    cut = F.lit(datetime(2024, 1, 29))
    refresh_monitor(logs.filter(F.col("ingest_timestamp") < cut), store, base)
    refresh_monitor(logs, store, base)
    full = monitor.profile_metrics(logs)
    stored = read_monitor_store(spark, store)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    full_drift = monitor.consecutive_drift(full)
    stored_drift = read_monitor_store(spark, store, "drift")
    assert stored_drift.exceptAll(full_drift).count() == 0 and full_drift.exceptAll(stored_drift).count() == 0


def test_refresh_replaces_rows_that_are_no_longer_right(spark):
    """Days that lose their drift, their rows or get a snapshot only later."""
    def day(number: int, failures: int) -> list[tuple]:
        at = T - timedelta(days=number) + timedelta(hours=1)
        return [failed_request(at) if i < failures else request(at) for i in range(10)]

    store = os.path.join(tempfile.mkdtemp(prefix="monitor-"), "store")
    snapshot = frame(spark, day(60, 1))
    for days, base in (([day(4, 0), day(3, 5), day(2, 9)], None), ([day(3, 5), day(2, 5)], snapshot), ([day(3, 5)], snapshot)):
        logs = frame(spark, [r for rows in days for r in rows])
        refresh_monitor(logs, store, base)
        full = monitor.profile_metrics(logs)
        wanted = {"profile": full, "drift": monitor.consecutive_drift(full)}
        if base is not None:
            wanted["baseline_drift"] = monitor.baseline_drift(full, base)
        for name, want in wanted.items():
            got = read_monitor_store(spark, store, name)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name


def test_null_shares_follow_the_day_before(spark):
    rows = [row(T - timedelta(days=d), service=s, route=r) for d, s, r in
            [(5, "a", None), (5, "a", "/x"), (4, "a", "/x"), (4, None, "/x"), (2, "a", None)]]
    found = {(r.window_start_time.day, r.slice_key, r.slice_value): (r.num_rows, r.percent_null, r.previous_percent_null, r.percent_null_change)
             for r in monitor.null_share_series(frame(spark, rows), slices=("service",)).filter("column_name = 'route'").collect()}
    assert found == {(26, None, None): (2, 50.0, None, None), (26, "service", "a"): (2, 50.0, None, None), (27, None, None): (2, 0.0, 50.0, -50.0),
                     (27, "service", "a"): (1, 0.0, 50.0, -50.0), (27, "service", None): (1, 0.0, None, None),
                     (29, None, None): (1, 100.0, None, None), (29, "service", "a"): (1, 100.0, None, None)}


def test_null_shares_equal_the_column_profile(spark, odd):
    logs = load_logs(spark, odd)
    keys = ["window_start_time", "slice_key", "slice_value", "column_name", "num_rows", "percent_null"]
    got, want = monitor.null_share_series(logs).select(*keys), monitor.profile_columns(logs).select(*keys)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_recent_drift_equals_full_history(spark, sf001):
    from logscope.operators import alerts
    logs = load_logs(spark, sf001)
    full = alerts.drift_alert(monitor.consecutive_drift(monitor.profile_metrics(logs)), metric=None)
    recent = alerts.drift_alert(alerts.recent_consecutive_drift(logs), metric=None)
    assert full.count() > 0
    assert full.exceptAll(recent).count() == 0 and recent.exceptAll(full).count() == 0


def test_latency_per_slice_and_custom_metrics(spark, odd):
    logs = load_logs(spark, odd)
    staging = {"staging_rows": F.count_if(F.col("environment") == "staging")}
    rows = monitor.profile_metrics(logs, granularities=("1 day",), slices=("service", "environment"), extra_metrics=staging)
    day = F.date_trunc("day", "ingest_timestamp")
    p95 = F.percentile("duration_ms", F.lit(0.95)).cast("double")
    for key, group in ((None, []), ("service", ["service"]), ("environment", ["environment"])):
        value = F.col(group[0]) if group else F.lit(None).cast("string")
        want = logs.groupBy(day.alias("w"), value.alias("v")).agg(p95, staging["staging_rows"], F.count(F.lit(1)))
        got = rows.filter(F.col("slice_key").eqNullSafe(F.lit(key))).select(
            "window_start_time", "slice_value", "p95_duration_ms", "staging_rows", "num_rows")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    snapshot = monitor.snapshot_metrics(logs).filter("slice_key is null").first()
    assert snapshot.p95_duration_ms == logs.agg(p95).first()[0]


def test_column_profile_shuffles_each_value_count_once_for_all_slices(spark):
    logs = frame(spark, [row(T, service="a", insert_id="1"), row(T, service="b", insert_id="1"), row(T, service="b", insert_id=None)])
    profile = monitor.profile_columns(logs)
    exchanges = [line for line in profile._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if "slice_key#" in line and " v#" in line]
    ids = {(r.slice_key, r.slice_value): (r.num_rows, r.num_nulls, r.distinct_count)
           for r in profile.filter("column_name = 'insert_id' and (slice_key is null or slice_key = 'service')").collect()}
    assert ids == {(None, None): (3, 1, 1), ("service", "a"): (1, 0, 1), ("service", "b"): (2, 1, 1)}
