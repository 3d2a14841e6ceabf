"""Signals at many times in one pass equal the detectors run separately at each time."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from logscope.operators import signal_history, signals
from tests.builders import T, frame, incident_rows, request, row


def _rows():
    rows = incident_rows()
    # A row stamped exactly on a bin start, and a second deployment, exercise the partial bin at t.
    rows.append(request(T - timedelta(minutes=5), status=500, severity="ERROR"))
    rows.append(row(T - timedelta(minutes=10), service="log-forwarder", event_type="batch_retry", severity="WARNING"))
    return rows


def test_matches_per_time_detectors(spark):
    logs = frame(spark, _rows())
    times = [T - timedelta(minutes=5 * i) for i in range(8)]
    multi = signal_history.signals_over_time(logs, times).checkpoint(eager=True)
    assert multi.count() > 0
    for t in times:
        single = signals.anomaly_signals(logs.filter(F.col("ingest_timestamp") <= F.lit(t)), t, ordered=False)
        at_t = multi.filter(F.col("as_of") == F.lit(t)).drop("as_of")
        assert at_t.exceptAll(single).count() == 0 and single.exceptAll(at_t).count() == 0, t


def test_backfill_resumes_without_duplicates(spark):
    logs = frame(spark, _rows())
    dest = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "store")
    start, end = T - timedelta(minutes=30), T
    first = signal_history.backfill_signals(logs, start, start + timedelta(minutes=10), dest, chunk=2)
    n_first = first.count()
    full = signal_history.backfill_signals(logs, start, end, dest, chunk=3)
    again = signal_history.backfill_signals(logs, start, end, dest, chunk=3)
    assert again.count() == full.count() >= n_first
    assert spark.read.parquet(f"{dest}/done").count() == 7
    fresh = signal_history.backfill_signals(logs, start, end, os.path.join(tempfile.mkdtemp(prefix="bf-"), "s"), chunk=10)
    assert fresh.exceptAll(full).count() == 0 and full.exceptAll(fresh).count() == 0


def test_materialize_rerun_is_stable(spark):
    logs = frame(spark, _rows())
    dest = os.path.join(tempfile.mkdtemp(prefix="mat-"), "signals")
    times = [T - timedelta(minutes=5), T]
    a = signal_history.materialize_signals(logs, times, dest).collect()
    b = signal_history.materialize_signals(logs, times, dest).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str) and len(a) > 0
