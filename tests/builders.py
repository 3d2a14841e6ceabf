"""Small log tables built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from logscope.schema import LOG_COLUMNS, LOG_SCHEMA

T = datetime(2024, 1, 31, tzinfo=timezone.utc)


def row(ts: datetime, **fields) -> tuple:
    values = {c: None for c in LOG_COLUMNS}
    values.update(fields)
    values["ingest_timestamp"] = ts
    values["source_timestamp"] = fields.get("source_timestamp", ts - timedelta(seconds=1))
    values["log_date"] = ts.date()
    return tuple(values[c] for c in LOG_COLUMNS)


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def request(ts, service="backend", route="/api/x", status=200, duration=100.0, severity="INFO", **extra):
    return row(ts, service=service, route=route, status_code=status, duration_ms=duration, severity=severity,
               event_type="http_request", method="GET", **extra)


def failed_request(ts, service="backend", route="/api/x", duration=100.0, **extra):
    return request(ts, service, route, 500, duration, "ERROR", error_type="TimeoutError",
                   error_signature=f"TimeoutError:{route}", **extra)


def incident_rows(spike_requests: int = 25, baseline_failures=(1, 2, 3, 1, 2, 3), durations=(180, 200, 220, 180, 200, 220),
                  healthy=(9, 10, 11, 9, 10, 11), retries=(1, 2, 3, 1, 2, 3), spike_healthy=2, spike_retries=6) -> list[tuple]:
    """Six baseline bins (60..210 minutes before T) and one spike bin (5 minutes before T)."""
    rows = []
    starts = [T - timedelta(minutes=m) for m in (60, 90, 120, 150, 180, 210)]
    for b, fails, dur, ok, retry in zip(starts, baseline_failures, durations, healthy, retries):
        for i in range(50):
            ts = b + timedelta(seconds=5 + i)
            rows.append(failed_request(ts, duration=float(dur)) if i < fails else request(ts, duration=float(dur)))
        for i in range(ok):
            rows.append(row(b + timedelta(seconds=10 + i), service="log-forwarder", event_type="batch_sent", severity="INFO"))
        for i in range(retry):
            rows.append(row(b + timedelta(seconds=70 + i), service="log-forwarder", event_type="batch_retry", severity="WARNING"))
    spike = T - timedelta(minutes=5)
    for i in range(spike_requests):
        rows.append(failed_request(spike + timedelta(seconds=5 + i), duration=9000.0))
    for i in range(spike_healthy):
        rows.append(row(spike + timedelta(seconds=10 + i), service="log-forwarder", event_type="health_check", severity="INFO"))
    for i in range(spike_retries):
        rows.append(row(spike + timedelta(seconds=70 + i), service="log-forwarder", event_type="batch_retry", severity="WARNING"))
    rows.append(row(T - timedelta(minutes=20), service="backend", event_type="deployment", deployment_sha="abc1234",
                    severity="INFO"))
    return rows
