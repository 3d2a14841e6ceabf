"""Hand-computed detector cases: one planted incident with known scores, and gate boundaries."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from logscope.operators import alerts, signals
from tests.builders import T, failed_request, frame, incident_rows, request, row


@pytest.fixture(scope="module")
def incident(spark):
    return frame(spark, incident_rows())


def only(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_error_rate_score(incident):
    r = only(signals.error_rate_anomalies(incident, T))
    assert (r.anomaly_score, r.baseline, r.actual, r.severity, r.total, r.errors) == (53.666, 0.04, 1.0, "critical", 25, 25)
    assert r.time_window_start == (T - timedelta(minutes=5)).replace(tzinfo=None)


def test_latency_score(incident):
    r = only(signals.latency_anomalies(incident, T))
    assert (r.anomaly_score, r.baseline, r.actual, r.severity) == (491.935, 200.0, 9000.0, "critical")


def test_signature_score(incident):
    r = only(signals.signature_spikes(incident, T))
    assert (r.anomaly_score, r.baseline, r.actual, r.severity) == (25.715, 2.0, 25.0, "critical")


def test_forwarder_drop_score(incident):
    r = only(signals.forwarder_freshness_drops(incident, T))
    assert (r.anomaly_score, r.baseline, r.actual, r.severity) == (8.944, 10.0, 2.0, "warning")


def test_forwarder_failure_score(incident):
    r = only(signals.forwarder_failure_spikes(incident, T))
    assert (r.anomaly_score, r.baseline, r.actual, r.severity, r.event_type) == (4.472, 2.0, 6.0, "error", "batch_retry")


def test_post_deploy_regression(incident):
    r = only(signals.post_deploy_regressions(incident, T))
    assert (r.anomaly_score, r.deployment_sha, r.severity) == (53.666, "abc1234", "critical")


def test_union_has_all_six(incident):
    rows = signals.anomaly_signals(incident, T).collect()
    assert sorted(r.signal_name for r in rows) == sorted(name for name, _, _ in signals.DETECTORS.values())
    scores = [r.anomaly_score for r in rows]
    assert scores == sorted(scores, reverse=True)
    assert all(r.expected == r.baseline and r.ingest_timestamp == r.time_window_start for r in rows)


@pytest.mark.parametrize("spike,fires", [(19, False), (20, True)])
def test_request_gate(spark, spike, fires):
    df = frame(spark, incident_rows(spike_requests=spike))
    assert (signals.error_rate_anomalies(df, T).count() == 1) is fires


def test_constant_baseline_gives_nothing(spark):
    df = frame(spark, incident_rows(baseline_failures=(2, 2, 2, 2, 2, 2)))
    assert signals.error_rate_anomalies(df, T).count() == 0


def test_one_baseline_bin_gives_nothing(spark):
    b = T - timedelta(minutes=60)
    rows = [failed_request(b + timedelta(seconds=i)) if i < 2 else request(b + timedelta(seconds=i)) for i in range(50)]
    rows += [failed_request(T - timedelta(minutes=5) + timedelta(seconds=i)) for i in range(25)]
    assert signals.error_rate_anomalies(frame(spark, rows), T).count() == 0


def test_bin_at_detect_boundary_is_detection(spark):
    rows = incident_rows(spike_requests=0)
    edge = T - timedelta(minutes=15)
    rows += [failed_request(edge + timedelta(seconds=i)) for i in range(25)]
    r = only(signals.error_rate_anomalies(frame(spark, rows), T))
    assert r.time_window_start == edge.replace(tzinfo=None)


def test_null_error_type_matches_no_baseline(spark):
    df = frame(spark, incident_rows()).withColumn("error_type", F.lit(None).cast("string"))
    assert signals.signature_spikes(df, T).count() == 0


def test_negative_and_null_durations_left_out(spark):
    rows = incident_rows()
    spike = T - timedelta(minutes=5)
    rows += [request(spike + timedelta(seconds=40 + i), duration=-1.0) for i in range(30)]
    rows += [request(spike + timedelta(seconds=80 + i), duration=None) for i in range(30)]
    r = only(signals.latency_anomalies(frame(spark, rows), T))
    assert r.total == 25 and r.actual == 9000.0


def test_silent_forwarder(spark):
    rows = incident_rows(spike_healthy=0)
    start = T - timedelta(days=2)
    for k in range(int((timedelta(days=2) - timedelta(minutes=20)) / timedelta(minutes=5)) + 1):
        b = start + timedelta(minutes=5 * k)
        rows += [row(b + timedelta(seconds=20 + i), service="log-forwarder", event_type="batch_acked") for i in range(9 + k % 3)]
    df = frame(spark, rows)
    assert signals.forwarder_freshness_drops(df, T).count() == 0
    filled = signals.forwarder_freshness_filled(df, T).collect()
    assert len(filled) == 3 and all(r.actual == 0.0 for r in filled)
    stale = alerts.forwarder_stale(df, T).collect()
    assert len(stale) == 1 and stale[0].minutes_since_last_seen > 10


@pytest.mark.parametrize("seconds,fires", [(659, False), (660, True)])
def test_stale_boundary(spark, seconds, fires):
    df = frame(spark, [row(T - timedelta(seconds=seconds), service="log-forwarder", event_type="health_check")])
    assert (alerts.forwarder_stale(df, T).count() == 1) is fires


def test_two_deployments_give_two_rows(spark):
    rows = incident_rows()
    rows.append(row(T - timedelta(minutes=90), service="backend", event_type="deployment", deployment_sha="def5678"))
    assert signals.post_deploy_regressions(frame(spark, rows), T).count() == 2


def test_scores_invariant_to_row_order(spark):
    rows = incident_rows()
    a = signals.anomaly_signals(frame(spark, rows), T, ordered=False).collect()
    b = signals.anomaly_signals(frame(spark, list(reversed(rows))).repartition(7), T, ordered=False).collect()
    def key(r):
        return (r.signal_name, str(r.route), r.time_window_start)

    assert sorted(a, key=key) == sorted(b, key=key)
