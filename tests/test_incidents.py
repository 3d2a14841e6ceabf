"""Routing, policy, titles, payload and outbox rules on small made-up signal tables."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import types as Types

from logscope.operators import incidents
from logscope.plans.incidents import run_incident_cycle
from logscope.schema import SENT_INCIDENTS_SCHEMA, SERVICE_REPOS_SCHEMA, SIGNAL_SCHEMA
from tests.builders import T, frame, incident_rows

BIN = datetime(2024, 1, 30, 23, 55)


def signal(rank, anomaly_type="APPLICATION_ERROR", severity="critical", service="backend", route="/api/x",
           signature=None, sha=None, alert="Error Signature Spike", name="error_signature_spike", error_type=None):
    return dict(rank=rank, ingest_timestamp=BIN, alert_name=alert, severity=severity, anomaly_type=anomaly_type,
                signal_name=name, service=service, route=route, error_type=error_type, error_signature=signature,
                deployment_sha=sha, deployed_at=None, anomaly_score=10.0 - rank, baseline=1.0, actual=5.0, expected=1.0,
                total=None, errors=None, time_window_start=BIN, time_window_end=BIN + timedelta(minutes=5),
                dimensions='{"service":"backend"}', sql_view="v", sql_query_ref="r")


def top_frame(spark, rows):
    schema = Types.StructType([Types.StructField("rank", Types.IntegerType())] + SIGNAL_SCHEMA.fields)
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


# Made-up service map: placeholders, overrides, an empty and a NULL override.
REPOS = [
    ("backend", "<ORG>/backend", 1, "default"),
    ("frontend", "<ORG>/web", 2, "default"),
    ("worker", "<ORG>/worker", 3, "default"),
    ("backend", "acme/backend", 1, "override"),
    ("frontend", "", 2, "override"),
    ("worker", None, 3, "override"),
    ("auth", "acme/identity", 4, "override"),
]


def test_route_incidents_rules(spark):
    repos = spark.createDataFrame(REPOS, SERVICE_REPOS_SCHEMA)
    top = top_frame(spark, [signal(1, service="backend"), signal(2, service="frontend"), signal(3, service="nope"),
                            signal(4, service=None)])
    got = {r.rank: r.target_repo for r in incidents.route_incidents(top, repos).collect()}
    assert got == {1: "acme/backend", 2: "acme/backend", 3: "acme/backend", 4: "acme/backend"}
    got = {r.rank: r.target_repo for r in incidents.route_incidents(top, repos, fallback_repo="acme/fallback").collect()}
    assert got == {1: "acme/backend", 2: "acme/fallback", 3: "acme/fallback", 4: "acme/fallback"}


def test_only_placeholders_give_null(spark):
    repos = spark.createDataFrame([("backend", "<ORG>/backend", 1, "default")], SERVICE_REPOS_SCHEMA)
    top = top_frame(spark, [signal(1)])
    assert incidents.route_incidents(top, repos).collect()[0].target_repo is None


def test_policy_truth_table(spark):
    top = top_frame(spark, [
        signal(1, signature="TimeoutError:/api/x"),
        signal(2, anomaly_type="FORWARDER_STALE", route=None, severity="warning", alert="Forwarder Freshness Drop",
               name="forwarder_freshness_drop", service="log-forwarder"),
        signal(3, anomaly_type="HIGH_LATENCY", severity="warning", alert="Route Latency Anomaly"),
        signal(4, route=None, signature="E:/x", alert="Route Latency Anomaly"),
    ])
    routed = spark.createDataFrame([(1, "backend", "acme/backend"), (2, "log-forwarder", None), (3, "backend", "<ORG>/x"),
                                    (4, "backend", "acme/backend")], "rank int, service string, target_repo string")
    got = {r.rank: (r.handoff_candidate, r.action, r.reasons) for r in incidents.classify_policy(top, routed).collect()}
    assert got[1] == (True, "copilot_candidate", ["scoped_actionable_mapped"])
    assert got[2] == (False, "issue_only", ["no_repository", "unsafe_type", "no_scope", "no_code_hint", "low_severity"])
    assert got[3] == (False, "issue_only", ["placeholder_repository", "low_severity"])
    assert got[4][0] is True


def test_no_code_hint(spark):
    top = top_frame(spark, [signal(1, alert="Odd", name="odd_signal", service="svc")])
    routed = spark.createDataFrame([(1, "svc", "acme/svc")], "rank int, service string, target_repo string")
    assert incidents.classify_policy(top, routed).collect()[0].reasons == ["no_code_hint"]


def test_title_and_labels(spark):
    top = top_frame(spark, [signal(1, route="", signature="E:/y"), signal(2, route=None, severity=None, alert=None)])
    got = {r.rank: (r.title, r.labels) for r in incidents.incident_title(top).collect()}
    assert got[1] == ("[Anomaly] Error Signature Spike (E:/y)", ["anomaly-signal", "observability", "critical"])
    assert got[2] == ("[Anomaly] Anomaly Signal (backend)", ["anomaly-signal", "observability", "error"])


def test_incident_id_and_payload(spark):
    top = top_frame(spark, [signal(1, signature="E:/x"), signal(2)])
    r = incidents.incident_payload(top, T).collect()[0]
    assert r.incident_id == "error_signature_spike:backend:E:/x:202401302355"
    p = json.loads(r.payload)
    assert p["route"] == "/api/x" and p["deploymentSha"] is None and p["dimensions"] == {"service": "backend"}
    assert [s["anomalyScore"] for s in p["allSignals"]] == [9.0, 8.0]
    assert p["detectedAt"] == "2024-01-31T00:00:00Z"


def test_cycle_is_idempotent(spark):
    logs = frame(spark, incident_rows())
    repos = spark.createDataFrame(REPOS, SERVICE_REPOS_SCHEMA)
    sent = spark.createDataFrame([], SENT_INCIDENTS_SCHEMA)
    dest = os.path.join(tempfile.mkdtemp(prefix="outbox-"), "outbox")
    first = run_incident_cycle(logs, repos, sent, T, dest)
    s1 = first.summary.collect()[0]
    assert s1.outcome == "processed" and s1.issue_created and s1.signal_count == 6
    second = run_incident_cycle(logs, repos, sent, T, dest)
    s2 = second.summary.collect()[0]
    assert not s2.issue_created and s2.handoff_status is None
    assert spark.read.parquet(dest).count() == 1


def test_no_signals_summary(spark):
    empty = top_frame(spark, [])
    routed = spark.createDataFrame([], "rank int, service string, target_repo string")
    policy = spark.createDataFrame([], "rank int, target_repo string, handoff_candidate boolean, action string, reasons array<string>")
    outbox = spark.createDataFrame([], "incident_id string, status string, handoff_status string")
    r = incidents.run_summary(empty, routed, policy, outbox, T).collect()[0]
    assert (r.signal_count, r.critical_count, r.outcome, r.issue_created, r.top_signal) == (0, 0, "no_anomalies", False, None)
