"""Physical-plan properties: filters reach the scan, columns are pruned, no Cartesian products,
Python only where the forest and the multi-time baselines need it, per-group limits before shuffles."""

from __future__ import annotations

import pytest

from logscope.operators import incidents, signals, triage
from logscope.plans.common import load_logs
from logscope.plans.incidents import evaluate


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return load_logs(spark, sf001)


def test_window_filter_and_pruning_reach_scan(logs):
    p = plan(triage.slowest_routes(logs))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    pushed = scan[scan.index("PushedFilters"):]
    assert "EqualTo(event_type,http_request)" in pushed and "GreaterThanOrEqual(ingest_timestamp" in pushed
    assert "LessThanOrEqual(ingest_timestamp" in pushed
    read = scan[scan.index("ReadSchema"):]
    assert "error_message" not in read and "raw_envelope" not in read


@pytest.mark.parametrize("build", [
    lambda logs: signals.anomaly_signals(logs, materialize=False),
    lambda logs: triage.deployment_error_breakdown(logs),
    lambda logs: signals.forwarder_freshness_filled(logs),
])
def test_no_cartesian_products_or_python(logs, build):
    p = plan(build(logs))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in p, bad


def test_evidence_limits_before_shuffle(logs):
    top = evaluate(logs).top
    p = plan(incidents.evidence_rows(top, logs))
    assert "WindowGroupLimit" in p
    assert "BroadcastHashJoin" in p or "BroadcastNestedLoopJoin" not in p


def test_newest_feeds_are_top_k(logs):
    assert "TakeOrderedAndProject" in plan(triage.recent_requests(logs))
