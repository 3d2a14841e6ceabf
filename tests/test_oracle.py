"""Every query with reference SQL matches DuckDB on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import importlib

import pytest

from logscope.operators.sql import load_all
from tests.compare import assert_same_rows, duckdb_result, rows_of, spark_rows

PLAN_MODULES = ["triage", "alerts", "signals", "monitor", "incidents", "ingest"]
DETECTORS = {"error_rate_anomalies", "latency_anomalies", "signature_spikes", "forwarder_freshness_drops",
             "forwarder_failure_spikes", "post_deploy_regressions"}
ORACLES = load_all()


def job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"logscope.plans.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    actual = spark_rows(job(name)(spark, tables))
    expected = duckdb_result(tables, ORACLES[name])
    assert_same_rows(actual, rows_of(expected))


@pytest.mark.parametrize("name", sorted(DETECTORS))
def test_detectors_match_at_sf01(spark, data_root, name):
    tables = f"{data_root}/sf0.1"
    actual = spark_rows(job(name)(spark, tables))
    expected = duckdb_result(tables, ORACLES[name])
    if name != "forwarder_freshness_drops":
        assert len(actual) > 0
    assert_same_rows(actual, rows_of(expected))
