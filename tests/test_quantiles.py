"""Exact quantiles equal Spark's in-memory percentile, including NULL keys, ties and groups spread over partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logscope.functions.quantiles import group_quantiles
from logscope.plans.common import load_logs

PROBS = [0.0, 0.5, 0.95, 0.99, 1.0]
NAMES = ["p0", "p50", "p95", "p99", "p100"]


@pytest.mark.parametrize("keys", [["route", "service"], ["environment"]])
def test_equals_percentile(spark, odd, keys):
    logs = load_logs(spark, odd)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep every range, however small
    try:
        got = sorted(map(tuple, group_quantiles(logs, keys, "duration_ms", PROBS, NAMES).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = logs.filter("duration_ms is not null").groupBy(*keys).agg(
        F.count(F.lit(1)), *[F.percentile("duration_ms", F.lit(p)).cast("double") for p in PROBS])
    assert got == sorted(map(tuple, want.collect()), key=str)


def test_no_values_no_rows(spark):
    rows = spark.createDataFrame([("a", None)], "k string, v double")
    assert group_quantiles(rows, ["k"], "v", [0.5], ["p50"]).count() == 0
