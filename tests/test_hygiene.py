"""Cleaned log rows and the delivery audit on planted rows and against plain recounts."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from logscope.operators import hygiene
from logscope.plans.common import load_logs
from tests.builders import T, frame, row


def test_one_spelling_per_value(spark):
    given = [dict(service=" Backend\t", severity=" warn", method="get", route="/API/Items/482/7x/9/?q=1", error_type="E", error_signature="old", deployment_sha=""),
             dict(service="  ", severity="error\n", route="/", page="/Cart//", error_type="E", error_signature="old"),
             dict(route="?x", page="/1/2 /", error_type="E", error_signature="old"), dict(error_type="E", error_signature="E:/Kept"),
             dict(route="12", error_type="", error_signature="Kept"), dict(route="//", error_message=" as is ")]
    once = hygiene.clean_logs(frame(spark, [row(T + timedelta(seconds=i), **g) for i, g in enumerate(given)]))
    got = [(r.service, r.severity, r.method, r.route, r.page, r.error_signature, r.deployment_sha) for r in once.orderBy("ingest_timestamp").collect()]
    assert got == [("backend", "WARNING", "GET", "/api/items/{id}/7x/{id}", None, "E:/api/items/{id}/7x/{id}", None),
                   (None, "ERROR", None, "/", "/cart", "E:/", None), (None, None, None, None, "/{id}/{id}", "E:/{id}/{id}", None),
                   (None, None, None, None, None, "E:/Kept", None), (None, None, None, "{id}", None, "Kept", None), (None, None, None, "/", None, None, None)]


def test_cleaning_twice_changes_nothing(spark, odd):
    logs = load_logs(spark, odd)
    once = hygiene.clean_logs(logs)
    twice = hygiene.clean_logs(once)
    assert once.count() == logs.count() and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_delivery_audit_equals_a_recount(spark, odd):
    logs = load_logs(spark, odd)
    groups, ids = defaultdict(lambda: [0, 0, 0, 0, 0, []]), set()
    rows = logs.select("log_date", "service", "insert_id", "ingest_timestamp", "source_timestamp").collect()
    for r in sorted(rows, key=lambda r: (r.ingest_timestamp, r.log_date, r.service is None, r.service or "")):
        g = groups[r.log_date, r.service]
        g[0] += 1
        g[1] += r.insert_id is None
        g[2] += r.insert_id in ids
        ids |= {r.insert_id} - {None}
        if r.source_timestamp is not None:
            g[5].append((r.ingest_timestamp - r.source_timestamp).total_seconds())
            g[3] += g[5][-1] > 300
            g[4] += g[5][-1] < 0
    found = {(r.log_date, r.service): r for r in hygiene.delivery_audit(logs).collect()}
    assert found.keys() == groups.keys()
    for key, (total, without, again, late, ahead, lags) in groups.items():
        r = found[key]
        assert (r.total, r.without_id, r.redelivered, r.late, r.ahead) == (total, without, again, late, ahead), key
        if lags:
            assert (r.median_lag_s, r.p95_lag_s) == pytest.approx(tuple(np.quantile(lags, [0.5, 0.95])), abs=1e-6)
        else:
            assert r.median_lag_s is r.p95_lag_s is None
