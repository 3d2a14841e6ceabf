"""Table maintenance laws: dedupe, compaction, purge and partitioned appends."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from logscope.plans.common import load_logs
from logscope.sources import tables
from logscope.schema import LOG_COLUMNS


def test_dedupe_laws(spark, odd):
    logs = load_logs(spark, odd)
    once = tables.dedupe_logs(logs)
    ids = once.filter(F.col("insert_id").isNotNull())
    assert ids.count() == logs.select("insert_id").dropna().distinct().count()
    assert once.filter(F.col("insert_id").isNull()).count() == logs.filter(F.col("insert_id").isNull()).count()
    twice = tables.dedupe_logs(once)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_dedupe_keeps_earliest(spark):
    from datetime import datetime, timezone
    from tests.builders import frame, row
    t0 = datetime(2024, 1, 30, tzinfo=timezone.utc)
    rows = [row(t0.replace(minute=5), insert_id="a", pubsub_message_id="m2"),
            row(t0, insert_id="a", pubsub_message_id="m9"),
            row(t0, insert_id="a", pubsub_message_id="m1"),
            row(t0, insert_id=None), row(t0, insert_id=None)]
    out = tables.dedupe_logs(frame(spark, rows)).collect()
    kept = [r for r in out if r.insert_id == "a"]
    assert len(kept) == 1 and kept[0].pubsub_message_id == "m1"
    assert sum(1 for r in out if r.insert_id is None) == 2


def test_compact_is_same_multiset(spark, odd):
    logs = load_logs(spark, odd)
    dest = os.path.join(tempfile.mkdtemp(prefix="compact-"), "logs")
    out = tables.compact_logs(logs, dest)
    assert out.exceptAll(logs).count() == 0 and logs.exceptAll(out).count() == 0
    again = tables.compact_logs(out, dest + "2")
    assert again.exceptAll(logs).count() == 0 and logs.exceptAll(again).count() == 0


def test_purge_keeps_unknown(spark, odd):
    logs = load_logs(spark, odd)
    kept = tables.purge_logs(logs)
    pred = (F.col("deployment_sha") == "9f3c2a1") & (F.col("error_signature") == "TimeoutError:/api/checkout")
    assert kept.filter(pred).count() == 0
    assert kept.count() == logs.count() - logs.filter(pred).count()
    assert kept.filter(F.col("deployment_sha").isNull()).count() == logs.filter(F.col("deployment_sha").isNull()).count()


def test_append_twice_doubles(spark, sf001):
    logs = load_logs(spark, sf001)
    dest = os.path.join(tempfile.mkdtemp(prefix="append-"), "logs")
    tables.append_logs(logs, dest)
    tables.append_logs(logs, dest)
    back = tables.read_logs(spark, dest, since=date(2024, 1, 23))
    assert back.count() == 2 * logs.filter(F.col("log_date") >= date(2024, 1, 23)).count()
    assert back.select(*LOG_COLUMNS).exceptAll(logs.unionByName(logs).filter(F.col("log_date") >= date(2024, 1, 23))).count() == 0
