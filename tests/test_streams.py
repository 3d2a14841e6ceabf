"""Streaming jobs: the signal table after several micro-batches, and watermark-bounded dedupe."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

from logscope.operators import signal_history, signals
from logscope.schema import LOG_SCHEMA
from logscope.sources.tables import stream_table
from logscope.streaming import dedupe
from tests.builders import T, frame, incident_rows, row


def test_stream_dedupe(spark):
    t0 = T - timedelta(hours=1)
    rows = [row(t0, insert_id="a", pubsub_message_id="1"), row(t0 + timedelta(minutes=1), insert_id="a", pubsub_message_id="2"),
            row(t0, insert_id="b"), row(t0, insert_id=None), row(t0, insert_id=None)]
    src = os.path.join(tempfile.mkdtemp(prefix="dedupe-src-"), "logs.parquet")
    frame(spark, rows).coalesce(1).write.parquet(src)
    work = tempfile.mkdtemp(prefix="dedupe-")
    out = dedupe.run_dedupe(stream_table(spark, os.path.dirname(src), "logs", LOG_SCHEMA), os.path.join(work, "out"), os.path.join(work, "cp"))
    got = sorted((r.insert_id or "") for r in out.collect())
    assert got == ["", "", "a", "b"]


def test_late_unique_rows_survive_a_second_run(spark):
    src, work = os.path.join(tempfile.mkdtemp(prefix="dedupe-src-"), "logs.parquet"), tempfile.mkdtemp(prefix="dedupe-")
    for rows in ([row(T, insert_id="new")], [row(T - timedelta(hours=5), insert_id="late"), row(T + timedelta(minutes=1), insert_id="new")]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(src)
        out = dedupe.run_dedupe(stream_table(spark, os.path.dirname(src), "logs", LOG_SCHEMA), os.path.join(work, "out"), os.path.join(work, "cp"))
    assert sorted(r.insert_id for r in out.collect()) == ["late", "new"]


def test_a_refresh_without_signals_replaces_earlier_ones(spark):
    logs, quiet = frame(spark, incident_rows()), frame(spark, [row(T - timedelta(days=9))])
    dest = os.path.join(tempfile.mkdtemp(prefix="signals-"), "signals")
    assert signal_history.materialize_signals(logs, [T], dest).count() == 6
    assert signal_history.materialize_signals(quiet, [T], dest).count() == 0
