"""Landing-line parsing, quarantine reasons, new keys and streaming ingest against batch."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from logscope.schema import LANDING_SCHEMA
from logscope.session import prepare_session
from logscope.sources import landing
from logscope.sources.tables import stream_table
from logscope.streaming.ingest import TABLES, landing_schema, read_ingested, read_landing_files, read_records, run_ingest
from logscope.streaming.loads import read_loads, run_loads

ARRIVED = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)
# Made-up export lines covering the dirty forms the parser must handle.
LINES = [
    '{"ingestTimestamp":"2024-01-30T10:00:00.5Z","service":"backend","statusCode":500,"durationMs":"12.5","severity":"ERROR"}',
    '{"ingestTimestamp":"2024-01-30 10:00:00","statusCode":"500.0","durationMs":3,"service":7,"labels":{"a":1}}',
    '{"ingestTimestamp":"2024-01-30T12:00:00+02:00","statusCode":"404","method":null,"instanceId":"i-1"}',
    '{"ingestTimestamp":1706608800000,"statusCode":"n/a","page":true}',
    '\ufeff  {"ingestTimestamp":"yesterday","Service":"x"}  ',
    '{}',
    '',
    '   ',
    'null',
    '[]',
    '<html><body>502</body></html>',
    '{"ingestTimestamp":"2024-01-30T1',
]


def test_whole_line_must_be_one_object(spark):
    lines = ['{"service":"a"}{"service":"b"}', '{"service":"a"} trailing', '{"service":"a"},"x":{}', '{"service":"a","service":"b"}']
    rows = spark.createDataFrame([("f", i, ARRIVED, line) for i, line in enumerate(lines)], LANDING_SCHEMA)
    prepare_session(spark)
    assert [(r.line_number, r.service) for r in landing.normalize_landing(rows).collect()] == [(3, "b")]
    assert [(r.line_number, r.reason) for r in landing.quarantine_landing_lines(rows).orderBy("line_number").collect()] == [
        (i, "malformed") for i in range(3)]


def lines_frame(spark):
    rows = [("f1.jsonl", i + 1, ARRIVED, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_normalize(spark):
    out = {r.line_number: r for r in landing.normalize_landing(lines_frame(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1].ingest_timestamp == datetime(2024, 1, 30, 10, 0, 0, 500000)
    assert (out[1].status_code, out[1].duration_ms, out[1].service) == (500, 12.5, "backend")
    assert (out[2].ingest_timestamp, out[2].status_code, out[2].duration_ms, out[2].service) == (datetime(2024, 1, 30, 10), None, 3.0, "7")
    assert (out[3].ingest_timestamp, out[3].status_code, out[3].method) == (datetime(2024, 1, 30, 10), 404, None)
    assert (out[4].ingest_timestamp, out[4].status_code, out[4].page) == (datetime(2024, 1, 31), None, "true")
    assert out[5].service is None and out[5].ingest_timestamp == datetime(2024, 1, 31)
    assert out[6].log_date.isoformat() == "2024-01-31"


def test_quarantine_reasons(spark):
    out = {r.line_number: r.reason for r in landing.quarantine_landing_lines(lines_frame(spark)).collect()}
    assert out == {7: "empty", 8: "empty", 9: "not_object", 10: "not_object", 11: "malformed", 12: "malformed"}


def test_new_keys(spark):
    out = {r.key_name: (r.lines, r.value_kinds) for r in landing.landing_new_keys(lines_frame(spark)).collect()}
    assert out == {"labels": (1, ["object"]), "instanceId": (1, ["string"]), "Service": (1, ["string"])}


def test_a_repeated_key_counts_once_per_line(spark):
    rows = spark.createDataFrame([("f", 1, ARRIVED, '{"new":1,"new":"x"}')], LANDING_SCHEMA)
    assert [(r.lines, r.value_kinds) for r in landing.landing_new_keys(rows).collect()] == [(1, ["string"])]


def test_schema_grows_over_loads(spark):
    """Types of the values of each key over two loads, whatever the load."""
    loads = [['{"n":1,"mixed":1,"big":1,"flag":true,"list":[1],"obj":{"x":1},"none":null,"N":"a"}', '[{"no":1}]'],
             ['{"n":2.5,"mixed":"1","big":100000000000000000000,"flag":false,"list":[],"obj":{},"late":-7}', '{"n":null,"n":3,"late":null,"exp":1e2}']]
    src, store = (os.path.join(tempfile.mkdtemp(prefix="schema-"), n) for n in ("lines.parquet", "store"))
    for i, lines in enumerate(loads):
        spark.createDataFrame([(f"f{i}", n, ARRIVED + timedelta(hours=i), line) for n, line in enumerate(lines)], LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run_ingest(stream_table(spark, os.path.dirname(src), "lines", LANDING_SCHEMA), store, tables=("records", "keys"))
    found = {r.key_name: (r.data_type, r.first_arrived_at.hour) for r in landing_schema(spark, store).collect()}
    assert found == {"n": ("double", 12), "mixed": ("string", 12), "big": ("double", 12), "flag": ("boolean", 12), "list": ("array", 12), "obj": ("struct", 12),
                     "none": ("string", 12), "N": ("string", 12), "late": ("bigint", 13), "exp": ("double", 13)}
    records = read_records(spark, store, ["n", "late", "obj", "unknown"]).orderBy("file_path", "line_number").collect()
    assert [tuple(r)[3:] for r in records] == [(1.0, None, '{"x":1}', None), (2.5, -7, "{}", None), (3.0, None, None, None)]


def test_a_load_counts_only_with_all_its_tables(spark):
    src, store = (os.path.join(tempfile.mkdtemp(prefix="loads-"), n) for n in ("numbers.parquet", "store"))
    spark.range(3).write.parquet(src)
    schema = spark.range(1).schema

    def outputs(batch, broken=False):
        second = batch.select(F.raise_error(F.lit("stopped")).cast("long").alias("id")) if broken else batch.select((F.col("id") * 2).alias("id"))
        return {"one": batch, "two": second}

    def numbers():
        return stream_table(spark, os.path.dirname(src), "numbers", schema)

    with pytest.raises(Exception, match="stopped"):
        run_loads(numbers(), store, lambda batch: outputs(batch, broken=True))
    assert read_loads(spark, store, "one", schema).count() == 0
    run_loads(numbers(), store, outputs)
    run_loads(numbers(), store, outputs)
    assert sorted(r.id for r in read_loads(spark, store, "one", schema).collect()) == [0, 1, 2]
    assert sorted(r.id for r in read_loads(spark, store, "two", schema).collect()) == [0, 2, 4]


def test_stream_equals_batch_across_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    land, store = (os.path.join(work, n) for n in ("landing", "store"))
    os.makedirs(land)
    files = {"a.jsonl": LINES[:4], "b.jsonl": LINES[4:8], "c.jsonl": LINES[8:]}
    for i, (name, lines) in enumerate(files.items()):
        path = os.path.join(land, name)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 0:
            run_ingest(read_landing_files(spark, land, max_files_per_trigger=1), store, tables=tuple(TABLES))
    run_ingest(read_landing_files(spark, land, max_files_per_trigger=1), store, tables=tuple(TABLES))
    broken = {(os.path.basename(r.file_path), r.rule_name): (r.violations, r.rows_checked) for r in
              landing.merge_expectations(read_ingested(spark, store, "expectations")).collect()}
    assert broken["a.jsonl", "valid_service"] == (2, 4) and broken["b.jsonl", "valid_severity"] == (2, 2) and broken["c.jsonl", "valid_service"] == (0, 0)
    assert len(broken) == 9
    stream = read_ingested(spark, store)
    batch = landing.normalize_landing(lines_frame(spark), keep_position=False)
    assert stream.count() == batch.count() == 6
    assert stream.exceptAll(batch).count() == 0
    files = read_landing_files(spark, land, streaming=False)
    assert files.count() == len(LINES)
    assert sorted(r.line for r in files.collect()) == sorted(LINES)
