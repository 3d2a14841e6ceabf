"""Ingest and table-maintenance jobs over the stored landing lines and log table."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF
from logscope.operators import hygiene, signal_history, signals
from logscope.plans.common import load_landing, load_logs
from logscope.schema import LANDING_SCHEMA
from logscope.session import new_work_dir, prepare_session
from logscope.sources import landing, tables
from logscope.streaming import ingest


def normalize_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log rows parsed from the raw export lines."""
    return landing.normalize_landing(load_landing(spark, tables_dir))


def quarantine_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines that cannot become log rows, with the reason."""
    return landing.quarantine_landing_lines(load_landing(spark, tables_dir))


def landing_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON keys in the export files that the typed schema does not know."""
    return landing.landing_new_keys(load_landing(spark, tables_dir))


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality rule violations over the log table."""
    return landing.expectation_report(load_logs(spark, tables_dir))


def append_logs_partitioned(spark: SparkSession, tables_dir: str, since: date = date(2024, 1, 23)) -> DataFrame:
    """Append the log table to a new date-partitioned table and count rows per date from ``since``."""
    dest = os.path.join(new_work_dir(spark, "append"), "logs")
    tables.append_logs(load_logs(spark, tables_dir), dest)
    back = tables.read_logs(spark, dest, since=since)
    return back.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows")).orderBy("log_date")


def dedupe_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per producer deduplication id."""
    return tables.dedupe_logs(load_logs(spark, tables_dir))


def compact_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A compacted, clustered copy of the log table, read back."""
    dest = os.path.join(new_work_dir(spark, "compact"), "logs")
    return tables.compact_logs(load_logs(spark, tables_dir), dest)


def purge_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table rewritten without the planted test rows."""
    dest = os.path.join(new_work_dir(spark, "purge"), "logs")
    return tables.rewrite_logs(load_logs(spark, tables_dir), dest)


def _load_landed(spark: SparkSession, tables_dir: str, outputs: tuple[str, ...]) -> str:
    """Stream all landed lines into a new store and return its folder."""
    prepare_session(spark)
    store = new_work_dir(spark, "ingest")
    ingest.run_ingest(tables.stream_table(spark, tables_dir, "landing_lines", LANDING_SCHEMA), store, tables=outputs)
    return store


def ingest_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table that streaming all landed lines gives."""
    return ingest.read_ingested(spark, _load_landed(spark, tables_dir, ("logs", "quarantine", "expectations")))


def expectation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken data-quality rules per export file, stored with each load."""
    store = _load_landed(spark, tables_dir, ("expectations",))
    return landing.merge_expectations(ingest.read_ingested(spark, store, "expectations"))


def landing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the landed lines with its inferred type; the lines are stored with all their keys."""
    return ingest.landing_schema(spark, _load_landed(spark, tables_dir, ("records", "keys")))


def ingest_and_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what has landed, then run every detector over the old log table and the new rows together.

    The signals are stored under their evaluation time.
    """
    store = _load_landed(spark, tables_dir, ("logs", "quarantine", "expectations"))
    logs = load_logs(spark, tables_dir).unionByName(ingest.read_ingested(spark, store))
    stored = signal_history.store_signals(signals.anomaly_signals(logs, ordered=False), f"{store}/signals", DEFAULT_AS_OF)
    return stored.drop("as_of").orderBy(F.desc("anomaly_score"), F.desc("ingest_timestamp"))


def clean_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A date-partitioned copy of the log table with one spelling per service, route and signature, read back."""
    dest = os.path.join(new_work_dir(spark, "clean"), "logs")
    tables.append_logs(hygiene.clean_logs(load_logs(spark, tables_dir)), dest)
    return tables.read_logs(spark, dest)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered, late and early records per day and service."""
    return hygiene.delivery_audit(load_logs(spark, tables_dir))
