"""The incident path: one evaluation from signals to outbox and run summary.

The signal table of an evaluation is small (one row per anomalous key and
bin), so it is checkpointed once into ``spark.checkpoint.dir``: every later
step reads it instead of re-running the detectors, and the lineage stays short.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from logscope.operators import incidents, signals
from logscope.plans.common import load_logs, load_sent_incidents, load_service_repos
from logscope.schema import SENT_INCIDENTS_SCHEMA
from logscope.session import checkpoint_root, new_work_dir
from logscope.sources.tables import path_exists


@dataclass
class Evaluation:
    """The materialized signals of one evaluation and their ranked top rows."""

    logs: DataFrame
    signals: DataFrame
    top: DataFrame
    as_of: datetime


def evaluate(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, threshold: float = 1.5, limit: int = 50,
             settings: Settings = DEFAULT_SETTINGS) -> Evaluation:
    """Run the detectors once and keep the (small) signal and top-signal tables."""
    checkpoint_root(logs.sparkSession)
    sig = signals.anomaly_signals(logs, as_of, settings, ordered=False).checkpoint(eager=True)
    top = signals.top_signals(sig, threshold, limit).checkpoint(eager=True)
    return Evaluation(logs, sig, top, as_of)


def _latency_rows(ev: Evaluation) -> DataFrame:
    return ev.signals.filter(F.col("signal_name") == signals.DETECTORS["latency_anomalies"][0]).select(
        "service", "route", "time_window_start")


OUTBOX_COLUMNS = ["incident_id", "target_repo", "title", "labels", "body", "status", "handoff_status", "created_at"]


def sent_history(sent: DataFrame, outbox_dest: str | None) -> DataFrame:
    """Earlier dispatches: the sent history plus rows of the outbox table, if it exists."""
    if outbox_dest is None or not path_exists(sent.sparkSession, outbox_dest):
        return sent
    ob = sent.sparkSession.read.parquet(outbox_dest).select(
        "incident_id", "target_repo", "status", F.lit(None).cast("bigint").alias("issue_number"),
        F.col("created_at").alias("sent_at"))
    return sent.select(*SENT_INCIDENTS_SCHEMA.fieldNames()).unionByName(ob)


@dataclass
class CycleResult:
    """Every table an incident cycle produces."""

    top: DataFrame
    evidence_rows: DataFrame
    last_hour: DataFrame
    evidence: DataFrame
    questions: DataFrame
    routed: DataFrame
    policy: DataFrame
    titles: DataFrame
    reports: DataFrame
    outbox: DataFrame
    summary: DataFrame


def run_incident_cycle(logs: DataFrame, repos: DataFrame, sent: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       outbox_dest: str | None = None, threshold: float = 1.5, dry_run: bool = False,
                       delivery_configured: bool = True, handoff_enabled: bool = True, fallback_repo: str | None = None,
                       settings: Settings = DEFAULT_SETTINGS) -> CycleResult:
    """One scheduled evaluation: detect, pick the incident, gather evidence, route, classify,
    render, dispatch to the outbox (appending at most one row) and summarise.

    The outbox is idempotent: an incident already created, in the sent history
    or in the outbox itself, is never dispatched again.
    """
    ev = evaluate(logs, as_of, threshold, settings=settings)
    top = ev.top
    rows = incidents.evidence_rows(top, logs, as_of, settings=settings).checkpoint(eager=True)
    last_hour = incidents.evidence_last_hour(top, logs, as_of, settings=settings).checkpoint(eager=True)
    evidence = incidents.evidence_text(rows, last_hour)
    questions = incidents.evidence_question(top)
    routed = incidents.route_incidents(top, repos, fallback_repo)
    policy = incidents.classify_policy(top, routed, rows)
    titles = incidents.incident_title(top)
    reports = incidents.incident_report(top, evidence, policy, as_of, handoff_enabled)
    history = sent_history(sent, outbox_dest)
    # The decision is materialized before it is appended, so the summary below
    # reports this run's dispatch rather than re-deciding against the new row.
    outbox = incidents.incident_outbox(top, routed, titles, reports, policy, history, as_of, dry_run,
                                       delivery_configured, handoff_enabled).checkpoint(eager=True)
    if outbox_dest is not None:
        stored = history.select("incident_id", "status")
        outbox.join(stored, ["incident_id", "status"], "left_anti").select(*OUTBOX_COLUMNS).coalesce(1).write.mode("append").parquet(outbox_dest)
    summary = incidents.run_summary(top, routed, policy, outbox, as_of, threshold)
    return CycleResult(top, rows, last_hour, evidence, questions, routed, policy, titles, reports, outbox, summary)


# Jobs --------------------------------------------------------------------------------


def _cycle(spark: SparkSession, tables_dir: str, outbox_dest: str | None = None) -> CycleResult:
    return run_incident_cycle(load_logs(spark, tables_dir), load_service_repos(spark, tables_dir),
                              load_sent_incidents(spark, tables_dir), outbox_dest=outbox_dest)


def evidence_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest matching log rows per top signal."""
    logs = load_logs(spark, tables_dir)
    return incidents.evidence_rows(evaluate(logs).top, logs)


def evidence_last_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-hour figures of each top signal's service."""
    logs = load_logs(spark, tables_dir)
    return incidents.evidence_last_hour(evaluate(logs).top, logs)


def evidence_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown evidence per top signal."""
    logs = load_logs(spark, tables_dir)
    top = evaluate(logs).top
    return incidents.evidence_text(incidents.evidence_rows(top, logs), incidents.evidence_last_hour(top, logs))


def evidence_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The investigation question per top signal."""
    return incidents.evidence_question(evaluate(load_logs(spark, tables_dir)).top)


def latency_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the latency question."""
    logs = load_logs(spark, tables_dir)
    ev = evaluate(logs)
    return incidents.latency_evidence(ev.top, logs, ev.as_of, _latency_rows(ev))


def deploy_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the deployment question."""
    logs = load_logs(spark, tables_dir)
    return incidents.deploy_evidence(evaluate(logs).top, logs)


def error_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the default (errors) question."""
    logs = load_logs(spark, tables_dir)
    return incidents.error_evidence(evaluate(logs).top, logs)


def service_recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backend's newest error records of the last hour."""
    return incidents.service_recent_errors(load_logs(spark, tables_dir))


def route_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target repository per top signal."""
    top = evaluate(load_logs(spark, tables_dir)).top
    return incidents.route_incidents(top, load_service_repos(spark, tables_dir))


def classify_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-off policy per top signal."""
    logs = load_logs(spark, tables_dir)
    top = evaluate(logs).top
    routed = incidents.route_incidents(top, load_service_repos(spark, tables_dir))
    return incidents.classify_policy(top, routed, incidents.evidence_rows(top, logs))


def incident_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue title and labels per top signal."""
    return incidents.incident_title(evaluate(load_logs(spark, tables_dir)).top)


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown issue body per top signal."""
    return _cycle(spark, tables_dir).reports


def incident_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON alert payload of the run's incident."""
    return incidents.incident_payload(evaluate(load_logs(spark, tables_dir)).top)


def incident_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbox row this evaluation appends (none if the incident was already created)."""
    dest = os.path.join(new_work_dir(spark, "outbox"), "outbox")
    res = _cycle(spark, tables_dir, dest)
    return res.outbox.select(*OUTBOX_COLUMNS)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of one incident run."""
    return _cycle(spark, tables_dir).summary


def incident_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One end-to-end incident evaluation against a fresh outbox; returns the run summary."""
    dest = os.path.join(new_work_dir(spark, "outbox"), "outbox")
    return _cycle(spark, tables_dir, dest).summary
