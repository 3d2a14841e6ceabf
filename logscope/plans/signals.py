"""Anomaly-detector jobs at the default evaluation time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import episodes, signals
from logscope.plans.common import load_logs, load_sent_incidents


def error_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP failure-rate spikes per service route."""
    return signals.error_rate_anomalies(load_logs(spark, tables_dir))


def latency_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p95 latency spikes per service route."""
    return signals.latency_anomalies(load_logs(spark, tables_dir))


def signature_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-signature bursts per service."""
    return signals.signature_spikes(load_logs(spark, tables_dir))


def forwarder_freshness_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops in forwarder heartbeats."""
    return signals.forwarder_freshness_drops(load_logs(spark, tables_dir))


def forwarder_freshness_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops in forwarder heartbeats, empty bins counted as zero."""
    return signals.forwarder_freshness_filled(load_logs(spark, tables_dir))


def forwarder_failure_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of forwarder failures."""
    return signals.forwarder_failure_spikes(load_logs(spark, tables_dir))


def post_deploy_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-rate spikes shortly after a deployment."""
    return signals.post_deploy_regressions(load_logs(spark, tables_dir))


def anomaly_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All detectors in one signal table."""
    return signals.anomaly_signals(load_logs(spark, tables_dir))


def top_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked signals of one evaluation; rank 1 is the run's incident."""
    return signals.top_signals(signals.anomaly_signals(load_logs(spark, tables_dir), ordered=False))


def signal_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's live anomaly feed."""
    return signals.signal_feed(signals.anomaly_signals(load_logs(spark, tables_dir), ordered=False))


def zscore_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-scores of the newest event counts per service and event type."""
    return signals.zscore_series(signals.event_counts(load_logs(spark, tables_dir)), ["service", "event_type"])


def detector_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all detectors as views of the session and report what each holds."""
    return signals.view_summary(spark, signals.register_detector_views(load_logs(spark, tables_dir)))


def error_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release that was live when each error signature first appeared."""
    return episodes.error_origins(load_logs(spark, tables_dir))


def release_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every release against the one before it."""
    return episodes.release_scorecard(load_logs(spark, tables_dir))


def incident_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filed incidents and whether they still fire."""
    found = signals.anomaly_signals(load_logs(spark, tables_dir), ordered=False)
    return episodes.incident_recovery(found, load_sent_incidents(spark, tables_dir))
