"""Threshold-alert jobs at the default evaluation time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import alerts, signals
from logscope.plans.common import load_logs


def http_error_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services with a high HTTP failure share in the last 10 minutes."""
    return alerts.http_error_spike(load_logs(spark, tables_dir))


def frontend_error_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontend pages with many errors in the last 10 minutes."""
    return alerts.frontend_error_spike(load_logs(spark, tables_dir))


def repeated_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error signatures repeated in the last 15 minutes."""
    return alerts.repeated_signature(load_logs(spark, tables_dir))


def deployment_error_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit ids with several error records in the last 30 minutes."""
    return alerts.deployment_error_increase(load_logs(spark, tables_dir))


def forwarder_stale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A silent log forwarder."""
    return alerts.forwarder_stale(load_logs(spark, tables_dir))


def forwarder_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forwarder failure events of the last 15 minutes."""
    return alerts.forwarder_failures(load_logs(spark, tables_dir))


def active_anomaly_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 strongest current anomaly signals."""
    return alerts.active_anomaly_alert(signals.anomaly_signals(load_logs(spark, tables_dir), ordered=False))


def drift_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-rate drift in profile windows of the last 2 hours."""
    return alerts.drift_alert(alerts.recent_consecutive_drift(load_logs(spark, tables_dir)))


def evaluate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert rule at the default evaluation time."""
    return alerts.evaluate_alerts(load_logs(spark, tables_dir))
