"""Threshold alerts: each fires when its query returns at least one row."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from logscope.functions import in_window, is_error, is_failed_forwarder, is_failure, is_healthy_forwarder
from logscope.functions.timebins import as_utc, ts_lit
from logscope.operators import views
from logscope.operators.signals import forwarder_last_seen, signal_order


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _window(as_of: datetime, minutes: int, settings: Settings) -> Column:
    end = as_utc(as_of)
    return in_window(end - timedelta(minutes=minutes), end, settings)


def http_error_spike(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_requests: int = 20,
                     min_rate: float = 0.10, minutes: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Services whose HTTP requests of the last 10 minutes fail at ``min_rate`` or more."""
    rows = views.http_requests(logs).filter(_window(as_of, minutes, settings))
    out = (rows.groupBy("service").agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_failure()).alias("errors"))
           .withColumn("error_rate", F.col("errors") / F.col("requests"))
           .filter((F.col("requests") >= min_requests) & (F.col("error_rate") >= min_rate)))
    return out.orderBy(F.col("error_rate").desc(), *_asc(["service"]))


def frontend_error_spike(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_errors: int = 5, minutes: int = 10,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Frontend (page, error type) pairs with many API errors or error records in the last 10 minutes."""
    rows = views.frontend_telemetry(logs, settings).filter(
        _window(as_of, minutes, settings) & (F.coalesce(F.col("event_type") == "api_error", F.lit(False)) | is_error()))
    out = rows.groupBy("page", "error_type").agg(F.count(F.lit(1)).alias("errors")).filter(F.col("errors") >= min_errors)
    return out.orderBy(F.col("errors").desc(), *_asc(["page", "error_type"]))


def repeated_signature(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_occurrences: int = 3, minutes: int = 15,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Error signatures seen repeatedly per service and error type in the last 15 minutes."""
    keys = ["service", "error_type", "error_signature"]
    rows = views.application_errors(logs).filter(_window(as_of, minutes, settings) & F.col("error_signature").isNotNull())
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") >= min_occurrences)
    return out.orderBy(F.col("occurrences").desc(), *_asc(keys))


def deployment_error_increase(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, min_errors: int = 3, minutes: int = 30,
                              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Commit ids with several error records per service in the last 30 minutes."""
    keys = ["deployment_sha", "service"]
    rows = logs.filter(_window(as_of, minutes, settings) & F.col("deployment_sha").isNotNull())
    out = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors"))
           .filter(F.col("errors") >= min_errors))
    return out.orderBy(F.col("errors").desc(), *_asc(keys))


def forwarder_stale(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, max_minutes: int = 10,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Forwarders whose last healthy heartbeat is more than ``max_minutes`` whole minutes old."""
    seen = forwarder_last_seen(logs, as_of, settings)
    return seen.filter(F.col("minutes_since_last_seen") > max_minutes).select("service", "last_seen", "minutes_since_last_seen")


def forwarder_failures(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, minutes: int = 15,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Forwarder failure events of the last 15 minutes by event type and severity."""
    rows = views.forwarder_health(logs, settings).filter(_window(as_of, minutes, settings) & is_failed_forwarder())
    return rows.groupBy("event_type", "severity").agg(F.count(F.lit(1)).alias("cnt"))


def active_anomaly_alert(signals: DataFrame, limit: int = 10) -> DataFrame:
    """The strongest anomaly signals detected now."""
    cols = ["alert_name", "severity", "anomaly_type", "signal_name", "service", "anomaly_score", "actual", "baseline", "sql_view"]
    return signals.orderBy(*signal_order()).limit(limit).select(*cols)


def drift_alert(drift: DataFrame, as_of: datetime = DEFAULT_AS_OF, metric: str | None = "error_rate",
                hours: int = 2) -> DataFrame:
    """Drift findings for windows that started in the last 2 hours (one metric, or all when None)."""
    end = as_utc(as_of)
    cond = (F.col("drift_type").isNotNull()
            & (F.col("window_start_time") >= ts_lit(end - timedelta(hours=hours)))
            & (F.col("window_start_time") <= ts_lit(end)))
    if metric is not None:
        cond = cond & (F.col("column_name") == metric)
    cols = ["granularity", "window_start_time", "slice_key", "slice_value", "column_name", "metric_value",
            "baseline_metric_value", "delta", "delta_pct", "drift_type"]
    return drift.filter(cond).select(*cols).orderBy(
        F.col("window_start_time").desc(), *_asc(["granularity", "slice_key", "slice_value", "column_name"]))


def recent_consecutive_drift(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, hours: int = 2) -> DataFrame:
    """Consecutive drift of windows starting in ``[as_of - hours, as_of]``, computed from only the logs
    those windows and their predecessors cover (one widest window before the range onward).

    Every window starting at or after that bound is complete in the restricted
    scan, so the result equals the rows of a full-history profile.
    """
    from logscope.operators.monitor import GRANULARITIES, consecutive_drift, profile_metrics

    end = as_utc(as_of)
    start = end - timedelta(hours=hours)
    widest = max(GRANULARITIES.values())
    first = int(start.timestamp()) // widest * widest - widest
    rows = logs.filter(F.col("ingest_timestamp") >= F.timestamp_seconds(F.lit(first)))
    drift = consecutive_drift(profile_metrics(rows))
    return drift.filter((F.col("window_start_time") >= ts_lit(start)) & (F.col("window_start_time") <= ts_lit(end)))


# Check interval of each rule in minutes.
CHECK_MINUTES = {
    "http_error_spike": 5,
    "frontend_error_spike": 5,
    "repeated_signature": 5,
    "deployment_error_increase": 10,
    "forwarder_stale": 5,
    "forwarder_failures": 5,
    "active_anomaly_alert": 5,
    "drift_alert": 60,
}


def evaluate_alerts(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS,
                    signals: DataFrame | None = None, drift: DataFrame | None = None) -> DataFrame:
    """One row per alert rule: whether it fired and how many rows it returned.

    Each rule's rows are counted by a global aggregate and the eight one-row
    results are unioned, so the whole evaluation is a single Spark job.
    """
    from logscope.operators.signals import anomaly_signals

    if signals is None:
        signals = anomaly_signals(logs, as_of, settings, ordered=False)
    if drift is None:
        drift = recent_consecutive_drift(logs, as_of)
    results = {
        "http_error_spike": http_error_spike(logs, as_of, settings=settings),
        "frontend_error_spike": frontend_error_spike(logs, as_of, settings=settings),
        "repeated_signature": repeated_signature(logs, as_of, settings=settings),
        "deployment_error_increase": deployment_error_increase(logs, as_of, settings=settings),
        "forwarder_stale": forwarder_stale(logs, as_of, settings=settings),
        "forwarder_failures": forwarder_failures(logs, as_of, settings=settings),
        "active_anomaly_alert": active_anomaly_alert(signals),
        "drift_alert": drift_alert(drift, as_of),
    }
    out = None
    for name, df in results.items():
        one = df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("rule_name"), (F.col("value") > 0).alias("fired"), F.col("value").cast("bigint").alias("value"),
            ts_lit(as_of).alias("evaluated_at"), F.lit(CHECK_MINUTES[name]).cast("int").alias("check_minutes"))
        out = one if out is None else out.unionByName(one)
    return out
