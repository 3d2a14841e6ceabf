"""Triage queries and dashboard tiles over the log table.

"Newest n" feeds sort by ingest time descending with ``insert_id`` (NULL
last) as tie-breaker; Spark plans ``orderBy().limit()`` as a per-partition
top-k merged once, so no full sort happens. Grouped rankings aggregate first
(partial aggregation map-side) and rank the small result. Time windows are
``[as_of - length, as_of]`` on ``ingest_timestamp``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from logscope.functions import bin_start, in_window, is_error, is_failed_forwarder, is_healthy_forwarder, truthy
from logscope.functions.quantiles import group_quantiles
from logscope.functions.timebins import as_utc
from logscope.operators import views


def newest(df: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` newest rows, newest first, ties by ``insert_id`` ascending with NULL last."""
    return (df.orderBy(F.col("ingest_timestamp").desc(), F.col("insert_id").asc_nulls_last())
            .limit(n).select(*columns))


def ranked(df: DataFrame, order: list[Column], n: int | None) -> DataFrame:
    """Sort by ``order`` and keep the first ``n`` rows (all when ``n`` is None)."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _last(as_of: datetime, **delta) -> tuple[datetime, datetime]:
    end = as_utc(as_of)
    return end - timedelta(**delta), end


# Ad-hoc triage queries ------------------------------------------------------


def event_summary(logs: DataFrame) -> DataFrame:
    """Rows per (service, event_type, severity) over all history, largest first."""
    keys = ["service", "event_type", "severity"]
    return ranked(logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")), [F.col("cnt").desc(), *_asc(keys)], None)


def recent_requests(logs: DataFrame, n: int = 100) -> DataFrame:
    """The newest HTTP requests with their main fields."""
    cols = ["ingest_timestamp", "service", "environment", "severity", "method", "route", "status_code",
            "duration_ms", "trace_id", "request_id", "deployment_sha"]
    return newest(views.http_requests(logs), n, cols)


def http_5xx_series(logs: DataFrame, bin_seconds: int = 300) -> DataFrame:
    """HTTP 5xx responses per service and bin over all history, latest bin first."""
    req = views.http_requests(logs).filter(truthy(F.col("status_code") >= 500))
    out = (req.groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"), "service")
           .agg(F.count(F.lit(1)).alias("error_count")))
    return out.orderBy(F.col("time_bin").desc(), F.col("service").asc_nulls_first())


def http_error_rate_series(logs: DataFrame, bin_seconds: int = 300) -> DataFrame:
    """Requests, 5xx and 4xx responses and the 5xx share per service and bin, latest first."""
    req = views.http_requests(logs)
    out = (req.groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"), "service")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status_code") >= 500).alias("errors_5xx"),
                F.count_if(F.col("status_code").between(400, 499)).alias("errors_4xx")))
    out = out.withColumn("error_rate", F.col("errors_5xx") / F.col("requests"))
    return out.orderBy(F.col("time_bin").desc(), F.col("service").asc_nulls_first())


def slowest_routes(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25, hours: int = 24,
                   approximate: bool = False, accuracy: int = 10000, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Route and service pairs with the highest 95th-percentile duration over the last day.

    The exact percentile spreads large groups over tasks; ``approximate`` uses a quantile sketch whose rank error is ``1 / accuracy``
    of the group size.
    """
    start, end = _last(as_of, hours=hours)
    req = views.http_requests(logs).filter(in_window(start, end, settings) & F.col("duration_ms").isNotNull())
    if approximate:
        out = req.groupBy("route", "service").agg(
            F.percentile_approx("duration_ms", 0.95, accuracy).cast("double").alias("p95_ms"),
            F.count(F.lit(1)).alias("request_count"))
    else:
        q = group_quantiles(req, ["route", "service"], "duration_ms", [0.95], ["p95_ms"])
        out = q.select("route", "service", "p95_ms", F.col("count").alias("request_count"))
    return ranked(out, [F.col("p95_ms").desc(), F.col("request_count").desc(), *_asc(["route", "service"])], n)


def slowest_routes_approx(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``slowest_routes`` with an approximate percentile (bounded memory per group)."""
    return slowest_routes(logs, as_of, n=n, approximate=True, settings=settings)


def top_routes(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Busiest (route, method, service) of the last day."""
    start, end = _last(as_of, hours=24)
    keys = ["route", "method", "service"]
    out = (views.http_requests(logs).filter(in_window(start, end, settings))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("requests")))
    return ranked(out, [F.col("requests").desc(), *_asc(keys)], n)


def recent_errors(logs: DataFrame, n: int = 50) -> DataFrame:
    """The newest error-severity records with their error details."""
    cols = ["ingest_timestamp", "service", "environment", "severity", "event_type", "error_type", "error_message",
            "error_signature", "route", "trace_id", "request_id", "deployment_sha"]
    return newest(views.application_errors(logs), n, cols)


def service_error_rate_series(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, bin_seconds: int = 300,
                              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All records of the last day per service and bin: errors, total and their share."""
    start, end = _last(as_of, hours=24)
    out = (logs.filter(in_window(start, end, settings))
           .groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"), "service")
           .agg(F.count_if(is_error()).alias("errors"), F.count(F.lit(1)).alias("total")))
    out = out.withColumn("error_rate", F.col("errors") / F.col("total"))
    return out.orderBy(F.col("time_bin").desc(), F.col("service").asc_nulls_first())


def _signature_counts(logs: DataFrame, keys: list[str], as_of: datetime, n: int, settings: Settings) -> DataFrame:
    start, end = _last(as_of, hours=24)
    errs = views.application_errors(logs).filter(in_window(start, end, settings) & F.col("error_signature").isNotNull())
    out = errs.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"), F.max("ingest_timestamp").alias("last_seen"))
    return ranked(out, [F.col("cnt").desc(), *_asc(keys)], n)


def signature_frequency(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Most frequent error signatures per service in the last day, with the last occurrence."""
    return _signature_counts(logs, ["error_signature", "service"], as_of, n, settings)


def errors_by_signature(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``signature_frequency`` keyed by error type as well (dashboard tile)."""
    return _signature_counts(logs, ["error_signature", "error_type", "service"], as_of, n, settings)


def recent_frontend_events(logs: DataFrame, n: int = 25, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest frontend telemetry records (the dashboard tile shows 50)."""
    cols = ["ingest_timestamp", "severity", "event_type", "page", "api_status", "error_type", "error_message", "source"]
    return newest(views.frontend_telemetry(logs, settings), n, cols)


def _frontend_error_counts(logs: DataFrame, keys: list[str], as_of: datetime, n: int, settings: Settings) -> DataFrame:
    start, end = _last(as_of, hours=24)
    rows = views.frontend_telemetry(logs, settings).filter(in_window(start, end, settings) & is_error())
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("errors"))
    return ranked(out, [F.col("errors").desc(), *_asc(keys)], n)


def frontend_api_errors(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Frontend error records of the last day by page, error type and API status."""
    return _frontend_error_counts(logs, ["page", "error_type", "api_status"], as_of, n, settings)


def frontend_errors_by_page(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 25,
                            settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Frontend error records of the last day by page, error type and event type."""
    return _frontend_error_counts(logs, ["page", "error_type", "event_type"], as_of, n, settings)


def recent_deployments(logs: DataFrame, n: int = 25) -> DataFrame:
    """The newest deployment records."""
    return newest(views.deployments(logs), n, ["ingest_timestamp", "service", "environment", "deployment_sha", "severity"])


def errors_by_deployment(logs: DataFrame, n: int = 25) -> DataFrame:
    """Records and error records per commit id and service, with the error share."""
    keys = ["deployment_sha", "service"]
    out = (logs.filter(F.col("deployment_sha").isNotNull())
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count_if(is_error()).alias("errors")))
    out = out.withColumn("error_rate", F.round(F.col("errors").cast("decimal(20,0)") / F.col("total"), 4).cast("double"))
    return ranked(out, [F.col("errors").desc(), F.col("total").desc(), *_asc(keys)], n)


def _first_deployments(logs: DataFrame) -> DataFrame:
    return (views.deployments(logs).groupBy("service", "deployment_sha")
            .agg(F.min("ingest_timestamp").alias("deployed_at")))


def _errors_per_commit(logs: DataFrame, settings: Settings) -> DataFrame:
    """Error records per (service, commit) over all history; aggregated before any join."""
    errs = logs.filter(is_error() & F.col("deployment_sha").isNotNull() & F.col("service").isNotNull())
    return errs.groupBy("service", "deployment_sha").agg(
        F.count(F.lit(1)).alias("total_errors"),
        F.count_if(F.col("service") == settings.frontend_service).alias("frontend_errors"),
        F.count_distinct("error_type").alias("distinct_error_types"),
    )


def post_deploy_error_counts(logs: DataFrame, n: int = 20, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest deployments with their first time and the error records carrying that commit."""
    deploys = _first_deployments(logs)
    errs = _errors_per_commit(logs, settings).select("service", "deployment_sha", "total_errors")
    out = deploys.join(errs, ["service", "deployment_sha"], "left").select(
        "service", "deployment_sha", "deployed_at",
        F.coalesce("total_errors", F.lit(0)).cast("bigint").alias("post_deploy_errors"))
    return ranked(out, [F.col("deployed_at").desc(), *_asc(["service", "deployment_sha"])], n)


def deployment_error_breakdown(logs: DataFrame, n: int = 20, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest deployments with total, frontend and distinct-type error counts for the commit."""
    deploys = _first_deployments(logs)
    errs = _errors_per_commit(logs, settings)
    out = deploys.join(errs, ["service", "deployment_sha"], "left").select(
        "deployed_at", "service", "deployment_sha",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_errors", "frontend_errors", "distinct_error_types")])
    return ranked(out, [F.col("deployed_at").desc(), *_asc(["service", "deployment_sha"])], n)


def recent_forwarder_events(logs: DataFrame, n: int = 50, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest events of the log forwarder, envelopes whole."""
    return newest(views.forwarder_health(logs, settings), n,
                  ["ingest_timestamp", "severity", "event_type", "error_message", "raw_envelope"])


def forwarder_skip_series(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, bin_seconds: int = 900,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Forwarder sent batches, skipped messages and error records per 15-minute bin of the last day."""
    start, end = _last(as_of, hours=24)
    rows = views.forwarder_health(logs, settings).filter(in_window(start, end, settings))
    out = (rows.groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"))
           .agg(F.count_if(F.col("event_type") == "batch_sent").alias("batches_sent"),
                F.count_if(F.col("event_type") == "message_skipped").alias("messages_skipped"),
                F.count_if(is_error()).alias("errors")))
    return out.orderBy(F.col("time_bin").desc())


def request_volume_series(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, bin_seconds: int = 300,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """HTTP requests per service and bin over the last 6 hours, oldest first."""
    start, end = _last(as_of, hours=6)
    out = (views.http_requests(logs).filter(in_window(start, end, settings))
           .groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"), "service")
           .agg(F.count(F.lit(1)).alias("requests")))
    return out.orderBy(F.col("time_bin").asc(), F.col("service").asc_nulls_first())


def http_status_series(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, bin_seconds: int = 300,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Requests, 4xx and 5xx responses per service and bin over the last 6 hours, oldest first."""
    start, end = _last(as_of, hours=6)
    out = (views.http_requests(logs).filter(in_window(start, end, settings))
           .groupBy(bin_start("ingest_timestamp", bin_seconds).alias("time_bin"), "service")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status_code").between(400, 499)).alias("errors_4xx"),
                F.count_if(F.col("status_code") >= 500).alias("errors_5xx")))
    return out.orderBy(F.col("time_bin").asc(), F.col("service").asc_nulls_first())


def top_error_routes(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 20,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Failing (route, status, service) combinations of the last day."""
    start, end = _last(as_of, hours=24)
    keys = ["route", "status_code", "service"]
    rows = views.http_requests(logs).filter(
        in_window(start, end, settings) & (truthy(F.col("status_code") >= 400) | is_error()))
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("error_count"))
    return ranked(out, [F.col("error_count").desc(), *_asc(keys)], n)


def deployment_timeline(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every deployment record of the last 30 days, newest first."""
    start, end = _last(as_of, days=days)
    rows = views.deployments(logs).filter(in_window(start, end, settings))
    return (rows.orderBy(F.col("ingest_timestamp").desc(), F.col("insert_id").asc_nulls_last())
            .select("ingest_timestamp", "service", "environment", "deployment_sha", "severity"))


def forwarder_alive_feed(logs: DataFrame, n: int = 25, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest healthy heartbeat events of the log forwarder."""
    rows = views.forwarder_health(logs, settings).filter(is_healthy_forwarder())
    return newest(rows, n, ["ingest_timestamp", "severity", "event_type", "error_message"])


def forwarder_failure_feed(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, n: int = 50,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest forwarder failure events of the last day."""
    start, end = _last(as_of, hours=24)
    rows = views.forwarder_health(logs, settings).filter(in_window(start, end, settings) & is_failed_forwarder())
    return newest(rows, n, ["ingest_timestamp", "severity", "event_type", "error_message", "raw_envelope"])


def latest_logs(logs: DataFrame, n: int = 10) -> DataFrame:
    """The newest log records of any kind."""
    return newest(logs, n, ["ingest_timestamp", "service", "severity", "event_type", "error_type", "error_signature"])
