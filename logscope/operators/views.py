"""The five logical views: filter-and-project slices of the log table.

Filters compare text exactly, so ``'Backend'`` or ``' ERROR'`` do not match.
Catalyst pushes the filter into the Parquet scan and prunes the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.config import DEFAULT_SETTINGS, Settings
from logscope.functions import is_error
from logscope.schema import VIEW_BASE_COLUMNS

HTTP_COLUMNS = ["deployment_sha", "method", "route", "status_code", "duration_ms", "trace_id", "request_id"]
ERROR_COLUMNS = ["deployment_sha", "event_type", "error_type", "error_message", "error_signature", "route", "trace_id", "request_id"]
FRONTEND_COLUMNS = ["event_type", "page", "api_status", "error_type", "error_message", "source"]
DEPLOYMENT_COLUMNS = ["deployment_sha"]
FORWARDER_COLUMNS = ["event_type", "error_message", "raw_envelope"]


def http_requests(logs: DataFrame) -> DataFrame:
    """HTTP request records with their request fields."""
    return logs.filter(F.col("event_type") == "http_request").select(*VIEW_BASE_COLUMNS, *HTTP_COLUMNS)


def application_errors(logs: DataFrame) -> DataFrame:
    """Error-severity records of any service and event type."""
    return logs.filter(is_error()).select(*VIEW_BASE_COLUMNS, *ERROR_COLUMNS)


def frontend_telemetry(logs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The frontend service's telemetry."""
    return logs.filter(F.col("service") == settings.frontend_service).select(*VIEW_BASE_COLUMNS, *FRONTEND_COLUMNS)


def deployments(logs: DataFrame) -> DataFrame:
    """Deployment records with their commit id."""
    return logs.filter(F.col("event_type") == "deployment").select(*VIEW_BASE_COLUMNS, *DEPLOYMENT_COLUMNS)


def forwarder_health(logs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The log forwarder's own events."""
    return logs.filter(F.col("service") == settings.forwarder_service).select(*VIEW_BASE_COLUMNS, *FORWARDER_COLUMNS)


def view_row_counts(logs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows per view in one scan (validation that each view has data)."""
    counts = logs.agg(
        F.count_if(F.col("event_type") == "http_request").alias("http_requests"),
        F.count_if(is_error()).alias("application_errors"),
        F.count_if(F.col("service") == settings.frontend_service).alias("frontend_telemetry"),
        F.count_if(F.col("event_type") == "deployment").alias("deployments"),
        F.count_if(F.col("service") == settings.forwarder_service).alias("forwarder_health"),
    )
    names = ["http_requests", "application_errors", "frontend_telemetry", "deployments", "forwarder_health"]
    long = counts.unpivot([], names, "view_name", "row_count")
    return long.select("view_name", F.col("row_count").cast("bigint").alias("row_count"), (F.col("row_count") > 0).alias("has_rows"))


def register_views(logs: DataFrame, settings: Settings = DEFAULT_SETTINGS, prefix: str = "") -> list[str]:
    """Expose the log table and the five views as temporary views for ad-hoc SQL."""
    views = {
        "logs": logs,
        "http_requests": http_requests(logs),
        "application_errors": application_errors(logs),
        "frontend_telemetry": frontend_telemetry(logs, settings),
        "deployments": deployments(logs),
        "forwarder_health": forwarder_health(logs, settings),
    }
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
