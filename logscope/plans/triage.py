"""Triage, dashboard-tile and view jobs over the stored log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import triage, views
from logscope.plans.common import load_logs


def http_requests_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Http requests over the stored log table."""
    return views.http_requests(load_logs(spark, tables_dir))


def application_errors_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application errors over the stored log table."""
    return views.application_errors(load_logs(spark, tables_dir))


def frontend_telemetry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontend telemetry over the stored log table."""
    return views.frontend_telemetry(load_logs(spark, tables_dir))


def deployments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployments over the stored log table."""
    return views.deployments(load_logs(spark, tables_dir))


def forwarder_health_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forwarder health over the stored log table."""
    return views.forwarder_health(load_logs(spark, tables_dir))


def view_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View row counts over the stored log table."""
    return views.view_row_counts(load_logs(spark, tables_dir))


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.event_summary`` with its defaults over the stored log table."""
    return triage.event_summary(load_logs(spark, tables_dir))


def recent_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.recent_requests`` with its defaults over the stored log table."""
    return triage.recent_requests(load_logs(spark, tables_dir))


def http_5xx_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.http_5xx_series`` with its defaults over the stored log table."""
    return triage.http_5xx_series(load_logs(spark, tables_dir))


def http_error_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.http_error_rate_series`` with its defaults over the stored log table."""
    return triage.http_error_rate_series(load_logs(spark, tables_dir))


def slowest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.slowest_routes`` with its defaults over the stored log table."""
    return triage.slowest_routes(load_logs(spark, tables_dir))


def slowest_routes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.slowest_routes_approx`` with its defaults over the stored log table."""
    return triage.slowest_routes_approx(load_logs(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.top_routes`` with its defaults over the stored log table."""
    return triage.top_routes(load_logs(spark, tables_dir))


def recent_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.recent_errors`` with its defaults over the stored log table."""
    return triage.recent_errors(load_logs(spark, tables_dir))


def service_error_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.service_error_rate_series`` with its defaults over the stored log table."""
    return triage.service_error_rate_series(load_logs(spark, tables_dir))


def signature_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.signature_frequency`` with its defaults over the stored log table."""
    return triage.signature_frequency(load_logs(spark, tables_dir))


def errors_by_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.errors_by_signature`` with its defaults over the stored log table."""
    return triage.errors_by_signature(load_logs(spark, tables_dir))


def recent_frontend_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.recent_frontend_events`` with its defaults over the stored log table."""
    return triage.recent_frontend_events(load_logs(spark, tables_dir))


def frontend_api_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.frontend_api_errors`` with its defaults over the stored log table."""
    return triage.frontend_api_errors(load_logs(spark, tables_dir))


def frontend_errors_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.frontend_errors_by_page`` with its defaults over the stored log table."""
    return triage.frontend_errors_by_page(load_logs(spark, tables_dir))


def recent_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.recent_deployments`` with its defaults over the stored log table."""
    return triage.recent_deployments(load_logs(spark, tables_dir))


def errors_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.errors_by_deployment`` with its defaults over the stored log table."""
    return triage.errors_by_deployment(load_logs(spark, tables_dir))


def post_deploy_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.post_deploy_error_counts`` with its defaults over the stored log table."""
    return triage.post_deploy_error_counts(load_logs(spark, tables_dir))


def deployment_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.deployment_error_breakdown`` with its defaults over the stored log table."""
    return triage.deployment_error_breakdown(load_logs(spark, tables_dir))


def recent_forwarder_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.recent_forwarder_events`` with its defaults over the stored log table."""
    return triage.recent_forwarder_events(load_logs(spark, tables_dir))


def forwarder_skip_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.forwarder_skip_series`` with its defaults over the stored log table."""
    return triage.forwarder_skip_series(load_logs(spark, tables_dir))


def request_volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.request_volume_series`` with its defaults over the stored log table."""
    return triage.request_volume_series(load_logs(spark, tables_dir))


def http_status_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.http_status_series`` with its defaults over the stored log table."""
    return triage.http_status_series(load_logs(spark, tables_dir))


def top_error_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.top_error_routes`` with its defaults over the stored log table."""
    return triage.top_error_routes(load_logs(spark, tables_dir))


def deployment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.deployment_timeline`` with its defaults over the stored log table."""
    return triage.deployment_timeline(load_logs(spark, tables_dir))


def forwarder_alive_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.forwarder_alive_feed`` with its defaults over the stored log table."""
    return triage.forwarder_alive_feed(load_logs(spark, tables_dir))


def forwarder_failure_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.forwarder_failure_feed`` with its defaults over the stored log table."""
    return triage.forwarder_failure_feed(load_logs(spark, tables_dir))


def latest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``triage.latest_logs`` with its defaults over the stored log table."""
    return triage.latest_logs(load_logs(spark, tables_dir))
