"""Column lists and Spark schemas of the tables logscope reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The typed log table: (JSON key in export files, column, Spark type).
LOG_FIELDS = [
    ("ingestTimestamp", "ingest_timestamp", T.TimestampType()),
    ("sourceTimestamp", "source_timestamp", T.TimestampType()),
    ("service", "service", T.StringType()),
    ("environment", "environment", T.StringType()),
    ("deploymentSha", "deployment_sha", T.StringType()),
    ("severity", "severity", T.StringType()),
    ("eventType", "event_type", T.StringType()),
    ("method", "method", T.StringType()),
    ("route", "route", T.StringType()),
    ("statusCode", "status_code", T.IntegerType()),
    ("durationMs", "duration_ms", T.DoubleType()),
    ("traceId", "trace_id", T.StringType()),
    ("requestId", "request_id", T.StringType()),
    ("errorType", "error_type", T.StringType()),
    ("errorMessage", "error_message", T.StringType()),
    ("errorSignature", "error_signature", T.StringType()),
    ("page", "page", T.StringType()),
    ("apiStatus", "api_status", T.StringType()),
    ("source", "source", T.StringType()),
    ("rawEnvelope", "raw_envelope", T.StringType()),
    ("insertId", "insert_id", T.StringType()),
    ("pubsubMessageId", "pubsub_message_id", T.StringType()),
]

LOG_COLUMNS = [c for _, c, _ in LOG_FIELDS] + ["log_date"]
LOG_SCHEMA = T.StructType(
    [T.StructField(c, t, True) for _, c, t in LOG_FIELDS] + [T.StructField("log_date", T.DateType(), True)]
)

# Columns every logical view keeps.
VIEW_BASE_COLUMNS = [
    "ingest_timestamp", "source_timestamp", "service", "environment", "severity",
    "insert_id", "pubsub_message_id", "log_date",
]

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SERVICE_REPOS_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("repo", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("origin", T.StringType()),
])

SENT_INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.StringType()),
    T.StructField("target_repo", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("issue_number", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
])

# The unified anomaly-signal table, in output order.
SIGNAL_SCHEMA = T.StructType([
    T.StructField("ingest_timestamp", T.TimestampType()),
    T.StructField("alert_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("signal_name", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_signature", T.StringType()),
    T.StructField("deployment_sha", T.StringType()),
    T.StructField("deployed_at", T.TimestampType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("baseline", T.DoubleType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("expected", T.DoubleType()),
    T.StructField("total", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("time_window_start", T.TimestampType()),
    T.StructField("time_window_end", T.TimestampType()),
    T.StructField("dimensions", T.StringType()),
    T.StructField("sql_view", T.StringType()),
    T.StructField("sql_query_ref", T.StringType()),
])
SIGNAL_COLUMNS = [f.name for f in SIGNAL_SCHEMA.fields]

PROFILE_SCHEMA = T.StructType([
    T.StructField("granularity", T.StringType()),
    T.StructField("window_start_time", T.TimestampType()),
    T.StructField("slice_key", T.StringType()),
    T.StructField("slice_value", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("http_5xx_rate", T.DoubleType()),
    T.StructField("p95_duration_ms", T.DoubleType()),
    T.StructField("p99_duration_ms", T.DoubleType()),
    T.StructField("deployment_sha_count", T.LongType()),
])
PROFILE_KEYS = ["granularity", "window_start_time", "slice_key", "slice_value"]
PROFILE_METRICS = ["num_rows", "error_rate", "http_5xx_rate", "p95_duration_ms", "p99_duration_ms", "deployment_sha_count"]

DRIFT_SCHEMA = T.StructType([
    T.StructField("granularity", T.StringType()),
    T.StructField("window_start_time", T.TimestampType()),
    T.StructField("slice_key", T.StringType()),
    T.StructField("slice_value", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("baseline_metric_value", T.DoubleType()),
    T.StructField("delta", T.DoubleType()),
    T.StructField("delta_pct", T.DoubleType()),
    T.StructField("drift_type", T.StringType()),
])

FEATURES = ["num_rows", "error_rate", "http_5xx_rate", "p95_duration_ms", "p99_duration_ms", "deployment_sha_count"]
