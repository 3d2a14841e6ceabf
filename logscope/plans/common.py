"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.schema import LANDING_SCHEMA, LOG_SCHEMA, SENT_INCIDENTS_SCHEMA, SERVICE_REPOS_SCHEMA
from logscope.session import prepare_session
from logscope.sources.tables import read_table


def load_logs(spark: SparkSession, tables_dir: str, name: str = "log_events") -> DataFrame:
    """The typed log table with its fixed schema."""
    prepare_session(spark)
    return read_table(spark, tables_dir, name, LOG_SCHEMA)


def load_baseline_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known-good snapshot of the log table."""
    return load_logs(spark, tables_dir, "baseline_logs")


def load_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines as they landed."""
    prepare_session(spark)
    return read_table(spark, tables_dir, "landing_lines", LANDING_SCHEMA)


def load_service_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service-to-repository map with defaults and overrides."""
    prepare_session(spark)
    return read_table(spark, tables_dir, "service_repos", SERVICE_REPOS_SCHEMA)


def load_sent_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of incident dispatches from earlier runs."""
    prepare_session(spark)
    return read_table(spark, tables_dir, "sent_incidents", SENT_INCIDENTS_SCHEMA)
