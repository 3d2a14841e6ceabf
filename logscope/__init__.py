"""logscope: application-log analytics on Apache Spark.

Typed log ingest, triage queries, threshold alerts, z-score anomaly detectors,
profiling and drift, an isolation-forest model and incident reports, all as
lazy ``DataFrame -> DataFrame`` functions plus a few jobs that write tables.
"""

from logscope.config import DEFAULT_AS_OF, Settings

__all__ = ["DEFAULT_AS_OF", "Settings"]
