"""Row predicates. Text comparisons are exact: case and spaces matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.config import ERROR_SEVERITIES, FAILED_FORWARDER_EVENTS, HEALTHY_FORWARDER_EVENTS


def truthy(cond: Column) -> Column:
    """A predicate whose NULL result counts as false."""
    return F.coalesce(cond, F.lit(False))


def is_error(severity: str | Column = "severity") -> Column:
    """Severity is exactly ERROR or CRITICAL (NULL is false)."""
    return truthy(F.col(severity).isin(*ERROR_SEVERITIES) if isinstance(severity, str) else severity.isin(*ERROR_SEVERITIES))


def is_failure() -> Column:
    """An HTTP failure: a 5xx status or an error severity; unknown parts count as not failed."""
    return truthy(F.col("status_code") >= 500) | is_error()


def is_healthy_forwarder() -> Column:
    """A forwarder event that proves it is alive."""
    return truthy(F.col("event_type").isin(*HEALTHY_FORWARDER_EVENTS))


def is_failed_forwarder() -> Column:
    """A forwarder event reporting a lost or delayed batch, or any error record."""
    return truthy(F.col("event_type").isin(*FAILED_FORWARDER_EVENTS)) | is_error()


def has_value(col: str | Column) -> Column:
    """Non-NULL and non-empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return truthy(c.isNotNull() & (c != F.lit("")))
