"""Column expressions shared by the operators (all JVM-side built-ins)."""

from logscope.functions.predicates import (
    has_value,
    is_error,
    is_failed_forwarder,
    is_failure,
    is_healthy_forwarder,
    truthy,
)
from logscope.functions.timebins import bin_start, in_window, ts_lit, utc_text

__all__ = [
    "bin_start", "has_value", "in_window", "is_error", "is_failed_forwarder", "is_failure",
    "is_healthy_forwarder", "truthy", "ts_lit", "utc_text",
]
