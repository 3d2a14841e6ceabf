"""Time helpers: literals, epoch-aligned bins, windows and UTC text."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.config import DEFAULT_SETTINGS, Settings


def as_utc(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime; naive values and ISO text are read as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.lit(as_utc(ts))


def bin_start(col: str | Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (exact integer arithmetic)."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def in_window(
    start: datetime | None,
    end: datetime | None,
    settings: Settings = DEFAULT_SETTINGS,
    col: str = "ingest_timestamp",
) -> Column:
    """``start <= col <= end`` (either bound optional), plus an optional log_date partition bound."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= ts_lit(end))
    slack = settings.log_date_slack_days
    if slack is not None:
        if start is not None:
            cond = cond & (F.col("log_date") >= F.lit((as_utc(start) - timedelta(days=slack)).date()))
        if end is not None:
            cond = cond & (F.col("log_date") <= F.lit((as_utc(end) + timedelta(days=slack)).date()))
    return cond


def utc_text(col: str | Column, fmt: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'") -> Column:
    """Format an instant as UTC wall-clock text whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), fmt)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, both truncated to the second."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
