"""Log hygiene: one spelling per service, route and signature, and how well records are delivered."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions import has_value
from logscope.functions.quantiles import group_quantiles, same_keys
from logscope.schema import LOG_COLUMNS

OUTER_SPACE = " \t\r\n"


def _trimmed(name: str) -> Column:
    return F.trim(F.col(name), F.lit(OUTER_SPACE))


def clean_path(path: Column) -> Column:
    """A path without query string and trailing slashes, with ``{id}`` for every segment that is a number."""
    path = F.regexp_replace(path, r"(?s)\?.*", "")
    path = F.regexp_replace(path, r"(?s)(?<=.)[ \t\r\n/]+\z", "")
    return F.regexp_replace(path, r"(?<=^|/)[0-9]+(?=/|\z)", "{id}")


def clean_logs(logs: DataFrame) -> DataFrame:
    """Every log row with one spelling for service, environment, severity, method, route and page.

    Signatures are built again from the error type and the cleaned route, or page. Empty text becomes NULL. Cleaning
    clean rows changes nothing; other columns stay as they are.
    """
    severity = F.upper(_trimmed("severity"))
    cleaned = {"severity": F.when(severity == "WARN", "WARNING").otherwise(severity), "method": F.upper(_trimmed("method")),
               **{c: F.lower(_trimmed(c)) for c in ("service", "environment")}, **{c: clean_path(F.lower(_trimmed(c))) for c in ("route", "page")},
               "deployment_sha": F.col("deployment_sha")}
    out = logs.withColumns({name: F.nullif(c, F.lit("")) for name, c in cleaned.items()})
    where = F.coalesce("route", "page")
    signature = F.when(has_value("error_type") & where.isNotNull(), F.concat("error_type", F.lit(":"), where)).otherwise(F.col("error_signature"))
    return out.withColumn("error_signature", signature).select(*LOG_COLUMNS)


def delivery_audit(logs: DataFrame, late_after: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Redelivered, late and early records per day and service, with exact quantiles of the delivery lag in seconds.

    Of all rows that share an ``insert_id`` the first one is the original. Only one row per id is moved to find
    it: what is not an original in its own day and service was redelivered there.
    """
    keys = ["log_date", "service"]
    lag = (F.unix_micros("ingest_timestamp") - F.unix_micros("source_timestamp")) / 1e6
    rows = logs.select(*keys, "insert_id", "ingest_timestamp", lag.alias("lag"))
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("insert_id").isNull()).alias("without_id"),
        F.count_if(F.col("lag") > late_after.total_seconds()).alias("late"), F.count_if(F.col("lag") < 0).alias("ahead"))
    order = F.struct("ingest_timestamp", "log_date", F.col("service").isNull(), "service")
    originals = (rows.filter("insert_id is not null").groupBy("insert_id").agg(F.min_by(F.struct(*keys), order).alias("first"))
                 .groupBy("first.log_date", "first.service").agg(F.count(F.lit(1)).alias("originals")))
    lags = group_quantiles(rows, keys, "lag", [0.5, 0.95], ["median_lag_s", "p95_lag_s"])
    found = (counts.alias("c").join(originals.alias("o"), same_keys(keys, "c", "o"), "left").join(lags.alias("l"), same_keys(keys, "c", "l"), "left"))
    redelivered = F.col("total") - F.col("without_id") - F.coalesce("originals", F.lit(0))
    return found.select("c.log_date", "c.service", "total", "without_id", redelivered.alias("redelivered"), "late", "ahead", "median_lag_s", "p95_lag_s")
