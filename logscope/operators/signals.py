"""Z-score anomaly detectors and the unified signal table.

Every detector follows one recipe:

1. keep a look-back window ``[as_of - lookback, as_of]`` and aggregate a
   metric per 5-minute bin (epoch aligned) and series key;
2. bins that start before ``as_of - detect`` form the baseline: per baseline
   key, the unweighted mean and sample deviation of its non-empty bins
   (volume gates do not apply to baseline bins);
3. later bins get ``z = (metric - mean) / deviation``; fewer than two
   baseline bins, a constant baseline or a NULL baseline key give no row;
4. rows that pass the detector's gates and have an unrounded ``z > 1.5``
   are signals, scored to 3 decimals.

The raw logs are aggregated to bins first (partial aggregation map-side), so
everything after step 1 works on at most ``keys x bins`` rows. Where the
baseline key is the series key, its statistics are window aggregates: a key has
at most the look-back's bins (576 for two days). A coarser baseline key may have
any number of rows (an error signature on a million routes), so there the
statistics are added up per key and joined to the few detection bins.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_AS_OF, DEFAULT_SETTINGS, Settings
from logscope.functions import bin_start, in_window, is_error, is_failed_forwarder, is_failure, is_healthy_forwarder, ts_lit, utc_text
from logscope.functions.quantiles import counted_quantiles
from logscope.functions.timebins import as_utc, seconds_between
from logscope.operators import views
from logscope.schema import SIGNAL_COLUMNS, SIGNAL_SCHEMA

BIN_SECONDS = 300
Z_THRESHOLD = 1.5

# Detector constants: signal_name, anomaly_type, alert_name.
DETECTORS = {
    "error_rate_anomalies": ("backend_http_error_rate", "APPLICATION_ERROR", "Backend HTTP Error Rate Anomaly"),
    "latency_anomalies": ("route_latency_p95", "HIGH_LATENCY", "Route Latency Anomaly"),
    "signature_spikes": ("error_signature_spike", "APPLICATION_ERROR", "Error Signature Spike"),
    "forwarder_freshness_drops": ("forwarder_freshness_drop", "FORWARDER_STALE", "Forwarder Freshness Drop"),
    "forwarder_failure_spikes": ("forwarder_drop_failure_spike", "FORWARDER_FAILURE", "Forwarder Drop/Failure Anomaly"),
    "post_deploy_regressions": ("post_deployment_regression", "POST_DEPLOYMENT_ERROR", "Post-Deployment Regression Anomaly"),
}


def zscore_bins(series: DataFrame, baseline_keys: list[str], metric: str, as_of: datetime,
                detect: timedelta, bin_col: str = "bin") -> DataFrame:
    """Score the detection bins of a binned series against their own baseline.

    ``series`` has one row per (bin, series key) with a ``metric`` column; the
    baseline key may be coarser than the series key (each row is one sample).
    Returns the detection-bin rows with ``b_mean``, ``b_sd`` and ``z`` added.
    A baseline whose minimum equals its maximum counts as zero variance, so
    floating-point noise in the deviation never yields a score.
    """
    cutoff = ts_lit(as_utc(as_of) - detect)
    is_base = F.col(bin_col) < cutoff
    base_metric = F.when(is_base, F.col(metric))
    w = Window.partitionBy(*baseline_keys)
    scored = series.filter(F.col(metric).isNotNull()).select(
        "*",
        F.avg(base_metric).over(w).alias("b_mean"),
        F.stddev_samp(base_metric).over(w).alias("b_sd"),
        F.count(base_metric).over(w).alias("b_n"),
        F.min(base_metric).over(w).alias("b_min"),
        F.max(base_metric).over(w).alias("b_max"))
    keys_present = F.lit(True)
    for k in baseline_keys:
        keys_present = keys_present & F.col(k).isNotNull()
    return (scored
            .filter(~is_base & keys_present & (F.col("b_n") >= 2) & (F.col("b_min") != F.col("b_max")))
            .withColumn("z", F.try_divide(F.col(metric) - F.col("b_mean"), F.col("b_sd")))
            .drop("b_n", "b_min", "b_max"))


def zscore_series(series: DataFrame, keys: list[str], as_of: datetime = DEFAULT_AS_OF, detect: timedelta = timedelta(minutes=15),
                  time_bin: str = "time_bin", metric: str = "metric") -> DataFrame:
    """Score the newest bins of any binned metric against the same key's earlier bins.

    Adds ``baseline_mean``, ``baseline_deviation`` (of the sample) and the signed ``zscore`` to every row of ``series``
    that starts at or after ``as_of - detect``. Keys with a NULL part, with fewer than two earlier values or only equal
    ones give no rows, and rows without a metric count nowhere. A key may have many rows in one bin: each is one value.
    The earlier rows of a key are added up where they lie, so a key may have any number of them.
    """
    cutoff = ts_lit(as_utc(as_of) - detect)
    usable = series.filter(F.col(metric).isNotNull()).na.drop(subset=keys)
    baseline = usable.filter(F.col(time_bin) < cutoff).groupBy(*keys).agg(
        F.avg(metric).alias("baseline_mean"), F.stddev_samp(metric).alias("baseline_deviation"),
        F.min(metric).alias("_min"), F.max(metric).alias("_max")).filter(F.col("_min") != F.col("_max"))
    score = F.try_divide(F.col(metric) - F.col("baseline_mean"), F.col("baseline_deviation"))
    return usable.filter(F.col(time_bin) >= cutoff).join(baseline.drop("_min", "_max"), keys).select(
        *series.columns, "baseline_mean", "baseline_deviation", score.alias("zscore"))


def event_counts(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Log rows per service, event type and 5-minute bin, as a series for ``zscore_series``."""
    end = as_utc(as_of)
    return (logs.filter(in_window(end - lookback, end, settings))
            .groupBy("service", "event_type", bin_start("ingest_timestamp", BIN_SECONDS).alias("time_bin"))
            .agg(F.count(F.lit(1)).cast("double").alias("metric")))


def fill_empty_bins(series: DataFrame, keys: list[str], metric: str, first_bin: datetime, last_bin: datetime,
                    bin_seconds: int = BIN_SECONDS, bin_col: str = "bin") -> DataFrame:
    """Add zero-valued bins so every key present has every bin in ``[first_bin, last_bin]``.

    Each key generates its own bin sequence (a bounded generator, no join of
    all pairs); the range is a parameter bounded by the look-back, so the
    result is ``keys x bins`` and never grows with the number of log rows.
    """
    grid = series.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(ts_lit(first_bin), ts_lit(last_bin),
                                    F.expr(f"INTERVAL {int(bin_seconds)} SECONDS"))).alias(bin_col))
    return (grid.join(series, [*keys, bin_col], "left")
            .withColumn(metric, F.coalesce(F.col(metric), F.lit(0)).cast(series.schema[metric].dataType)))


def _window_end(col: str = "bin") -> Column:
    return F.col(col) + F.expr(f"INTERVAL {BIN_SECONDS} SECONDS")


def _format_error_rate(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Signal columns of the detector's firing rows (``keep`` passes extra columns through)."""
    return hits.select(*(keep or []),
        "service", "route",
        F.col("bin").alias("time_window_start"), _window_end().alias("time_window_end"),
        F.when((F.col("rate") >= 0.25) | (F.col("errors") >= 10), "critical").otherwise("error").alias("severity"),
        F.round("z", 3).alias("anomaly_score"),
        F.round("b_mean", 4).alias("baseline"),
        F.round("rate", 4).alias("actual"),
        F.col("total").cast("bigint").alias("total"),
        F.col("errors").cast("bigint").alias("errors"))


def detection_candidates(rows: DataFrame, keys: list[str], as_of: datetime, detect: timedelta, gate: Column) -> DataFrame:
    """Keys with at least one detection bin (starting at or after ``as_of - detect``) that passes ``gate``.

    Only such keys can fire, and the detection window is a few minutes, so
    this small set prunes the look-back aggregation (routes with raw ids
    otherwise make the binned table nearly as large as the rows).
    """
    end = as_utc(as_of)
    recent = rows.filter(F.col("ingest_timestamp") >= ts_lit(end - detect))
    series_keys = [k for k in recent.columns if k in ("service", "route", "error_type", "error_signature")]
    per_bin = (recent.groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"), *series_keys)
               .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("duration_ms") >= 0).alias("timed"))
               if "duration_ms" in recent.columns else
               recent.groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"), *series_keys)
               .agg(F.count(F.lit(1)).alias("total")))
    return per_bin.filter((F.col("bin") >= ts_lit(end - detect)) & gate).select(*keys).distinct()


def _semi_join(rows: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are candidates.

    No hint: adaptive execution measures the candidate side once it is
    computed and broadcasts it only if it is actually small, otherwise it
    keeps a shuffled semi-join.
    """
    return rows.join(candidates, keys, "left_semi")


def _route_cells(logs: DataFrame, as_of: datetime, lookback: timedelta, detect: timedelta, min_requests: int,
                 settings: Settings) -> DataFrame:
    """HTTP requests per (bin, service, route) and duration over the look-back, for routes that can fire.

    ``_v`` is the duration, NULL for untimed requests. Counts, failures and latency all follow from these rows.
    """
    end = as_utc(as_of)
    req = (views.http_requests(logs).filter(in_window(end - lookback, end, settings)
                                            & F.col("service").isNotNull() & F.col("route").isNotNull()))
    cands = detection_candidates(req.select("ingest_timestamp", "service", "route", "duration_ms"),
                                 ["service", "route"], as_of, detect, F.col("total") >= min_requests)
    return (_semi_join(req, cands, ["service", "route"])
            .groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"), "service", "route",
                     F.when(F.col("duration_ms") >= 0, F.col("duration_ms")).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c"), F.count_if(is_failure()).alias("_f")))


def _route_counts(cells: DataFrame) -> DataFrame:
    """Requests, failures and timed requests per (bin, service, route)."""
    return cells.groupBy("bin", "service", "route").agg(
        F.sum("_c").alias("total"), F.sum("_f").alias("errors"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_c"))), F.lit(0)).alias("timed"))


def _route_latency(cells: DataFrame) -> DataFrame:
    """Timed requests and their exact p95 duration per (bin, service, route)."""
    timed = cells.filter("_v is not null").select("bin", "service", "route", "_v", "_c")
    return counted_quantiles(timed, ["bin", "service", "route"], [0.95], ["p95"]).withColumnRenamed("count", "total")


def _service_bins(logs: DataFrame, as_of: datetime, lookback: timedelta, settings: Settings) -> DataFrame:
    """HTTP requests per (bin, service) over the look-back (all routes pooled)."""
    end = as_utc(as_of)
    req = views.http_requests(logs).filter(in_window(end - lookback, end, settings) & F.col("service").isNotNull())
    return (req.groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"), "service")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_failure()).alias("errors")))


def _error_rate_from_bins(route_bins: DataFrame, as_of: datetime, detect: timedelta, min_requests: int) -> DataFrame:
    series = (route_bins
              .select("bin", "service", "route", "total", "errors",
                      (F.col("errors") / F.col("total")).alias("rate")))
    z = zscore_bins(series, ["service", "route"], "rate", as_of, detect)
    hits = z.filter((F.col("total") >= min_requests) & (F.col("z") > Z_THRESHOLD))
    return _format_error_rate(hits)


def _format_latency(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Signal columns of the detector's firing rows (``keep`` passes extra columns through)."""
    return hits.select(*(keep or []),
        "service", "route",
        F.col("bin").alias("time_window_start"), _window_end().alias("time_window_end"),
        F.when(F.col("p95") >= 5000, "critical").otherwise("warning").alias("severity"),
        F.round("z", 3).alias("anomaly_score"),
        F.round("b_mean", 2).alias("baseline"),
        F.round("p95", 2).alias("actual"),
        F.col("total").cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("errors"))


def error_rate_anomalies(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                         detect: timedelta = timedelta(minutes=15), min_requests: int = 20,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bins where a (service, route) HTTP failure rate jumps above its own baseline."""
    cells = _route_cells(logs, as_of, lookback, detect, min_requests, settings)
    return _error_rate_from_bins(_route_counts(cells), as_of, detect, min_requests)


def _latency_from_bins(latency: DataFrame, as_of: datetime, detect: timedelta, min_requests: int,
                       min_p95: float) -> DataFrame:
    z = zscore_bins(latency, ["service", "route"], "p95", as_of, detect)
    hits = z.filter((F.col("total") >= min_requests) & (F.col("p95") >= min_p95) & (F.col("z") > Z_THRESHOLD))
    return _format_latency(hits)


def _format_signature(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Signal columns of the detector's firing rows (``keep`` passes extra columns through)."""
    return hits.select(*(keep or []),
        "service", "route", "error_type", "error_signature",
        F.col("bin").alias("time_window_start"), _window_end().alias("time_window_end"),
        F.when(F.col("occurrences") >= 10, "critical").otherwise("error").alias("severity"),
        F.round("z", 3).alias("anomaly_score"),
        F.round("b_mean", 2).alias("baseline"),
        F.col("occurrences").cast("double").alias("actual"),
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("errors"))


def latency_anomalies(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                      detect: timedelta = timedelta(minutes=15), min_requests: int = 20, min_p95: float = 1000.0,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bins where a (service, route) exact p95 latency jumps above its baseline."""
    cells = _route_cells(logs, as_of, lookback, detect, min_requests, settings)
    return _latency_from_bins(_route_latency(cells), as_of, detect, min_requests, min_p95)


def signature_spikes(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                     detect: timedelta = timedelta(minutes=15), min_occurrences: int = 3,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bins where an error signature occurs far more often than its baseline for the service.

    The series is keyed by route too, but the baseline pools routes: each
    (bin, route) count is one baseline sample.
    """
    end = as_utc(as_of)
    errs = views.application_errors(logs).filter(
        in_window(end - lookback, end, settings) & F.col("service").isNotNull() & F.col("error_signature").isNotNull())
    base_keys = ["service", "error_type", "error_signature"]
    cands = detection_candidates(errs.select("ingest_timestamp", "service", "route", "error_type", "error_signature"),
                                 base_keys, as_of, detect, F.col("total") >= min_occurrences)
    series = (_semi_join(errs, cands, base_keys).groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"),
                           "service", "route", "error_type", "error_signature")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    return _signature_spikes_from_bins(series, as_of, detect, min_occurrences)


def _signature_spikes_from_bins(series: DataFrame, as_of: datetime, detect: timedelta, min_occurrences: int) -> DataFrame:
    base_keys = ["service", "error_type", "error_signature"]
    z = zscore_series(series, base_keys, as_of, detect, "bin", "occurrences").withColumnsRenamed({"baseline_mean": "b_mean", "zscore": "z"})
    hits = z.filter((F.col("occurrences") >= min_occurrences) & (F.col("z") > Z_THRESHOLD))
    return _format_signature(hits)


def _forwarder_bins(logs: DataFrame, as_of: datetime, lookback: timedelta, settings: Settings) -> DataFrame:
    """Forwarder events of the window per (bin, service, event_type): healthy and failed counts."""
    end = as_utc(as_of)
    rows = views.forwarder_health(logs, settings).filter(in_window(end - lookback, end, settings))
    return (rows.groupBy(bin_start("ingest_timestamp", BIN_SECONDS).alias("bin"), "service", "event_type")
            .agg(F.count_if(is_healthy_forwarder()).alias("healthy"),
                 F.count_if(is_failed_forwarder()).alias("failed")))


def _format_freshness(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Signal columns of the detector's firing rows (``keep`` passes extra columns through)."""
    return hits.select(*(keep or []),
        "service",
        F.col("bin").alias("time_window_start"), _window_end().alias("time_window_end"),
        F.lit("warning").alias("severity"),
        F.round(F.abs("z"), 3).alias("anomaly_score"),
        F.round("b_mean", 2).alias("baseline"),
        F.col("events").cast("double").alias("actual"),
        "last_seen", "minutes_since_last_seen",
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("errors"))


def forwarder_last_seen(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS,
                        lookback: timedelta | None = None) -> DataFrame:
    """Latest healthy forwarder event at or before ``as_of`` per service (all history by default)."""
    end = as_utc(as_of)
    rows = views.forwarder_health(logs, settings).filter(
        is_healthy_forwarder() & in_window(end - lookback if lookback else None, end, settings))
    return _with_silence(rows.groupBy("service").agg(F.max("ingest_timestamp").alias("last_seen")), as_of)


def _with_silence(seen: DataFrame, as_of: datetime) -> DataFrame:
    """Add the minutes between ``last_seen`` and ``as_of``."""
    return seen.withColumn("minutes_since_last_seen", F.floor(seconds_between(F.col("last_seen"), ts_lit(as_of)) / 60).cast("int"))


def _freshness_from_bins(fwd_bins: DataFrame, last_seen: DataFrame, as_of: datetime, detect: timedelta,
                         fill_gaps: bool, lookback: timedelta) -> DataFrame:
    series = (fwd_bins.groupBy("bin", "service").agg(F.sum("healthy").alias("events"))
              .filter(F.col("events") > 0))
    if fill_gaps:
        end = as_utc(as_of)
        first = end - lookback
        first_bin = datetime.fromtimestamp(int(first.timestamp()) // BIN_SECONDS * BIN_SECONDS, tz=first.tzinfo)
        last_s = int(end.timestamp())
        last_bin_s = (last_s - 1) // BIN_SECONDS * BIN_SECONDS
        last_bin = datetime.fromtimestamp(last_bin_s, tz=first.tzinfo)
        series = fill_empty_bins(series, ["service"], "events", first_bin, last_bin)
        # With zero bins a constant baseline is legal for the zero-count rule, so
        # score against the raw statistics here rather than zscore_bins' guard.
        cutoff = ts_lit(end - detect)
        is_base = F.col("bin") < cutoff
        w = Window.partitionBy("service")
        m = F.when(is_base, F.col("events"))
        scored = (series.select("*", F.avg(m).over(w).alias("b_mean"), F.stddev_samp(m).over(w).alias("b_sd"),
                                F.count(m).over(w).alias("b_n"), F.min(m).over(w).alias("b_min"),
                                F.max(m).over(w).alias("b_max"))
                  .filter(~is_base & (F.col("b_n") >= 2)))
        varying = F.col("b_min") != F.col("b_max")
        z = F.when(varying, F.try_divide(F.col("events") - F.col("b_mean"), F.col("b_sd")))
        scored = scored.withColumn("z", z)
        fires = ((varying & (F.col("events") < F.col("b_mean")) & (F.try_divide(F.col("b_mean") - F.col("events"), F.col("b_sd")) > Z_THRESHOLD))
                 | ((F.col("events") == 0) & (F.col("b_mean") >= 1)))
        hits = scored.filter(fires)
    else:
        z = zscore_bins(series, ["service"], "events", as_of, detect)
        hits = z.filter((F.col("events") < F.col("b_mean"))
                        & (F.try_divide(F.col("b_mean") - F.col("events"), F.col("b_sd")) > Z_THRESHOLD))
    return _format_freshness(hits.join(last_seen, "service", "inner"))


def forwarder_freshness_drops(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                              detect: timedelta = timedelta(minutes=15), fill_gaps: bool = False,
                              settings: Settings = DEFAULT_SETTINGS,
                              last_seen_lookback: timedelta | None = None) -> DataFrame:
    """Bins where the forwarder's healthy heartbeat count falls far below its baseline.

    With ``fill_gaps`` empty bins count as zero, so total silence fires too.
    """
    bins = _forwarder_bins(logs, as_of, lookback, settings)
    seen = forwarder_last_seen(logs, as_of, settings, last_seen_lookback)
    out = _freshness_from_bins(bins, seen, as_of, detect, fill_gaps, lookback)
    return out.drop("total", "errors") if fill_gaps else out


def _format_failure_spikes(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Signal columns of the detector's firing rows (``keep`` passes extra columns through)."""
    return hits.select(*(keep or []),
        "service", "event_type",
        F.col("bin").alias("time_window_start"), _window_end().alias("time_window_end"),
        F.when(F.col("events") >= 5, "error").otherwise("warning").alias("severity"),
        F.round("z", 3).alias("anomaly_score"),
        F.round("b_mean", 2).alias("baseline"),
        F.col("events").cast("double").alias("actual"),
        F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("bigint").alias("errors"))


def forwarder_freshness_filled(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                               settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Heartbeat drops with empty bins counted as zero."""
    return forwarder_freshness_drops(logs, as_of, fill_gaps=True, settings=settings)


def _failure_spikes_from_bins(fwd_bins: DataFrame, as_of: datetime, detect: timedelta) -> DataFrame:
    series = fwd_bins.filter(F.col("failed") > 0).select("bin", "service", "event_type", F.col("failed").alias("events"))
    z = zscore_bins(series, ["service", "event_type"], "events", as_of, detect)
    hits = z.filter((F.col("events") > 0) & (F.col("z") > Z_THRESHOLD))
    return _format_failure_spikes(hits)


def forwarder_failure_spikes(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=2),
                             detect: timedelta = timedelta(minutes=15), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bins where skipped, retried, rejected or failed forwarder batches rise above their baseline."""
    return _failure_spikes_from_bins(_forwarder_bins(logs, as_of, lookback, settings), as_of, detect)


def _first_deployments(logs: DataFrame, as_of: datetime, lookback: timedelta, settings: Settings) -> DataFrame:
    """Each (service, commit) deployed in the window and its first time there."""
    end = as_utc(as_of)
    return (views.deployments(logs)
            .filter(in_window(end - lookback, end, settings) & F.col("service").isNotNull() & F.col("deployment_sha").isNotNull())
            .groupBy("service", "deployment_sha").agg(F.min("ingest_timestamp").alias("deployed_at")))


def _post_deploy_from_bins(service_bins: DataFrame, deploys: DataFrame, as_of: datetime, detect: timedelta, min_requests: int,
                           after: timedelta) -> DataFrame:
    series = service_bins.withColumn("rate", F.col("errors") / F.col("total"))
    z = zscore_bins(series, ["service"], "rate", as_of, detect)
    hits = z.filter((F.col("total") >= min_requests) & (F.col("z") > Z_THRESHOLD))
    after_expr = F.expr(f"INTERVAL {int(after.total_seconds())} SECONDS")
    joined = hits.alias("h").join(
        deploys.alias("d"),
        (F.col("h.service") == F.col("d.service"))
        & (F.col("d.deployed_at") <= F.col("h.bin"))
        & (F.col("h.bin") <= F.col("d.deployed_at") + after_expr),
        "inner")
    return joined.select(
        F.col("h.service").alias("service"), F.col("d.deployment_sha").alias("deployment_sha"),
        F.col("d.deployed_at").alias("deployed_at"),
        F.col("h.bin").alias("time_window_start"), (F.col("h.bin") + F.expr(f"INTERVAL {BIN_SECONDS} SECONDS")).alias("time_window_end"),
        F.when((F.col("h.rate") >= 0.25) | (F.col("h.errors") >= 10), "critical").otherwise("error").alias("severity"),
        F.round("h.z", 3).alias("anomaly_score"),
        F.round("h.b_mean", 4).alias("baseline"),
        F.round("h.rate", 4).alias("actual"),
        F.col("h.total").cast("bigint").alias("total"),
        F.col("h.errors").cast("bigint").alias("errors"))


def post_deploy_regressions(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, lookback: timedelta = timedelta(days=7),
                            detect: timedelta = timedelta(minutes=30), min_requests: int = 20,
                            after: timedelta = timedelta(hours=2), settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Service failure-rate spikes within two hours after a deployment first seen in the window.

    One row per matching deployment; the requests' own commit id is not used.
    The deployment side is one row per (service, commit), so the range join
    works on two small aggregated tables.
    """
    bins = _service_bins(logs, as_of, lookback, settings)
    return _post_deploy_from_bins(bins, _first_deployments(logs, as_of, lookback, settings), as_of, detect, min_requests, after)


def _dims(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _as_signal(df: DataFrame, detector: str, dimensions: Column, keep: list[str] | None = None) -> DataFrame:
    signal_name, anomaly_type, alert_name = DETECTORS[detector]
    present = set(df.columns)

    def col_or_null(name: str, dtype: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast(dtype)

    out = df.select(
        *(keep or []),
        F.col("time_window_start").alias("ingest_timestamp"),
        F.lit(alert_name).alias("alert_name"),
        F.col("severity"),
        F.lit(anomaly_type).alias("anomaly_type"),
        F.lit(signal_name).alias("signal_name"),
        F.col("service"),
        col_or_null("route", "string").alias("route"),
        col_or_null("error_type", "string").alias("error_type"),
        col_or_null("error_signature", "string").alias("error_signature"),
        col_or_null("deployment_sha", "string").alias("deployment_sha"),
        col_or_null("deployed_at", "timestamp").alias("deployed_at"),
        F.col("anomaly_score").cast("double"),
        F.col("baseline").cast("double"),
        F.col("actual").cast("double"),
        F.col("baseline").cast("double").alias("expected"),
        col_or_null("total", "bigint").cast("bigint").alias("total"),
        col_or_null("errors", "bigint").cast("bigint").alias("errors"),
        "time_window_start", "time_window_end",
        dimensions.alias("dimensions"),
        F.lit(detector).alias("sql_view"),
        F.lit(f"logscope.operators.signals.{detector}").alias("sql_query_ref"),
    )
    return out


def signal_order() -> list[Column]:
    """Strongest first; ties by newest bin, then names and scope ascending with NULL first."""
    return [
        F.col("anomaly_score").desc_nulls_last(), F.col("time_window_start").desc(),
        F.col("signal_name").asc_nulls_first(), F.col("service").asc_nulls_first(), F.col("route").asc_nulls_first(),
        F.col("error_signature").asc_nulls_first(), F.col("deployment_sha").asc_nulls_first(),
    ]


def anomaly_signals(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS,
                    last_seen_lookback: timedelta | None = None, ordered: bool = True,
                    materialize: bool = True) -> DataFrame:
    """All six detectors at one time, as one 22-column signal table, strongest first.

    The error-rate and latency detectors share one binned table of the routes
    that can fire (a route needs a detection bin with enough requests), the
    two forwarder detectors share another, and post-deployment regressions use
    a per-service table. With ``materialize`` (the default) the shared tables
    are checkpointed into ``spark.checkpoint.dir`` when this function is
    called, so each is computed from one log scan; pass ``False`` for a fully
    lazy plan.
    """
    two_days, week = timedelta(days=2), timedelta(days=7)
    fifteen = timedelta(minutes=15)
    route_cells = _route_cells(logs, as_of, two_days, fifteen, 20, settings)
    service_bins = _service_bins(logs, as_of, week, settings)
    fwd_bins = _forwarder_bins(logs, as_of, two_days, settings)
    if materialize:
        route_cells = route_cells.checkpoint(eager=True)
        fwd_bins = fwd_bins.checkpoint(eager=True)
    seen = forwarder_last_seen(logs, as_of, settings, last_seen_lookback)

    out = _signals_from_bins(route_cells, service_bins, signature_spikes(logs, as_of, settings=settings), fwd_bins, seen,
                             _first_deployments(logs, as_of, week, settings), as_of)
    return out.orderBy(*signal_order()) if ordered else out


def _signals_from_bins(route_cells: DataFrame, service_bins: DataFrame, spikes: DataFrame, fwd_bins: DataFrame, seen: DataFrame,
                       deploys: DataFrame, as_of: datetime) -> DataFrame:
    """The signal table from the detectors' binned tables and the signature spikes."""
    fifteen = timedelta(minutes=15)
    z1 = _error_rate_from_bins(_route_counts(route_cells), as_of, fifteen, 20)
    z2 = _latency_from_bins(_route_latency(route_cells), as_of, fifteen, 20, 1000.0)
    z4 = _freshness_from_bins(fwd_bins, seen, as_of, fifteen, False, timedelta(days=2))
    z5 = _failure_spikes_from_bins(fwd_bins, as_of, fifteen)
    z6 = _post_deploy_from_bins(service_bins, deploys, as_of, timedelta(minutes=30), 20, timedelta(hours=2))

    parts = [
        _as_signal(z1, "error_rate_anomalies", _dims(F.col("service"), F.col("route"))),
        _as_signal(z2, "latency_anomalies", _dims(F.col("service"), F.col("route"), F.lit("p95_duration_ms").alias("metric"))),
        _as_signal(spikes, "signature_spikes", _dims(F.col("service"), F.col("route"), F.col("error_type"), F.col("error_signature"))),
        _as_signal(z4, "forwarder_freshness_drops", _dims(F.col("service"), utc_text("last_seen").alias("last_seen"))),
        _as_signal(z5, "forwarder_failure_spikes", _dims(F.col("service"), F.col("event_type"))),
        _as_signal(z6, "post_deploy_regressions",
                   _dims(F.col("service"), F.col("deployment_sha"), utc_text("deployed_at").alias("deployed_at"))),
    ]
    return reduce(DataFrame.unionByName, parts).select(*SIGNAL_COLUMNS)


COUNT_SCHEMA = ("part string, bin timestamp, service string, route string, kind string, error_signature string, duration_ms double, "
                "total long, failed long, first_seen timestamp, last_seen timestamp")


def count_for_signals(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All that the detectors need to know of ``logs`` at one time, counted in one scan.

    Counts of several sets of rows can be put together: ``signals_from_counts`` adds them up. ``part``
    says what a row counts: requests per route and duration, requests per service, errors per
    signature, forwarder events, healthy forwarder events of all history, or deployments.
    """
    end = as_utc(as_of)
    recent, week = in_window(end - timedelta(days=2), end, settings), in_window(end - timedelta(days=7), end, settings)
    request, forwarder = F.col("event_type") == "http_request", F.col("service") == settings.forwarder_service
    known, bins = F.col("service").isNotNull(), bin_start("ingest_timestamp", BIN_SECONDS)

    def entry(part: str, member: Column, failed: Column | None = None, total: Column | None = None, **keys: Column) -> Column:
        columns = {"bin": "timestamp", "route": "string", "kind": "string", "error_signature": "string", "duration_ms": "double"}
        return F.when(member, F.struct(
            F.lit(part).alias("part"), *[keys.get(k, F.lit(None)).cast(t).alias(k) for k, t in columns.items()],
            (F.lit(1) if total is None else total).cast("long").alias("total"),
            (F.lit(0) if failed is None else failed.cast("int")).cast("long").alias("failed")))

    entries = F.array(
        entry("route", request & recent & known & F.col("route").isNotNull(), is_failure(), bin=bins, route=F.col("route"),
              duration_ms=F.when(F.col("duration_ms") >= 0, F.col("duration_ms"))),
        entry("service", request & week & known, is_failure(), bin=bins),
        entry("error", is_error() & recent & known & F.col("error_signature").isNotNull(), bin=bins, route=F.col("route"),
              kind=F.col("error_type"), error_signature=F.col("error_signature")),
        entry("forwarder", forwarder & recent, is_failed_forwarder(), is_healthy_forwarder().cast("int"), bin=bins, kind=F.col("event_type")),
        entry("seen", forwarder & is_healthy_forwarder() & in_window(None, end, settings)),
        entry("deployment", (F.col("event_type") == "deployment") & week & known & F.col("deployment_sha").isNotNull(), kind=F.col("deployment_sha")))
    keys = ["part", "bin", "service", "route", "kind", "error_signature", "duration_ms"]
    return (logs.select("service", "ingest_timestamp", F.inline(F.filter(entries, lambda e: e.isNotNull())))
            .groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("failed").alias("failed"),
                                F.min("ingest_timestamp").alias("first_seen"), F.max("ingest_timestamp").alias("last_seen")))


def signals_from_counts(counts: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """``anomaly_signals``, in no order, of all rows that ``count_for_signals`` counted for the same time."""
    detection = F.col("bin") >= ts_lit(as_utc(as_of) - timedelta(minutes=15))

    def part(name: str) -> DataFrame:
        return counts.filter(F.col("part") == name)

    def that_can_fire(rows: DataFrame, keys: list[str], series: list[str], least: int) -> DataFrame:
        busy = rows.filter(detection).groupBy("bin", *series).agg(F.sum("total").alias("_n")).filter(F.col("_n") >= least)
        return _semi_join(rows, busy.select(*keys).distinct(), keys)

    total, failed = F.sum("total"), F.sum("failed")
    routes = that_can_fire(part("route"), ["service", "route"], ["service", "route"], 20)
    cells = routes.groupBy("bin", "service", "route", F.col("duration_ms").alias("_v")).agg(total.alias("_c"), failed.alias("_f"))
    signature = ["service", "error_type", "error_signature"]
    errors = that_can_fire(part("error").withColumnRenamed("kind", "error_type"), signature, ["route", *signature], 3)
    spikes = _signature_spikes_from_bins(errors.groupBy("bin", "route", *signature).agg(total.alias("occurrences")), as_of, timedelta(minutes=15), 3)
    return _signals_from_bins(
        cells, part("service").groupBy("bin", "service").agg(total.alias("total"), failed.alias("errors")), spikes,
        part("forwarder").groupBy("bin", "service", F.col("kind").alias("event_type")).agg(total.alias("healthy"), failed.alias("failed")),
        _with_silence(part("seen").groupBy("service").agg(F.max("last_seen").alias("last_seen")), as_of),
        part("deployment").groupBy("service", F.col("kind").alias("deployment_sha")).agg(F.min("first_seen").alias("deployed_at")), as_of)


def register_detector_views(logs: DataFrame, as_of: datetime = DEFAULT_AS_OF, settings: Settings = DEFAULT_SETTINGS,
                            prefix: str = "") -> list[str]:
    """Publish every detector, and all of them as ``anomaly_signals``, as temporary views at one time for ad-hoc SQL.

    Nothing runs until a view is read. Registering again with another ``as_of`` replaces the views.
    """
    detectors = {"error_rate_anomalies": error_rate_anomalies, "latency_anomalies": latency_anomalies, "signature_spikes": signature_spikes,
                 "forwarder_freshness_drops": forwarder_freshness_drops, "forwarder_failure_spikes": forwarder_failure_spikes,
                 "post_deploy_regressions": post_deploy_regressions}
    for name, detector in detectors.items():
        detector(logs, as_of, settings=settings).createOrReplaceTempView(prefix + name)
    anomaly_signals(logs, as_of, settings, ordered=False, materialize=False).createOrReplaceTempView(f"{prefix}anomaly_signals")
    return [prefix + name for name in (*detectors, "anomaly_signals")]


def view_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Signals, highest score and latest window per registered detector view, empty views included."""
    rows = [spark.table(name).agg(F.count(F.lit(1)).alias("signal_count"), F.max("anomaly_score").alias("top_score"),
                                  F.max("time_window_start").alias("latest_window_start")).select(F.lit(name).alias("view_name"), "*")
            for name in names]
    return reduce(DataFrame.unionByName, rows)


def empty_signals(spark) -> DataFrame:
    """An empty signal table with the fixed schema."""
    return spark.createDataFrame([], SIGNAL_SCHEMA)


def top_signals(signals: DataFrame, threshold: float = 1.5, limit: int = 50) -> DataFrame:
    """Signals with a (rounded) score at or above the threshold, strongest ``limit``, ranked from 1.

    ``limit`` bounds the result, so the rank window below runs on at most
    ``limit`` rows.
    """
    kept = signals.filter(F.col("anomaly_score") >= threshold).orderBy(*signal_order()).limit(limit)
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*signal_order())).cast("int"))
    return ranked.select("rank", *SIGNAL_COLUMNS).orderBy("rank")


def signal_feed(signals: DataFrame, limit: int = 50) -> DataFrame:
    """The strongest signals for the dashboard's live anomaly tile."""
    cols = ["ingest_timestamp", "alert_name", "severity", "anomaly_type", "signal_name", "service", "route",
            "error_type", "error_signature", "deployment_sha", "anomaly_score", "baseline", "actual", "expected",
            "sql_view", "deployed_at", "total", "errors", "time_window_start", "time_window_end"]
    return signals.orderBy(*signal_order()).limit(limit).select(*cols)


def read_signal_store(spark, dest: str) -> DataFrame:
    """Read a stored signal table (``as_of`` plus the 22 signal columns)."""
    schema = T.StructType(SIGNAL_SCHEMA.fields + [T.StructField("as_of", T.TimestampType()),
                                                   T.StructField("as_of_key", T.StringType())])
    df = spark.read.schema(schema).parquet(dest)
    # Rows without a signal name only mark a time as stored.
    return df.filter("signal_name is not null").select("as_of", *SIGNAL_COLUMNS)

