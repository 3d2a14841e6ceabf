"""Anomaly signals at many evaluation times in one pass.

Evaluating the detectors separately at each of a day's 289 five-minute
evaluation times would scan the same logs 289 times. Here the logs are
scanned once per detector family and aggregated per 5-minute bin; each bin
keeps two versions of its metric: the full bin, and the rows stamped exactly
at its start. For an evaluation time ``t`` on the bin grid, every bin before
``t`` is complete and the bin starting at ``t`` holds only the rows stamped
exactly ``t``, so these two versions reproduce the single-time detectors
exactly while seeing only rows at or before ``t``.

The baseline of every (key, t) is a sliding window over the key's binned
series: per baseline key, ``applyInPandas`` slides over the sorted bins with
NumPy. A group never holds more than the key's bins in the evaluated span
(about 2,300 for a day plus a week of look-back), whatever the row count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_SETTINGS, Settings
from logscope.functions import bin_start, in_window, is_error, is_failed_forwarder, is_failure, is_healthy_forwarder, utc_text
from logscope.functions.quantiles import counted_quantiles
from logscope.functions.timebins import as_utc
from logscope.operators import signals as S
from logscope.operators import views
from logscope.schema import SIGNAL_COLUMNS
from logscope.session import ship_package
from logscope.sources.tables import path_exists

BIN = S.BIN_SECONDS


def evaluation_times(start: datetime, end: datetime, step_seconds: int = BIN) -> list[datetime]:
    """Every ``step_seconds`` from ``start`` to ``end`` inclusive."""
    start, end = as_utc(start), as_utc(end)
    n = int((end - start).total_seconds() // step_seconds)
    return [start + timedelta(seconds=step_seconds * i) for i in range(n + 1)]


def _epoch(ts: datetime) -> int:
    return int(as_utc(ts).timestamp())


def _at_bin_start() -> Column:
    return F.pmod(F.unix_micros("ingest_timestamp"), F.lit(BIN * 1_000_000)) == 0


def _bin_s() -> Column:
    return F.unix_seconds(bin_start("ingest_timestamp", BIN))


def _slide(series: DataFrame, base_keys: list[str], full: str, edge: str, lookback: timedelta, detect: timedelta,
           times: list[int], eligible: Column | None = None) -> DataFrame:
    """Baseline statistics of every detection (row, t) pair.

    ``series`` has ``_bs`` (bin start, epoch seconds), the key columns and the
    metric of the full bin (``full``) and of the rows at the bin start
    (``edge``). Output: the series columns plus ``_t`` (evaluation time),
    ``_edge`` (the row's bin starts at ``_t``), ``b_mean``, ``b_sd`` and ``z``.
    Only keys with a row in the detection span that passes ``eligible`` (the
    detector's volume gate) are slid; the rest can never fire.
    """
    look, det = int(lookback.total_seconds()), int(detect.total_seconds())
    wanted = np.array(sorted(times), dtype=np.int64)
    schema = T.StructType(series.schema.fields + [
        T.StructField("_t", T.LongType()), T.StructField("_edge", T.BooleanType()),
        T.StructField("b_mean", T.DoubleType()), T.StructField("b_sd", T.DoubleType()), T.StructField("z", T.DoubleType())])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bs", kind="stable").reset_index(drop=True)
        bs = pdf["_bs"].to_numpy(dtype=np.int64)
        mf = pd.to_numeric(pdf[full], errors="coerce").to_numpy(dtype=float)
        me = pd.to_numeric(pdf[edge], errors="coerce").to_numpy(dtype=float)
        # Evaluation times at which some row of this key is a detection bin.
        cand = np.unique((bs[:, None] + np.arange(0, det + 1, BIN)[None, :]).ravel())
        cand = cand[np.isin(cand, wanted)]
        idx, ts, edges, means, sds, zs = [], [], [], [], [], []
        for t in cand:
            lo, hi = np.searchsorted(bs, t - look, "left"), np.searchsorted(bs, t - det, "left")
            base = mf[lo:hi]
            base = base[~np.isnan(base)]
            if base.size < 2 or base.min() == base.max():
                continue
            mean, sd = float(base.mean()), float(base.std(ddof=1))
            dlo, dhi = np.searchsorted(bs, t - det, "left"), np.searchsorted(bs, t, "right")
            for i in range(dlo, dhi):
                at_t = bs[i] == t
                m = me[i] if at_t else mf[i]
                if np.isnan(m):
                    continue
                idx.append(i), ts.append(int(t)), edges.append(bool(at_t)), means.append(mean), sds.append(sd)
                zs.append((m - mean) / sd)
        out = pdf.iloc[idx].reset_index(drop=True)
        out["_t"] = pd.Series(ts, dtype="int64")
        out["_edge"] = pd.Series(edges, dtype="bool")
        out["b_mean"] = pd.Series(means, dtype="float64")
        out["b_sd"] = pd.Series(sds, dtype="float64")
        out["z"] = pd.Series(zs, dtype="float64")
        return out[[f.name for f in schema.fields]]

    present = F.lit(True)
    for k in base_keys:
        present = present & F.col(k).isNotNull()
    series = series.filter(present)
    span = (F.col("_bs") >= F.lit(int(wanted.min()) - det)) & (F.col("_bs") <= F.lit(int(wanted.max())))
    active = series.filter(span & (eligible if eligible is not None else F.lit(True))).select(*base_keys).distinct()
    return series.join(active, base_keys, "left_semi").groupBy(*base_keys).applyInPandas(score, schema)


def _pick(full: str, edge: str) -> Column:
    return F.when(F.col("_edge"), F.col(edge)).otherwise(F.col(full))


def _with_time(df: DataFrame) -> DataFrame:
    return df.withColumn("bin", F.timestamp_seconds("_bs")).withColumn("as_of", F.timestamp_seconds("_t"))


def _service_series(logs: DataFrame, lo: datetime, hi: datetime, settings: Settings) -> DataFrame:
    """HTTP requests per (bin, service), full bin and rows at the bin start."""
    edge = _at_bin_start()
    req = views.http_requests(logs).filter(in_window(lo, hi, settings) & F.col("service").isNotNull())
    return req.groupBy(_bin_s().alias("_bs"), "service").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_failure()).alias("errors"),
        F.count_if(edge).alias("total_e"), F.count_if(edge & is_failure()).alias("errors_e"))


def _http_series(req: DataFrame) -> DataFrame:
    """HTTP requests (already windowed and pruned) per (bin, service, route), full bin and rows at the bin start.

    One scan counts requests per distinct duration; counts and both exact p95 columns follow from that table.
    """
    edge = _at_bin_start()
    keys = ["_bs", "service", "route"]
    cells = req.groupBy(_bin_s().alias("_bs"), "service", "route", F.when(F.col("duration_ms") >= 0, F.col("duration_ms")).alias("_v")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_failure()).alias("failed"),
        F.count_if(edge).alias("n_e"), F.count_if(edge & is_failure()).alias("failed_e")).checkpoint(eager=True)
    timed = F.col("_v").isNotNull()
    counts = cells.groupBy(*keys).agg(
        F.sum("n").alias("total"), F.sum("failed").alias("errors"), F.sum(F.when(timed, F.col("n")).otherwise(0)).alias("timed"),
        F.sum("n_e").alias("total_e"), F.sum("failed_e").alias("errors_e"), F.sum(F.when(timed, F.col("n_e")).otherwise(0)).alias("timed_e"))
    p95 = counted_quantiles(cells.filter(timed).select(*keys, "_v", F.col("n").alias("_c")), keys, [0.95], ["p95"])
    p95_e = counted_quantiles(cells.filter(timed & (F.col("n_e") > 0)).select(*keys, "_v", F.col("n_e").alias("_c")), keys, [0.95], ["p95_e"])
    return counts.join(p95.drop("count"), keys, "left").join(p95_e.drop("count"), keys, "left")


def build_bins(logs: DataFrame, times: list[datetime], settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Scan the logs once per detector family and keep the binned tables the detectors need for ``times``.

    Each table is small (keys x bins) and checkpointed, so evaluating the
    times in several chunks never scans the logs again.
    """
    ship_package(logs.sparkSession)
    secs = sorted({_epoch(t) for t in times})
    tz = as_utc(times[0]).tzinfo
    first, last = datetime.fromtimestamp(secs[0], tz), datetime.fromtimestamp(secs[-1], tz)
    two_days, week = timedelta(days=2), timedelta(days=7)
    edge = _at_bin_start()
    errs = views.application_errors(logs).filter(
        in_window(first - two_days, last, settings) & F.col("service").isNotNull() & F.col("error_signature").isNotNull())
    fwd = views.forwarder_health(logs, settings).filter(in_window(first - two_days, last, settings))
    healthy_all = views.forwarder_health(logs, settings).filter(is_healthy_forwarder() & in_window(None, last, settings))
    deploy_rows = views.deployments(logs).filter(
        in_window(first - week, last, settings) & F.col("service").isNotNull() & F.col("deployment_sha").isNotNull())
    # Only keys with a gate-passing bin somewhere in the evaluated span can fire.
    span = timedelta(seconds=secs[-1] - secs[0]) + timedelta(minutes=15)
    req = views.http_requests(logs).filter(
        in_window(first - two_days, last, settings) & F.col("service").isNotNull() & F.col("route").isNotNull())
    route_cands = S.detection_candidates(req.select("ingest_timestamp", "service", "route", "duration_ms"),
                                         ["service", "route"], last, span, F.col("total") >= 20)
    sig_cands = S.detection_candidates(errs.select("ingest_timestamp", "service", "route", "error_type", "error_signature"),
                                       ["service", "error_type", "error_signature"], last, span, F.col("total") >= 3)
    errs = S._semi_join(errs, sig_cands, ["service", "error_type", "error_signature"])
    tables = {
        "http": _http_series(S._semi_join(req, route_cands, ["service", "route"])),
        "http_service": _service_series(logs, first - week, last, settings),
        "sig": errs.groupBy(_bin_s().alias("_bs"), "service", "route", "error_type", "error_signature").agg(
            F.count(F.lit(1)).cast("double").alias("occ"), F.count_if(edge).cast("double").alias("occ_e")),
        "fwd": fwd.groupBy(_bin_s().alias("_bs"), "service", "event_type").agg(
            F.count_if(is_healthy_forwarder()).alias("healthy"), F.count_if(is_failed_forwarder()).alias("failed"),
            F.count_if(edge & is_healthy_forwarder()).alias("healthy_e"), F.count_if(edge & is_failed_forwarder()).alias("failed_e")),
        "seen": healthy_all.groupBy(_bin_s().alias("_bs"), "service").agg(
            F.max("ingest_timestamp").alias("max_ts"), F.count_if(edge).alias("at_start")),
        "deploy": deploy_rows.groupBy(_bin_s().alias("_bs"), "service", "deployment_sha").agg(
            F.min("ingest_timestamp").alias("min_ts"), F.count_if(edge).alias("at_start")),
    }
    return {name: df.checkpoint(eager=True) for name, df in tables.items()}


def signals_over_time(logs: DataFrame, times: list[datetime], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``as_of`` plus the 22 signal columns for every evaluation time in ``times``.

    Times must lie on the 5-minute grid. Equivalent to running
    ``signals.anomaly_signals(logs, t)`` for each ``t``.
    """
    if not times:
        return _no_signals(logs.sparkSession)
    _check_grid(times)
    return signals_from_bins(build_bins(logs, times, settings), times)


def _no_signals(spark) -> DataFrame:
    return S.empty_signals(spark).withColumn("as_of", F.lit(None).cast("timestamp")).select("as_of", *SIGNAL_COLUMNS)


def _check_grid(times: list[datetime]) -> None:
    if any(_epoch(t) % BIN for t in times):
        raise ValueError("evaluation times must lie on the 5-minute grid")


def signals_from_bins(bins: dict[str, DataFrame], times: list[datetime]) -> DataFrame:
    """The signals at ``times`` from binned tables built by ``build_bins`` for the same or a wider span."""
    secs = sorted({_epoch(t) for t in times})
    two_days, week, fifteen, thirty = timedelta(days=2), timedelta(days=7), timedelta(minutes=15), timedelta(minutes=30)
    keep = ["as_of"]
    http = bins["http"]
    # Error rate per (service, route).
    rate = http.filter(F.col("service").isNotNull() & F.col("route").isNotNull()).select(
        "_bs", "service", "route", "total", "errors", "total_e", "errors_e",
        F.try_divide(F.col("errors"), F.col("total")).alias("rate"), F.try_divide(F.col("errors_e"), F.nullif(F.col("total_e"), F.lit(0))).alias("rate_e"))
    z1 = _with_time(_slide(rate, ["service", "route"], "rate", "rate_e", two_days, fifteen, secs,
                           (F.col("total") >= 20) | (F.col("total_e") >= 20)))
    z1 = z1.select("as_of", "bin", "service", "route", "b_mean", "z", _pick("total", "total_e").alias("total"),
                   _pick("errors", "errors_e").alias("errors"), _pick("rate", "rate_e").alias("rate"))
    z1 = S._format_error_rate(z1.filter((F.col("total") >= 20) & (F.col("z") > S.Z_THRESHOLD)), keep)

    # Latency per (service, route).
    lat = http.filter(F.col("service").isNotNull() & F.col("route").isNotNull()).select(
        "_bs", "service", "route", "timed", "timed_e", F.when(F.col("timed") > 0, F.col("p95")).alias("p95"),
        F.when(F.col("timed_e") > 0, F.col("p95_e")).alias("p95_e"))
    z2 = _with_time(_slide(lat, ["service", "route"], "p95", "p95_e", two_days, fifteen, secs,
                           (F.col("timed") >= 20) | (F.col("timed_e") >= 20)))
    z2 = z2.select("as_of", "bin", "service", "route", "b_mean", "z", _pick("timed", "timed_e").alias("total"),
                   _pick("p95", "p95_e").alias("p95"))
    z2 = S._format_latency(z2.filter((F.col("total") >= 20) & (F.col("p95") >= 1000) & (F.col("z") > S.Z_THRESHOLD)), keep)

    # Error signatures per (service, route, error type, signature); baseline pools routes.
    sig = bins["sig"].withColumn("occ_e", F.when(F.col("occ_e") > 0, F.col("occ_e")))
    z3 = _with_time(_slide(sig, ["service", "error_type", "error_signature"], "occ", "occ_e", two_days, fifteen, secs,
                           F.col("occ") >= 3))
    z3 = z3.select("as_of", "bin", "service", "route", "error_type", "error_signature", "b_mean", "z",
                   _pick("occ", "occ_e").cast("bigint").alias("occurrences"))
    z3 = S._format_signature(z3.filter((F.col("occurrences") >= 3) & (F.col("z") > S.Z_THRESHOLD)), keep)

    # Forwarder bins: healthy and failed counts.
    fwd_bins = bins["fwd"]

    healthy = (fwd_bins.groupBy("_bs", "service").agg(F.sum("healthy").cast("double").alias("events"),
                                                      F.sum("healthy_e").cast("double").alias("events_e"))
               .filter(F.col("events") > 0).withColumn("events_e", F.when(F.col("events_e") > 0, F.col("events_e"))))
    z4 = _with_time(_slide(healthy, ["service"], "events", "events_e", two_days, fifteen, secs))
    z4 = z4.select("as_of", "bin", "service", "b_mean", "b_sd", "z", _pick("events", "events_e").alias("events"))
    z4 = z4.filter((F.col("events") < F.col("b_mean")) & (F.try_divide(F.col("b_mean") - F.col("events"), F.col("b_sd")) > S.Z_THRESHOLD))
    z4 = S._format_freshness(z4.join(_last_seen_over_time(bins["seen"], secs), ["service", "as_of"], "inner"), keep)

    failed = fwd_bins.filter((F.col("failed") > 0)).select(
        "_bs", "service", "event_type", F.col("failed").cast("double").alias("events"),
        F.when(F.col("failed_e") > 0, F.col("failed_e").cast("double")).alias("events_e"))
    z5 = _with_time(_slide(failed, ["service", "event_type"], "events", "events_e", two_days, fifteen, secs))
    z5 = z5.select("as_of", "bin", "service", "event_type", "b_mean", "z", _pick("events", "events_e").alias("events"))
    z5 = S._format_failure_spikes(z5.filter((F.col("events") > 0) & (F.col("z") > S.Z_THRESHOLD)), keep)

    # Post-deployment regressions per service over a week.
    svc = (bins["http_service"]
           .withColumn("rate", F.try_divide(F.col("errors"), F.col("total")))
           .withColumn("rate_e", F.try_divide(F.col("errors_e"), F.nullif(F.col("total_e"), F.lit(0)))))
    z6 = _with_time(_slide(svc, ["service"], "rate", "rate_e", week, thirty, secs,
                           (F.col("total") >= 20) | (F.col("total_e") >= 20)))
    z6 = z6.select("as_of", "bin", "service", "b_mean", "z", _pick("total", "total_e").alias("total"),
                   _pick("errors", "errors_e").alias("errors"), _pick("rate", "rate_e").alias("rate"))
    z6 = z6.filter((F.col("total") >= 20) & (F.col("z") > S.Z_THRESHOLD))
    deploys = _deployments_over_time(bins["deploy"], secs)
    j = z6.alias("h").join(deploys.alias("d"), (F.col("h.service") == F.col("d.service")) & (F.col("h.as_of") == F.col("d.as_of"))
                           & (F.col("d.deployed_at") <= F.col("h.bin"))
                           & (F.col("h.bin") <= F.col("d.deployed_at") + F.expr("INTERVAL 2 HOURS")), "inner")
    z6 = j.select(
        F.col("h.as_of").alias("as_of"), F.col("h.service").alias("service"), F.col("d.deployment_sha").alias("deployment_sha"),
        F.col("d.deployed_at").alias("deployed_at"), F.col("h.bin").alias("time_window_start"),
        (F.col("h.bin") + F.expr(f"INTERVAL {BIN} SECONDS")).alias("time_window_end"),
        F.when((F.col("h.rate") >= 0.25) | (F.col("h.errors") >= 10), "critical").otherwise("error").alias("severity"),
        F.round("h.z", 3).alias("anomaly_score"), F.round("h.b_mean", 4).alias("baseline"), F.round("h.rate", 4).alias("actual"),
        F.col("h.total").cast("bigint").alias("total"), F.col("h.errors").cast("bigint").alias("errors"))

    parts = [
        S._as_signal(z1, "error_rate_anomalies", S._dims(F.col("service"), F.col("route")), keep),
        S._as_signal(z2, "latency_anomalies", S._dims(F.col("service"), F.col("route"), F.lit("p95_duration_ms").alias("metric")), keep),
        S._as_signal(z3, "signature_spikes", S._dims(F.col("service"), F.col("route"), F.col("error_type"), F.col("error_signature")), keep),
        S._as_signal(z4, "forwarder_freshness_drops", S._dims(F.col("service"), utc_text("last_seen").alias("last_seen")), keep),
        S._as_signal(z5, "forwarder_failure_spikes", S._dims(F.col("service"), F.col("event_type")), keep),
        S._as_signal(z6, "post_deploy_regressions",
                     S._dims(F.col("service"), F.col("deployment_sha"), utc_text("deployed_at").alias("deployed_at")), keep),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("as_of", *SIGNAL_COLUMNS)


def _last_seen_over_time(bins: DataFrame, secs: list[int]) -> DataFrame:
    """Latest healthy forwarder time at or before each evaluation time, per service (all history)."""
    wanted = np.array(secs, dtype=np.int64)
    schema = "service string, _t long, last_seen timestamp"

    def lookup(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bs").reset_index(drop=True)
        bs = pdf["_bs"].to_numpy(dtype=np.int64)
        ts = pd.to_datetime(pdf["max_ts"], utc=True)
        running = ts.cummax()
        out_t, out_seen = [], []
        for t in wanted:
            at = np.searchsorted(bs, t, "left")
            seen = running.iloc[at - 1] if at > 0 else None
            if at < len(bs) and bs[at] == t and pdf["at_start"].iloc[at] > 0:
                seen = pd.Timestamp(int(t), unit="s", tz="UTC")
            if seen is not None and not pd.isna(seen):
                out_t.append(int(t)), out_seen.append(seen)
        n = len(out_t)
        return pd.DataFrame({"service": pd.Series([pdf["service"].iloc[0]] * n, dtype="object"),
                             "_t": pd.Series(out_t, dtype="int64"),
                             "last_seen": pd.Series(pd.to_datetime(out_seen, utc=True), dtype="datetime64[ns, UTC]")})

    seen = bins.filter(F.col("service").isNotNull()).groupBy("service").applyInPandas(lookup, schema)
    return seen.select("service", F.timestamp_seconds("_t").alias("as_of"), "last_seen",
                       F.floor((F.col("_t") - F.unix_seconds("last_seen")) / 60).cast("int").alias("minutes_since_last_seen"))


def _deployments_over_time(bins: DataFrame, secs: list[int]) -> DataFrame:
    """Per evaluation time, each (service, commit) deployed within the week before it and its first time in that week."""
    wanted = np.array(secs, dtype=np.int64)
    week = 7 * 86400
    schema = "service string, deployment_sha string, _t long, deployed_at timestamp"

    def lookup(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bs").reset_index(drop=True)
        bs = pdf["_bs"].to_numpy(dtype=np.int64)
        ts = pd.to_datetime(pdf["min_ts"], utc=True)
        out_t, out_at = [], []
        for t in wanted:
            lo_i, hi_i = np.searchsorted(bs, t - week, "left"), np.searchsorted(bs, t, "left")
            if hi_i > lo_i:
                out_t.append(int(t)), out_at.append(ts.iloc[lo_i:hi_i].min())
            elif hi_i < len(bs) and bs[hi_i] == t and pdf["at_start"].iloc[hi_i] > 0:
                out_t.append(int(t)), out_at.append(pd.Timestamp(int(t), unit="s", tz="UTC"))
        n = len(out_t)
        return pd.DataFrame({"service": pd.Series([pdf["service"].iloc[0]] * n, dtype="object"),
                             "deployment_sha": pd.Series([pdf["deployment_sha"].iloc[0]] * n, dtype="object"),
                             "_t": pd.Series(out_t, dtype="int64"),
                             "deployed_at": pd.Series(pd.to_datetime(out_at, utc=True), dtype="datetime64[ns, UTC]")})

    out = bins.groupBy("service", "deployment_sha").applyInPandas(lookup, schema)
    return out.select("service", "deployment_sha", F.timestamp_seconds("_t").alias("as_of"), "deployed_at")


def _store(sig: DataFrame, dest: str, times: list[datetime]) -> None:
    """Replace the stored signals of ``times``. Every time gets a marker row, so that one without signals loses its old rows, too."""
    spark = sig.sparkSession
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in sig.schema.fields if f.name != "as_of"]
    marks = spark.range(1).select(F.explode(F.array(*[F.lit(as_utc(t)) for t in times])).alias("as_of")).select("as_of", *empty)
    sig = sig.unionByName(marks)
    (sig.withColumn("as_of_key", utc_text(F.col("as_of"), "yyyyMMddHHmmss"))
        .repartition("as_of_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_key").parquet(dest))


def store_signals(sig: DataFrame, dest: str, as_of: datetime) -> DataFrame:
    """Store the signals of one evaluation under its time, in place of earlier ones, and read that time back."""
    _store(sig.withColumn("as_of", F.lit(as_utc(as_of))).select("as_of", *SIGNAL_COLUMNS), dest, [as_of])
    return S.read_signal_store(sig.sparkSession, dest).filter(F.col("as_of") == F.lit(as_utc(as_of)))


def materialize_signals(logs: DataFrame, as_of_times: list[datetime], dest: str,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Store each evaluation time's signals under it (rerunning a time replaces its rows) and read back.

    Times on the 5-minute grid are evaluated together in one pass; others
    fall back to one detector run per time.
    """
    aligned = [t for t in as_of_times if _epoch(t) % BIN == 0]
    if aligned:
        _store(signals_over_time(logs, aligned, settings), dest, aligned)
    for t in as_of_times:
        if _epoch(t) % BIN:
            store_signals(S.anomaly_signals(logs, t, settings, ordered=False), dest, t)
    return S.read_signal_store(logs.sparkSession, dest)


def backfill_signals(logs: DataFrame, start: datetime, end: datetime, dest: str, chunk: int = 145,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Replay the detectors at every 5-minute time from ``start`` to ``end`` and store each time's signals.

    The logs are scanned once per run into small binned tables; the times are
    then evaluated in chunks from those tables. After a chunk's signals are
    committed its times are recorded in ``dest/done``, so a restarted run
    computes only the missing times, and partition overwrite keeps a repeated
    time from doubling.
    """
    spark = logs.sparkSession
    done_path, store_path = f"{dest}/done", f"{dest}/signals"
    done = {r[0] for r in spark.read.parquet(done_path).select(F.unix_seconds("as_of")).collect()} if path_exists(spark, done_path) else set()
    todo = [t for t in evaluation_times(start, end) if _epoch(t) not in done]
    bins = build_bins(logs, todo, settings) if todo else None
    for i in range(0, len(todo), chunk):
        part = todo[i:i + chunk]
        _store(signals_from_bins(bins, part), store_path, part)
        spark.createDataFrame([(t,) for t in part], "as_of timestamp").coalesce(1).write.mode("append").parquet(done_path)
    return S.read_signal_store(spark, store_path) if path_exists(spark, store_path) else _no_signals(spark)
