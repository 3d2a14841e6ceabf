"""Profiling and drift: metric profiles per time window and slice, drift
against the previous window or a known-good snapshot, column profiles and
statistical drift tests.

Windows are ingest times floored to the granularity since the epoch. Slices
are the whole window plus one slice per value of each slice column (a NULL
value is its own slice); ``grouping_id`` tells a NULL slice value from the
unsliced row.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_AS_OF
from logscope.functions import bin_start, is_error, truthy, utc_text
from logscope.functions.quantiles import counted_quantiles, same_keys
from logscope.functions.timebins import as_utc, ts_lit
from logscope.schema import LOG_COLUMNS, PROFILE_KEYS, PROFILE_METRICS
from logscope.session import ship_package

# Supported window lengths in seconds.
GRANULARITIES = {"5 minutes": 300, "1 hour": 3600, "1 day": 86400}
DEFAULT_GRANULARITIES = ("5 minutes", "1 hour", "1 day")
DEFAULT_SLICES = ("service", "environment", "severity")
DRIFT_PCT_THRESHOLD = 50.0


def _windows(granularities) -> Column:
    """One (granularity, window start) struct per requested granularity."""
    return F.array(*[
        F.struct(F.lit(g).alias("granularity"), bin_start("ingest_timestamp", GRANULARITIES[g]).alias("window_start_time"))
        for g in granularities])


def _metric_aggs(extra: dict[str, Column] | None = None) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("num_rows"),
        (F.count_if(is_error()) / F.count(F.lit(1))).alias("error_rate"),
        (F.count_if(F.col("status_code") >= 500) / F.count(F.lit(1))).alias("http_5xx_rate"),
        # The distinct commits of one window and slice are few, so a set per
        # group avoids the extra expansion Spark plans for distinct aggregates.
        F.size(F.collect_set("deployment_sha")).cast("bigint").alias("deployment_sha_count"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return aggs


def _sliced(df: DataFrame, keys: list[str], slices, aggs: list[Column]) -> DataFrame:
    """Aggregate per key for the whole table and for each slice column, then label the slices."""
    sets = [[F.col(k) for k in keys]] + [[F.col(k) for k in keys] + [F.col(s)] for s in slices]
    grouped = df.groupingSets(sets, *[F.col(k) for k in keys], *[F.col(s) for s in slices])
    out = grouped.agg(*aggs, *[F.grouping(s).alias(f"_g_{s}") for s in slices])
    slice_key = F.lit(None).cast("string")
    slice_value = F.lit(None).cast("string")
    for s in reversed(slices):
        sliced_here = F.col(f"_g_{s}") == 0
        slice_key = F.when(sliced_here, F.lit(s)).otherwise(slice_key)
        slice_value = F.when(sliced_here, F.col(s).cast("string")).otherwise(slice_value)
    return out.withColumn("slice_key", slice_key).withColumn("slice_value", slice_value).drop(
        *slices, *[f"_g_{s}" for s in slices])


def _with_latency(metrics: DataFrame, cells: DataFrame, keys: list[str], slices) -> DataFrame:
    """``metrics`` per ``keys`` and slice with the exact p95 and p99 duration added.

    ``cells`` counts rows per key, slice columns and duration, so what is repeated
    for every slice are counts and not log rows.
    """
    nothing = F.lit(None).cast("string")
    each_slice = F.inline(F.array(
        F.struct(nothing.alias("slice_key"), nothing.alias("slice_value")),
        *[F.struct(F.lit(s).alias("slice_key"), F.col(s).cast("string").alias("slice_value")) for s in slices]))
    keys = [*keys, "slice_key", "slice_value"]
    counts = cells.select(*[k for k in keys if k in cells.columns], F.col("duration_ms").cast("double").alias("_v"), "_c", each_slice).groupBy(
        *keys, "_v").agg(F.sum("_c").alias("_c"))
    latency = counted_quantiles(counts, keys, [0.95, 0.99], ["p95_duration_ms", "p99_duration_ms"])
    return metrics.alias("m").join(latency.alias("l"), same_keys(keys, "m", "l"), "left").select(
        "m.*", "l.p95_duration_ms", "l.p99_duration_ms")


def profile_metrics(logs: DataFrame, granularities=DEFAULT_GRANULARITIES, slices=DEFAULT_SLICES,
                    extra_metrics: dict[str, Column] | None = None) -> DataFrame:
    """Row count, error and 5xx shares, exact p95/p99 latency and distinct commits per window and slice.

    Each row is expanded once per granularity and once per grouping set before
    the partial aggregate, so the shuffle carries partial results, not rows.
    ``extra_metrics`` are aggregates over severity, status code, duration, commit and the slice columns.
    """
    rows = (logs.select("ingest_timestamp", "severity", "status_code", "duration_ms", "deployment_sha",
                        *[s for s in slices if s != "severity"])
            .withColumn("_w", F.explode(_windows(granularities)))
            .select("_w.granularity", "_w.window_start_time", "severity", "status_code", "duration_ms", "deployment_sha",
                    *[F.col(s).alias(s) for s in slices if s != "severity"],
                    *([F.col("severity").alias("_slice_severity")] if "severity" in slices else [])))
    named = tuple("_slice_severity" if s == "severity" else s for s in slices)
    metrics = _sliced(rows, ["granularity", "window_start_time"], named, _metric_aggs(extra_metrics))
    metrics = metrics.withColumn("slice_key", F.when(F.col("slice_key") == "_slice_severity", "severity").otherwise(F.col("slice_key")))

    # Every granularity is a multiple of the finest, so durations are counted once per finest window.
    finest = bin_start("ingest_timestamp", min(GRANULARITIES[g] for g in granularities))
    cells = (logs.filter("duration_ms is not null").groupBy(finest.alias("ingest_timestamp"), *slices, "duration_ms")
             .agg(F.count(F.lit(1)).alias("_c")).withColumn("_w", F.explode(_windows(granularities)))
             .select("_w.*", *slices, "duration_ms", "_c"))
    out = _with_latency(metrics, cells, ["granularity", "window_start_time"], slices)
    return out.select(*PROFILE_KEYS, *PROFILE_METRICS, *(extra_metrics or {}))


def snapshot_metrics(baseline_logs: DataFrame, slices=DEFAULT_SLICES) -> DataFrame:
    """The profile metrics over a whole snapshot, per slice, without windows."""
    rows = baseline_logs.select("severity", "status_code", "duration_ms", "deployment_sha", "ingest_timestamp",
                                *[F.col(s).alias(f"_s_{s}") for s in slices]).withColumn("_all", F.lit(0))
    metrics = _sliced(rows, ["_all"], [f"_s_{s}" for s in slices], _metric_aggs())
    metrics = metrics.withColumn("slice_key", F.regexp_replace("slice_key", "^_s_", "")).drop("_all")
    cells = baseline_logs.filter("duration_ms is not null").groupBy(*slices, "duration_ms").agg(F.count(F.lit(1)).alias("_c"))
    return _with_latency(metrics, cells, [], slices)


def _drift_rows(wide: DataFrame, drift_type: str, threshold: float) -> DataFrame:
    """Turn (metric, baseline) column pairs into one drift row per metric."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("metric_value"),
                 F.col(f"_b_{m}").cast("double").alias("baseline_metric_value"))
        for m in PROFILE_METRICS])
    long = wide.select(*PROFILE_KEYS, F.inline(pairs))
    v, b = F.col("metric_value"), F.col("baseline_metric_value")
    delta = v - b
    delta_pct = F.when(b != 0, F.try_divide(F.lit(100.0) * delta, b))
    flagged = truthy(F.abs(delta_pct) >= threshold) | truthy((b == 0) & (v != 0))
    return long.select(*PROFILE_KEYS, "column_name", "metric_value", "baseline_metric_value",
                       delta.alias("delta"), delta_pct.alias("delta_pct"),
                       F.when(flagged, F.lit(drift_type)).alias("drift_type"))


def consecutive_drift(profile: DataFrame, threshold: float = DRIFT_PCT_THRESHOLD) -> DataFrame:
    """Each metric against the same slice's window exactly one granularity earlier.

    ``lag`` over (granularity, slice) ordered by window start; a row whose
    previous window is not adjacent gets no baseline and no output row.
    """
    w = Window.partitionBy("granularity", "slice_key", "slice_value").orderBy("window_start_time")
    width = F.coalesce(*[F.when(F.col("granularity") == g, F.lit(s)) for g, s in GRANULARITIES.items()])
    prev_start = F.lag("window_start_time").over(w)
    wide = profile.select(*PROFILE_KEYS, *PROFILE_METRICS,
                          prev_start.alias("_prev_start"),
                          *[F.lag(m).over(w).alias(f"_b_{m}") for m in PROFILE_METRICS])
    adjacent = (F.unix_seconds(F.col("window_start_time")) - F.unix_seconds(F.col("_prev_start"))) == width
    return _drift_rows(wide.filter(adjacent), "CONSECUTIVE", threshold)


def baseline_drift(profile: DataFrame, baseline_logs: DataFrame, slices=DEFAULT_SLICES,
                   threshold: float = DRIFT_PCT_THRESHOLD) -> DataFrame:
    """Each profile metric against the same slice measured over a known-good snapshot.

    The snapshot side has one row per slice, so it is small; slices it lacks
    give no rows. Slice keys match NULL-safely.
    """
    snap = snapshot_metrics(baseline_logs, slices).select(
        F.col("slice_key").alias("_sk"), F.col("slice_value").alias("_sv"),
        *[F.col(m).alias(f"_b_{m}") for m in PROFILE_METRICS])
    joined = profile.join(snap, F.col("slice_key").eqNullSafe(F.col("_sk")) & F.col("slice_value").eqNullSafe(F.col("_sv")), "inner")
    return _drift_rows(joined, "BASELINE", threshold)


def profile_feed(profile: DataFrame, slice_key: str = "service", n: int = 50) -> DataFrame:
    """The newest profile rows of one slice column, all granularities mixed."""
    rows = profile.filter(F.col("slice_key") == slice_key)
    return (rows.orderBy(F.col("window_start_time").desc(), F.col("slice_value").asc_nulls_first(), F.col("granularity").asc())
            .limit(n).select("granularity", "window_start_time", "slice_key", "slice_value", "error_rate", "num_rows"))


def drift_feed(drift: DataFrame, n: int = 50) -> DataFrame:
    """The newest drift findings of any metric and slice."""
    rows = drift.filter(F.col("drift_type").isNotNull())
    order = [F.col("window_start_time").desc()] + [F.col(c).asc_nulls_first() for c in ("granularity", "column_name", "slice_key", "slice_value")]
    return rows.orderBy(*order).limit(n).select(
        "granularity", "window_start_time", "column_name", "slice_key", "slice_value", "metric_value",
        "baseline_metric_value", "delta_pct", "drift_type", "delta")


def metric_drift_series(drift: DataFrame, metric: str = "error_rate", as_of: datetime = DEFAULT_AS_OF,
                        hours: int = 24) -> DataFrame:
    """One metric and its change per slice over the last day, oldest first."""
    end = as_utc(as_of)
    rows = drift.filter((F.col("column_name") == metric)
                        & (F.col("window_start_time") >= ts_lit(end - timedelta(hours=hours)))
                        & (F.col("window_start_time") <= ts_lit(end)))
    order = [F.col("window_start_time").asc()] + [F.col(c).asc_nulls_first() for c in ("granularity", "slice_key", "slice_value")]
    return rows.orderBy(*order).select("granularity", "window_start_time", "slice_key", "slice_value",
                                       "metric_value", F.col("delta").alias("metric_delta"), "drift_type")


# Column profiles --------------------------------------------------------------

NUMERIC_MEAN_COLUMNS = ("status_code", "duration_ms")


def _typed_value(name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """(text, sortable number) for a log column; the number is NULL for text columns."""
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return utc_text(c), F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd"), F.unix_date(c).cast("double")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c.cast("string"), c.cast("double")
    if isinstance(dtype, T.DoubleType):
        return c.cast("string"), c
    return c, F.lit(None).cast("double")


def profile_columns(logs: DataFrame, granularity: str = "1 day", slices=DEFAULT_SLICES) -> DataFrame:
    """Completeness and value range of every log column per window and slice.

    Distinct values are counted once per combination of slice columns. These counts
    are dealt out by value and only then repeated for the slices, so every slice finds
    all counts of a value in one task. Then they are aggregated per column: distinct
    counts stay exact without one distinct-aggregate expansion per column.
    """
    schema = {f.name: f.dataType for f in logs.schema.fields}
    cols = [c for c in LOG_COLUMNS if c in schema]
    seconds = GRANULARITIES[granularity]
    window = [F.lit(granularity).alias("granularity"), bin_start("ingest_timestamp", seconds).alias("window_start_time")]
    parts = [f"_s_{s}" for s in slices]
    base = logs.select(*window, *[F.col(s).cast("string").alias(f"_s_{s}") for s in slices], *cols)
    each_slice = F.inline(F.array(*[
        F.struct(F.lit(k).cast("string").alias("slice_key"), v.alias("slice_value"))
        for k, v in [(None, F.lit(None).cast("string")), *[(s, F.col(f"_s_{s}")) for s in slices]]]))
    keys = ["granularity", "window_start_time", "slice_key", "slice_value"]
    totals = (base.groupBy("granularity", "window_start_time", *parts).agg(F.count(F.lit(1)).alias("cnt"))
              .select("granularity", "window_start_time", "cnt", each_slice).groupBy(*keys).agg(F.sum("cnt").alias("num_rows")))
    entries = []
    for i, c in enumerate(cols):
        text, num = _typed_value(c, schema[c])
        entries.append(F.struct(F.lit(i).alias("_column"), text.alias("v"), num.alias("n")))
    value = ["_column", "v", "n"]
    per_value = (base.select("granularity", "window_start_time", *parts, F.inline(F.array(*entries))).filter(F.col("v").isNotNull())
                 .groupBy("granularity", "window_start_time", *parts, *value).agg(F.count(F.lit(1)).alias("cnt"))
                 .repartition("window_start_time", "_column", "v")
                 .select("granularity", "window_start_time", *value, "cnt", each_slice).groupBy(*keys, *value).agg(F.sum("cnt").alias("cnt")))
    is_num = F.col("n").isNotNull()
    column_name = F.array(*[F.lit(c) for c in cols])[F.col("_column")]
    stats = per_value.groupBy("granularity", "window_start_time", "slice_key", "slice_value", column_name.alias("column_name")).agg(
        F.sum("cnt").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by("v", F.struct(F.col("n"), F.col("v"))).alias("min_value"),
        F.max_by("v", F.struct(F.col("n"), F.col("v"))).alias("max_value"),
        F.try_divide(F.sum(F.col("n") * F.col("cnt")), F.sum(F.when(is_num, F.col("cnt")))).alias("_mean"))
    grid = totals.select("granularity", "window_start_time", "slice_key", "slice_value", "num_rows",
                         F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    slice_match = (F.col("g.slice_key").eqNullSafe(F.col("s.slice_key")) & F.col("g.slice_value").eqNullSafe(F.col("s.slice_value"))
                   & (F.col("g.granularity") == F.col("s.granularity")) & (F.col("g.window_start_time") == F.col("s.window_start_time"))
                   & (F.col("g.column_name") == F.col("s.column_name")))
    out = grid.alias("g").join(stats.alias("s"), slice_match, "left")
    non_null = F.coalesce(F.col("s.non_null"), F.lit(0))
    return out.select(
        F.col("g.granularity").alias("granularity"), F.col("g.window_start_time").alias("window_start_time"),
        F.col("g.slice_key").alias("slice_key"), F.col("g.slice_value").alias("slice_value"),
        F.col("g.column_name").alias("column_name"), F.col("g.num_rows").alias("num_rows"),
        (F.col("g.num_rows") - non_null).cast("bigint").alias("num_nulls"),
        (F.lit(100.0) * (F.col("g.num_rows") - non_null) / F.col("g.num_rows")).alias("percent_null"),
        F.coalesce(F.col("s.distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("s.min_value").alias("min_value"), F.col("s.max_value").alias("max_value"),
        F.when(F.col("g.column_name").isin(*NUMERIC_MEAN_COLUMNS), F.col("s._mean")).cast("double").alias("mean"))


def null_share_series(logs: DataFrame, slices=DEFAULT_SLICES) -> DataFrame:
    """Row count and null share of every log column per day and slice, with the change from the day before, newest first.

    Values are counted once per day and combination of slice columns; those few rows are then added up for each slice.
    The change, in percentage points, is NULL where the slice has no rows on the day before.
    """
    columns = [c for c in LOG_COLUMNS if c in logs.columns]
    counts = logs.groupBy(bin_start("ingest_timestamp", GRANULARITIES["1 day"]).alias("window_start_time"), *[F.col(s).alias(f"_s_{s}") for s in slices]).agg(
        F.count(F.lit(1)).alias("num_rows"), *[F.count(c).alias(c) for c in columns])
    each_slice = F.inline(F.array(
        F.struct(F.lit(None).cast("string").alias("slice_key"), F.lit(None).cast("string").alias("slice_value")),
        *[F.struct(F.lit(s).alias("slice_key"), F.col(f"_s_{s}").cast("string").alias("slice_value")) for s in slices]))
    keys = ["window_start_time", "slice_key", "slice_value"]
    sliced = counts.select("window_start_time", "num_rows", *columns, each_slice).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("num_rows", *columns)])
    by_column = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), (F.lit(100.0) * (F.col("num_rows") - F.col(c)) / F.col("num_rows")).alias("percent_null"))
                                   for c in columns]))
    earlier = Window.partitionBy("slice_key", "slice_value", "column_name").orderBy("window_start_time")
    day_before = F.lag("window_start_time").over(earlier) == F.col("window_start_time") - F.expr("INTERVAL 24 HOURS")
    shares = sliced.select(*keys, "num_rows", by_column).withColumn("previous_percent_null", F.when(day_before, F.lag("percent_null").over(earlier)))
    return shares.select(*keys, "column_name", "num_rows", "percent_null", "previous_percent_null",
                         F.round(F.col("percent_null") - F.col("previous_percent_null"), 4).alias("percent_null_change")).orderBy(F.desc("window_start_time"))


# Drift significance tests -------------------------------------------------------


def _normal_sf2(z: Column) -> Column:
    """Two-sided normal tail ``erfc(|z| / sqrt 2)`` (Chebyshev fit, relative error below 1.2e-7)."""
    x = F.abs(z) / F.lit(math.sqrt(2.0))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), t * F.exp(-x * x + poly)))


def _kolmogorov_sf(lam: Column) -> Column:
    """Upper tail of the asymptotic Kolmogorov distribution, ``2 sum (-1)^(j-1) exp(-2 j^2 lam^2)``."""
    terms = F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
                        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * lam * lam))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(2.0) * terms)))


def _gammq(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(1000):
            ap += 1.0
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


@F.pandas_udf(T.DoubleType())
def _chi2_sf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper-tail chi-square p-value, one value per window pair."""
    return pd.Series([None if (s is None or pd.isna(s) or d is None or pd.isna(d) or d <= 0)
                      else _gammq(float(d) / 2.0, float(s) / 2.0) for s, d in zip(stat, dof)], dtype="float64")


def _ecdf_gaps(cells: DataFrame) -> DataFrame:
    """Largest gap between two empirical distributions per pair: ``pair, d, m1, m0``.

    ``cells`` holds (pair, duration_ms, c1, c0): counts of each distinct value
    in the current and previous window. The cells are range-partitioned by
    (pair, value) and each row's partition id is frozen by a checkpoint; the
    counts before each partition come from a small per-partition table, so
    the running sums walk one partition's slice at a time and no pair, however
    large, is sorted in a single task.
    """
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (cells.repartitionByRange(n, "pair", "duration_ms")
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    per_part = ranged.groupBy("pair", "_pid").agg(F.sum("c1").alias("p1"), F.sum("c0").alias("p0"))
    before = Window.partitionBy("pair").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("pair")
    offsets = per_part.select(
        "pair", "_pid",
        F.coalesce(F.sum("p1").over(before), F.lit(0)).alias("o1"), F.coalesce(F.sum("p0").over(before), F.lit(0)).alias("o0"),
        F.sum("p1").over(whole).alias("m1"), F.sum("p0").over(whole).alias("m0"))
    run = Window.partitionBy("pair", "_pid").orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = ranged.join(offsets, ["pair", "_pid"], "inner").select(
        "pair", "m1", "m0",
        F.abs(F.try_divide(F.col("o1") + F.sum("c1").over(run), F.col("m1"))
              - F.try_divide(F.col("o0") + F.sum("c0").over(run), F.col("m0"))).alias("gap"))
    return walked.groupBy("pair").agg(F.max("gap").alias("d"), F.first("m1").alias("m1"), F.first("m0").alias("m0"))


def drift_tests(logs: DataFrame, granularity: str = "1 hour") -> DataFrame:
    """Two-proportion z (error share), chi-square (severity mix) and Kolmogorov-Smirnov
    (durations) between each non-empty window and the non-empty window before it.

    Every test works on per-window count tables; the KS statistic runs over
    distinct durations with their counts, so ties collapse before the
    cumulative sums.
    """
    ship_package(logs.sparkSession)
    seconds = GRANULARITIES[granularity]
    win = bin_start("ingest_timestamp", seconds)
    base = logs.select(win.alias("w"), "severity", "duration_ms")
    width = F.expr(f"INTERVAL {seconds} SECONDS")

    counts = base.groupBy("w").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("e"))
    pairs = (counts.alias("c").join(counts.alias("p"), F.col("p.w") == F.col("c.w") - width, "inner")
             .select(F.col("c.w").alias("w"), F.col("p.w").alias("pw"), F.col("c.n").alias("n1"), F.col("c.e").alias("e1"),
                     F.col("p.n").alias("n0"), F.col("p.e").alias("e0")))
    p1, p0 = F.col("e1") / F.col("n1"), F.col("e0") / F.col("n0")
    pooled = (F.col("e1") + F.col("e0")) / (F.col("n1") + F.col("n0"))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n0")))
    z = F.when(se > 0, F.try_divide(p1 - p0, se))
    prop = pairs.select("w", "pw", F.lit("error_rate").alias("column_name"), F.lit("two_proportion_z").alias("test"),
                        z.alias("statistic"), F.when(z.isNotNull(), _normal_sf2(z)).alias("p_value"),
                        F.col("n1").alias("n_current"), F.col("n0").alias("n_previous"))

    # Severity mix: a 2 x k table per pair over the categories seen in either window.
    sev = base.groupBy("w", "severity").agg(F.count(F.lit(1)).alias("k"))
    side = F.explode(F.array(F.struct(F.col("w").alias("pair"), F.lit(1).alias("cur")),
                             F.struct((F.col("w") + width).alias("pair"), F.lit(0).alias("cur"))))
    sev_pairs = sev.select(side.alias("s"), "severity", "k").select("s.pair", "s.cur", "severity", "k")
    cells = (sev_pairs.groupBy("pair", "severity")
             .agg(F.sum(F.when(F.col("cur") == 1, F.col("k")).otherwise(0)).alias("o1"),
                  F.sum(F.when(F.col("cur") == 0, F.col("k")).otherwise(0)).alias("o0")))
    chi = (cells.join(pairs.select(F.col("w").alias("pair"), "pw", "n1", "n0"), "pair", "inner")
           .withColumn("tot", F.col("o1") + F.col("o0"))
           .withColumn("x1", F.try_divide(F.col("n1") * F.col("tot"), F.col("n1") + F.col("n0")))
           .withColumn("x0", F.try_divide(F.col("n0") * F.col("tot"), F.col("n1") + F.col("n0")))
           .groupBy("pair", "pw", "n1", "n0")
           .agg(F.sum(F.try_divide(F.pow(F.col("o1") - F.col("x1"), 2), F.col("x1"))
                      + F.try_divide(F.pow(F.col("o0") - F.col("x0"), 2), F.col("x0"))).alias("stat"),
                F.count(F.lit(1)).alias("k")))
    chi_stat = F.when(F.col("k") > 1, F.col("stat"))
    chi_out = chi.select(F.col("pair").alias("w"), "pw", F.lit("severity").alias("column_name"), F.lit("chi_square").alias("test"),
                         chi_stat.alias("statistic"), _chi2_sf(chi_stat, (F.col("k") - 1).cast("double")).alias("p_value"),
                         F.col("n1").alias("n_current"), F.col("n0").alias("n_previous"))

    # Durations: empirical distributions compared over distinct values.
    dur = (base.filter(F.col("duration_ms").isNotNull()).groupBy("w", "duration_ms").agg(F.count(F.lit(1)).alias("k")))
    dur_sides = dur.select(side.alias("s"), "duration_ms", "k").select("s.pair", "s.cur", "duration_ms", "k")
    dur_cells = (dur_sides.groupBy("pair", "duration_ms")
                 .agg(F.sum(F.when(F.col("cur") == 1, F.col("k")).otherwise(0)).alias("c1"),
                      F.sum(F.when(F.col("cur") == 0, F.col("k")).otherwise(0)).alias("c0")))
    ecdf = _ecdf_gaps(dur_cells)
    ks = ecdf.join(pairs.select(F.col("w").alias("pair"), "pw"), "pair", "inner")
    valid = (F.col("m1") > 0) & (F.col("m0") > 0)
    lam = F.col("d") * F.sqrt(F.col("m1") * F.col("m0") / (F.col("m1") + F.col("m0")))
    ks_out = ks.select(F.col("pair").alias("w"), "pw", F.lit("duration_ms").alias("column_name"),
                       F.lit("kolmogorov_smirnov").alias("test"),
                       F.when(valid, F.col("d")).alias("statistic"), F.when(valid, _kolmogorov_sf(lam)).alias("p_value"),
                       F.col("m1").cast("bigint").alias("n_current"), F.col("m0").cast("bigint").alias("n_previous"))
    # Pairs where a window has no durations still get a KS row with NULL results.
    ks_missing = (pairs.join(ks_out.select("w"), "w", "left_anti")
                  .select("w", "pw", F.lit("duration_ms").alias("column_name"), F.lit("kolmogorov_smirnov").alias("test"),
                          F.lit(None).cast("double").alias("statistic"), F.lit(None).cast("double").alias("p_value"),
                          F.lit(0).cast("bigint").alias("n_current"), F.lit(0).cast("bigint").alias("n_previous")))
    out = prop.unionByName(chi_out).unionByName(ks_out).unionByName(ks_missing)
    return out.select(F.col("w").alias("window_start_time"), F.col("pw").alias("previous_window_start"), "column_name", "test",
                      F.col("statistic").cast("double"), F.col("p_value").cast("double"),
                      F.col("n_current").cast("bigint"), F.col("n_previous").cast("bigint"))
