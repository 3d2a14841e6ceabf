"""Profiling and drift jobs, including the incremental monitor refresh."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.operators import monitor
from logscope.plans.common import load_baseline_logs, load_logs
from logscope.schema import DRIFT_SCHEMA, LOG_COLUMNS, PROFILE_SCHEMA
from logscope.session import new_work_dir
from logscope.sources.tables import path_exists


def profile_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric profile of the log table (three granularities, four slicings)."""
    return monitor.profile_metrics(load_logs(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily column profile of the log table."""
    return monitor.profile_columns(load_logs(spark, tables_dir))


def consecutive_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each profile metric against the previous window."""
    return monitor.consecutive_drift(monitor.profile_metrics(load_logs(spark, tables_dir)))


def baseline_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of each profile metric against the known-good snapshot."""
    logs = load_logs(spark, tables_dir)
    return monitor.baseline_drift(monitor.profile_metrics(logs), load_baseline_logs(spark, tables_dir))


def drift_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-over-hour significance tests of error share, severity mix and durations."""
    return monitor.drift_tests(load_logs(spark, tables_dir))


def profile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest per-service profile rows."""
    return monitor.profile_feed(monitor.profile_metrics(load_logs(spark, tables_dir)))


def drift_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest drift findings."""
    return monitor.drift_feed(monitor.consecutive_drift(monitor.profile_metrics(load_logs(spark, tables_dir))))


def metric_drift_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-rate drift per slice over the last day."""
    return monitor.metric_drift_series(monitor.consecutive_drift(monitor.profile_metrics(load_logs(spark, tables_dir))))


# Incremental refresh ------------------------------------------------------------


def _date_fingerprints(logs: DataFrame) -> DataFrame:
    """Row count and an order-independent content hash per UTC ingest date."""
    row_hash = F.xxhash64(*[F.col(c) for c in LOG_COLUMNS])
    return (logs.groupBy(F.to_date(F.to_utc_timestamp("ingest_timestamp", F.current_timezone())).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("hash_sum")))


def _window_day(col: str = "window_start_time"):
    return F.to_date(F.to_utc_timestamp(F.col(col), F.current_timezone()))


# Which run's rows count for a day of a stored table, and what the day's log rows looked like then.
VERSION_SCHEMA = "table string, day date, run string, number long, rows long, hash_sum decimal(38,0)"


def _versions(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """The newest run of every stored day of one table."""
    path = os.path.join(store_dir, "versions")
    runs = spark.read.schema(VERSION_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], VERSION_SCHEMA)
    newest = F.max_by(F.struct("run", "number", "rows", "hash_sum"), "number")
    return runs.filter(F.col("table") == table).groupBy("day").agg(newest.alias("v")).select("day", "v.*")


def _of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows whose window lies on one of ``days``."""
    return rows.withColumn("day", _window_day()).join(days.select("day"), "day", "left_semi").drop("day")


def refresh_monitor(logs: DataFrame, store_dir: str, baseline_logs: DataFrame | None = None) -> None:
    """Bring the stored profile and drift tables below ``store_dir`` up to date with ``logs``.

    Dates whose rows changed since the last refresh are profiled again, and so is drift that depends on them: for
    consecutive drift that includes the next date, whose first window compares with them. Each run adds its rows under a
    name of its own and at last, in one write, notes for which dates they count, even where there are none. So the tables
    always equal a full recomputation, and a run that stops half-way changes nothing.
    """
    spark = logs.sparkSession
    run = uuid.uuid4().hex
    current = _date_fingerprints(logs).checkpoint(eager=True)
    known = _versions(spark, store_dir, "profile")
    changed = (current.alias("c").join(known.alias("k"), "day", "full_outer")
               .filter(~F.col("c.rows").eqNullSafe(F.col("k.rows")) | ~F.col("c.hash_sum").eqNullSafe(F.col("k.hash_sum")))
               .select("day", "c.rows", "c.hash_sum").checkpoint(eager=True))

    def store(rows: DataFrame, table: str) -> DataFrame:
        path = os.path.join(store_dir, table)
        (rows.withColumn("window_day", _window_day()).withColumn("run", F.lit(run)).repartition("window_day")
         .write.mode("append").partitionBy("run", "window_day").parquet(path))
        return spark.read.schema(_stored(rows.schema)).parquet(path).filter(F.col("run") == run).select(*rows.columns)

    day = F.to_date(F.to_utc_timestamp("ingest_timestamp", F.current_timezone()))
    touched = logs.withColumn("day", day).join(changed.select("day"), "day", "left_semi")
    kept = read_monitor_store(spark, store_dir).withColumn("day", _window_day()).join(changed.select("day"), "day", "left_anti").drop("day")
    profile = kept.unionByName(store(monitor.profile_metrics(touched), "profile"))

    affected = changed.select("day").unionByName(changed.select(F.date_add("day", 1).alias("day"))).distinct().checkpoint(eager=True)
    around = affected.unionByName(affected.select(F.date_sub("day", 1).alias("day"))).distinct()
    store(_of_days(monitor.consecutive_drift(_of_days(profile, around)), affected), "drift")
    done = [changed.withColumn("table", F.lit("profile")), affected.withColumn("table", F.lit("drift"))]
    if baseline_logs is not None:
        # Also dates that earlier refreshes profiled without a snapshot.
        missing = current.select("day").join(_versions(spark, store_dir, "baseline_drift"), "day", "left_anti").select("day")
        stale = changed.select("day").unionByName(missing).distinct().checkpoint(eager=True)
        store(monitor.baseline_drift(_of_days(profile, stale), baseline_logs), "baseline_drift")
        done.append(stale.withColumn("table", F.lit("baseline_drift")))
    number = spark.read.schema(VERSION_SCHEMA).parquet(os.path.join(store_dir, "versions")).agg(F.max("number")).first()[0] + 1 if path_exists(
        spark, os.path.join(store_dir, "versions")) else 0
    notes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), done)
    notes.withColumns({"run": F.lit(run), "number": F.lit(number).cast("long")}).select(
        "table", "day", "run", "number", "rows", "hash_sum").coalesce(1).write.mode("append").parquet(os.path.join(store_dir, "versions"))


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("window_day", T.DateType())])


def read_monitor_store(spark: SparkSession, store_dir: str, table: str = "profile") -> DataFrame:
    """A stored table as of the last refresh: ``profile``, ``drift`` or ``baseline_drift``."""
    schema = PROFILE_SCHEMA if table == "profile" else DRIFT_SCHEMA
    path = os.path.join(store_dir, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    versions = _versions(spark, store_dir, table).select("run", F.col("day").alias("window_day"))
    return spark.read.schema(_stored(schema)).parquet(path).join(versions, ["run", "window_day"], "left_semi").select(*schema.fieldNames())


def monitor_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a fresh profile store from the log table and return the stored profile."""
    logs = load_logs(spark, tables_dir)
    store = new_work_dir(spark, "monitor")
    refresh_monitor(logs, store, load_baseline_logs(spark, tables_dir))
    return read_monitor_store(spark, store)


def null_share_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and null share of every log column per day and slice, with the change from the day before."""
    return monitor.null_share_series(load_logs(spark, tables_dir))
