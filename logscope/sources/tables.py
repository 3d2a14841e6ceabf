"""The typed, date-partitioned log table: scan, append, dedupe, compact, purge."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.functions import truthy
from logscope.schema import LOG_COLUMNS, LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table (one Parquet file or folder named after it)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever file system ``path`` names. Errors of the file system are raised."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files, oldest first, whether it is a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    if status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored Parquet table, with an explicit schema when given (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_logs(spark: SparkSession, path: str, since: date | None = None) -> DataFrame:
    """Scan a log table with its fixed schema; ``since`` prunes ``log_date`` partitions."""
    df = spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    if since is not None:
        df = df.filter(F.col("log_date") >= F.lit(since))
    return df


def spread_key() -> Column:
    """A per-row hash used as the last range-partitioning key, so one hot date or
    (service, event type, severity) group is split over several tasks."""
    return F.xxhash64(*[F.col(c) for c in LOG_COLUMNS])


def append_logs(logs: DataFrame, dest: str, partitions: int | None = None) -> None:
    """Append typed log rows to a table partitioned by ``log_date``.

    Rows are range-partitioned by (log_date, row hash) before the write, so
    each task writes one or two dates and a busy day is spread over many
    tasks; nothing is deduplicated, so appending a batch twice stores it twice.
    """
    spark = logs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (logs.select(*LOG_COLUMNS)
        .repartitionByRange(n, F.col("log_date"), spread_key())
        .write.mode("append").partitionBy("log_date").parquet(dest))


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """Keep one row per non-NULL ``insert_id``; rows without an id pass through.

    The kept row has the earliest ingest time, then the smallest message id
    (NULL last). A redelivered id is a small group, but a hot id is still safe:
    ``min_by`` over a struct is a partial aggregate, combined map-side.
    """
    with_id = logs.filter(F.col("insert_id").isNotNull())
    without_id = logs.filter(F.col("insert_id").isNull())
    order = F.struct(
        F.col("ingest_timestamp"),
        F.col("pubsub_message_id").isNull(),
        F.col("pubsub_message_id"),
    )
    picked = (with_id.groupBy("insert_id")
              .agg(F.min_by(F.struct(*[F.col(c) for c in LOG_COLUMNS]), order).alias("r"))
              .select("r.*"))
    return picked.select(*LOG_COLUMNS).unionByName(without_id.select(*LOG_COLUMNS))


def compact_logs(logs: DataFrame, dest: str, files_per_date: int = 1) -> DataFrame:
    """Write a compacted copy of the log table to ``dest`` and return it read back.

    Range partitioning on (log_date, service, event_type, severity, row hash)
    gives large files each holding a contiguous slice of the sort order, and
    the trailing hash splits a hot group over several files; the sort within
    partitions clusters rows for min/max skipping. The source is never touched.
    """
    spark = logs.sparkSession
    n_dates = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col("log_date"), F.col("service"), F.col("event_type"), F.col("severity")]
    (logs.select(*LOG_COLUMNS)
        .repartitionByRange(n_dates * max(1, files_per_date), *keys, spread_key())
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists").partitionBy("log_date").parquet(dest))
    return read_logs(spark, dest)


def default_purge_predicate() -> Column:
    """Rows planted by a manual end-to-end test of the incident path."""
    return (F.col("deployment_sha") == F.lit("9f3c2a1")) & (F.col("error_signature") == F.lit("TimeoutError:/api/checkout"))


def purge_logs(logs: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Rows for which the predicate is false or unknown (NULL rows stay)."""
    p = default_purge_predicate() if predicate is None else predicate
    return logs.filter(~truthy(p))


def rewrite_logs(logs: DataFrame, dest: str, predicate: Column | None = None) -> DataFrame:
    """Rewrite the table to a new location without the purged rows and read it back."""
    kept = purge_logs(logs, predicate)
    kept.select(*LOG_COLUMNS).write.mode("errorifexists").partitionBy("log_date").parquet(dest)
    return read_logs(logs.sparkSession, dest)


def latest_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """Top ``n`` rows per group by ``order`` (Spark pushes a partial limit below the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
