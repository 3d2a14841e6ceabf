"""Drop redelivered log rows by ``insert_id`` while a log stream is ingested.

Each micro-batch is compared with the ids stored before it. Only rows stored
with an ingest time in reach of the batch, ``delay`` to either side, are read, so
redeliveries later than that pass through. A row is never dropped for being late,
and rows without an id are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.schema import LOG_COLUMNS, LOG_SCHEMA


def dedupe_batch(batch: DataFrame, batch_id: int, dest: str, delay: str = "2 hours") -> None:
    """Store the rows of one micro-batch whose ``insert_id`` was not stored before, under the batch's id.

    A batch that is replayed after a failure replaces its own rows.
    """
    spark = batch.sparkSession
    batch = batch.select(*LOG_COLUMNS)
    with_id = batch.filter("insert_id is not null").dropDuplicates(["insert_id"])
    if batch_id > 0:
        first, last = batch.agg(F.min("ingest_timestamp"), F.max("ingest_timestamp")).first()
        if first is not None:
            reach = F.expr(f"interval {delay}")
            stored = read_deduped(spark, dest, before=batch_id).filter(F.col("ingest_timestamp").between(
                F.lit(first) - reach, F.lit(last) + reach)).select("insert_id")
            with_id = with_id.join(stored, "insert_id", "left_anti").select(*LOG_COLUMNS)
    with_id.unionByName(batch.filter("insert_id is null")).write.mode("overwrite").partitionBy("log_date").parquet(
        f"{dest}/batch_id={batch_id}")


def read_deduped(spark: SparkSession, dest: str, before: int | None = None) -> DataFrame:
    """The deduplicated log table; ``before`` leaves out that micro-batch and later ones."""
    rows = spark.read.schema(T.StructType(LOG_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])).parquet(dest)
    return (rows if before is None else rows.filter(F.col("batch_id") < before)).select(*LOG_COLUMNS)


def run_dedupe(logs_stream: DataFrame, dest: str, checkpoint_dir: str, delay: str = "2 hours") -> DataFrame:
    """Deduplicate everything available in a log stream into a Parquet table and read it back."""
    q = (logs_stream.writeStream.option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda batch, batch_id: dedupe_batch(batch, batch_id, dest, delay)).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_deduped(logs_stream.sparkSession, dest)
