"""Loads that write several tables and count only once all of them are written.

Each micro-batch of a stream is one load. Its rows go to every table under the name of this attempt, which is a
partition column; the last step adds one row to the commit log. Readers see committed attempts only. A load that was
stopped half-way is written again under a new name, and one whose commit is already logged is skipped, so a restart
neither loses nor repeats a row in any table. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.sources.tables import path_exists

COMMIT_SCHEMA = "load long, attempt string"


def run_loads(stream: DataFrame, store: str, outputs: Callable[[DataFrame], dict[str, DataFrame]],
              partition_by: dict[str, list[str]] | None = None, available_now: bool = True, processing_time: str = "60 seconds"):
    """Write the tables that ``outputs`` makes of each micro-batch below ``store``; returns the streaming query.

    With ``available_now`` everything that has arrived is loaded before this returns; otherwise the stream goes on.
    """
    spark = stream.sparkSession

    def load(batch: DataFrame, number: int) -> None:
        if path_exists(spark, f"{store}/commits") and not spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits").filter(F.col("load") == number).isEmpty():
            return
        attempt = f"{number}-{uuid.uuid4().hex[:12]}"
        batch = batch.persist()
        try:
            for name, rows in outputs(batch).items():
                (rows.withColumn("attempt", F.lit(attempt)).write.mode("append")
                 .partitionBy("attempt", *(partition_by or {}).get(name, [])).parquet(f"{store}/{name}"))
        finally:
            batch.unpersist()
        spark.createDataFrame([(number, attempt)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/commits")

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{store}/progress")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
    if available_now:
        query.awaitTermination()
    return query


def read_loads(spark: SparkSession, store: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of all committed loads in one table of ``store``; none before the first load."""
    if not path_exists(spark, f"{store}/commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits")
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).parquet(f"{store}/{name}")
    return rows.join(commits, "attempt", "left_semi").select(*schema.fieldNames())
