"""Load newly landed export files: typed log rows, quarantined lines, quality counts and the keys seen.

One pass over a stream of lines writes all these tables as one load (see ``loads``), so after a restart each line
is in exactly one committed load, and counts and schema always belong to the rows beside them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_AS_OF
from logscope.schema import LANDING_SCHEMA, LOG_COLUMNS, LOG_SCHEMA
from logscope.sources import landing
from logscope.streaming.loads import read_loads, run_loads

QUARANTINE_SCHEMA = T.StructType([*[LANDING_SCHEMA[c] for c in ("file_path", "line_number", "arrived_at", "line")], T.StructField("reason", T.StringType())])
RECORD_SCHEMA = T.StructType([*[LANDING_SCHEMA[c] for c in ("file_path", "line_number", "arrived_at")], T.StructField("record", T.VariantType())])
TABLES = {"logs": LOG_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "expectations": landing.EXPECTATION_SCHEMA,
          "records": RECORD_SCHEMA, "keys": landing.KEY_SCHEMA}


def read_landing_files(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                       streaming: bool = True) -> DataFrame:
    """Lines of the export files: file_path, line_number, arrived_at, line.

    As a stream, files are taken oldest first by modification time (their
    arrival); ``streaming=False`` reads the same lines as a batch.
    """
    if streaming:
        reader = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
                  .option("latestFirst", "false"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    files = reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"))
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))).otherwise(parts)
    return files.select("file_path", "arrived_at", F.posexplode(lines).alias("pos", "line")).select(
        "file_path", (F.col("pos") + 1).cast("int").alias("line_number"), "arrived_at", "line")


def run_ingest(lines: DataFrame, store: str, now: datetime = DEFAULT_AS_OF, tables: tuple[str, ...] = ("logs", "quarantine", "expectations"),
               available_now: bool = True):
    """Load a stream of lines (``file_path, line_number, arrived_at, line``) into ``tables`` below ``store``.

    ``logs`` has the typed rows that no rule drops, partitioned by ``log_date``; ``quarantine`` the lines that are no JSON
    objects; ``expectations`` the broken rules per file; ``records`` every JSON object with all its keys; ``keys``
    the types seen for each key. ``available_now`` loads what has landed and stops.
    """
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        rows = landing.normalize_landing(batch, now)
        objects = landing.landed_objects(batch)
        made = {"logs": lambda: landing.enforce_expectations(rows)[0].select(*LOG_COLUMNS),
                "quarantine": lambda: landing.quarantine_landing_lines(batch),
                "expectations": lambda: landing.file_expectations(batch, rows),
                "records": lambda: objects, "keys": lambda: landing.key_types(objects)}
        return {name: made[name]() for name in tables}

    return run_loads(lines, store, outputs, {"logs": ["log_date"]}, available_now)


def read_ingested(spark: SparkSession, store: str, table: str = "logs") -> DataFrame:
    """One table of ``run_ingest``, committed loads only."""
    return read_loads(spark, store, table, TABLES[table])


def landing_schema(spark: SparkSession, store: str) -> DataFrame:
    """Every top-level key ever loaded: ``key_name, data_type, first_arrived_at``."""
    return landing.merge_key_types(read_ingested(spark, store, "keys"))


def read_records(spark: SparkSession, store: str, keys: list[str]) -> DataFrame:
    """All landed JSON objects with a column for each of ``keys``, typed by the stored schema (arrays and objects as JSON
    text, and text for keys not seen yet)."""
    types = {r.key_name: r.data_type for r in landing_schema(spark, store).filter(F.col("key_name").isin(*keys)).collect()}
    fields = F.col("record").cast("map<string,variant>")
    plain = {k: t if (t := types.get(k, "string")) in ("boolean", "bigint", "double") else "string" for k in keys}
    return read_ingested(spark, store, "records").select(
        "file_path", "line_number", "arrived_at", *[fields[k].cast(plain[k]).alias(k) for k in keys])
