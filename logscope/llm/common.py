"""Helpers shared by the text operators: table loading, word counting, checkpoints and word hashes."""

from __future__ import annotations

import gc
import time

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.session import prepare_session
from logscope.sources.tables import read_table

# A word is a run of anything but ASCII white space; ``bytes.split()`` cuts at the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read through Spark, in a prepared session."""
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now. It does so once the driver's JVM has collected
    their plans, which it otherwise forces only every half hour; until then they fill the workers' disks.
    Listeners hold the last query they were told of, so a tiny one goes first and gets half a second to reach them."""
    gc.collect()
    spark.range(1).collect()
    time.sleep(0.5)
    spark.sparkContext._jvm.System.gc()


def lower_ascii(text: Column) -> Column:
    """A-Z to a-z, every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Words of a text (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text`` (NULL: empty); other columns are dropped."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs spread over the whole range."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def gram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive symbols, built by doubling: two
    adjacent runs of n give one of 2n, and an overlap gives the lengths between."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    runs, size = mix(symbols + MULTIPLIER), 1
    while size < length:
        step = min(size, length - size)
        runs = mix(runs[:-step] * MULTIPLIER + runs[step:] + np.uint64(step))
        size += step
    return runs
