"""Multivariate anomaly model: an isolation forest over per-service profile windows.

Algorithm from Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each tree
isolates a random sample of up to 256 rows by random axis-aligned splits, to
depth ``ceil(log2(sample))``; anomalies have short average paths.

Spark layout:

* sampling: every row draws a hash-based uniform number per tree and joins a
  tree only when it falls below an oversampling rate, so the input is never
  multiplied by the number of trees; the smallest 256 draws per tree form
  its sample (a partial top-k per tree before the shuffle);
* training: ``groupBy("tree_id").applyInPandas`` grows each tree on its own
  sample with a generator seeded by (seed, tree id), so partitioning does not
  change the model; the output is a node table;
* scoring: the node table is bounded by ``trees x 2^(depth+1)`` rows, so it is
  broadcast once and ``mapInPandas`` walks all trees over Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.config import DEFAULT_AS_OF
from logscope.functions.timebins import as_utc, ts_lit
from logscope.schema import FEATURES
from logscope.session import ship_package
from logscope.sources.tables import path_exists

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(n: float) -> float:
    """Average unsuccessful-search path length of a binary search tree on ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def profile_features(profile: DataFrame, granularity: str = "5 minutes") -> DataFrame:
    """Per-service profile windows of one granularity as six double features.

    Rows without an error rate or p95 are dropped; other missing features are 0.
    """
    rows = profile.filter((F.col("granularity") == granularity) & (F.col("slice_key") == "service"))
    rows = rows.filter(F.col("error_rate").isNotNull() & F.col("p95_duration_ms").isNotNull())
    return rows.select("window_start_time", F.col("slice_value").alias("service"),
                       *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def fit_scaler(features: DataFrame) -> DataFrame:
    """Mean and population deviation of each feature (one row per feature)."""
    stats = features.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
                      for f in FEATURES])
    return stats.select(F.inline(pairs))


def apply_scaler(features: DataFrame, scaler: DataFrame, prefix: str = "") -> DataFrame:
    """Centre and scale each feature (written to ``prefix + name``); a constant feature becomes 0.

    The scaler has one row per feature, so its values enter as scalar subqueries.
    """
    wide = scaler.agg(*[F.max(F.when(F.col("feature") == f, F.struct("mean", "std"))).alias(f) for f in FEATURES])
    out = features
    for f in FEATURES:
        m = wide.select(F.col(f"{f}.mean")).scalar()
        s = wide.select(F.col(f"{f}.std")).scalar()
        out = out.withColumn(prefix + f, F.when(s > 0, F.try_divide(F.col(f) - m, s)).otherwise(F.lit(0.0)))
    return out


def standardize(features: DataFrame) -> DataFrame:
    """Features centred to mean 0 and scaled to unit population variance over the whole set."""
    return apply_scaler(features, fit_scaler(features))


def _grow_tree(tree_id: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on ``x`` (rows already in a fixed order); returns node tuples."""
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None, None)]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([tree_id, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if parent is not None:
            nodes[parent][4 if side == "l" else 5] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if candidates.size == 0:
            continue
        q = int(rng.choice(candidates))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        nodes[node_id][2], nodes[node_id][3] = q, p
        stack.append((idx[~go_left], depth + 1, node_id, "r"))
        stack.append((idx[go_left], depth + 1, node_id, "l"))
    return [tuple(n) for n in nodes]


@dataclass
class ForestModel:
    """A fitted scaler and forest, both as DataFrames."""

    scaler: DataFrame
    nodes: DataFrame
    sample_size: int
    offset: float | None = None


def _row_key() -> F.Column:
    return F.xxhash64(F.col("window_start_time"), F.col("service"))


def fit_forest(std_features: DataFrame, trees: int = 200, max_samples: int = 256, seed: int = 42,
               oversample: float = 3.0) -> tuple[DataFrame, int]:
    """Train the forest on standardized features; returns (node table, sample size)."""
    ship_package(std_features.sparkSession)
    n = std_features.count()
    sample_size = int(min(max_samples, n))
    rate = 1.0 if n == 0 else min(1.0, oversample * sample_size / n)
    key = _row_key()

    def draw(t: F.Column) -> F.Column:
        return (F.abs(F.xxhash64(F.lit(seed), t, key)) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)

    picked = (std_features.withColumn("_key", key)
              .withColumn("tree_id", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < rate)))
              .withColumn("_u", F.abs(F.xxhash64(F.lit(seed + 1), F.col("tree_id"), F.col("_key")))))
    w = Window.partitionBy("tree_id").orderBy("_u", "_key")
    sample = picked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= sample_size)
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_u", "_key"])
        tid = int(pdf["tree_id"].iloc[0])
        x = pdf[FEATURES].to_numpy(dtype="float64")
        return pd.DataFrame(_grow_tree(tid, x, seed, max_depth), columns=NODE_SCHEMA.fieldNames())

    nodes = sample.select("tree_id", "_u", "_key", *FEATURES).groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA)
    return nodes, sample_size


def _model_arrays(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Dense per-tree node arrays for scoring; the node table has at most trees x 2^(depth+1) rows."""
    pdf = nodes.toPandas()
    trees = int(pdf["tree_id"].max()) + 1 if len(pdf) else 0
    width = int(pdf["node_id"].max()) + 1 if len(pdf) else 1
    out = {k: np.full((max(trees, 1), width), -1, dtype=np.int64) for k in ("feature", "left", "right", "size", "depth")}
    out["threshold"] = np.zeros((max(trees, 1), width), dtype=np.float64)
    t, n = pdf["tree_id"].to_numpy(), pdf["node_id"].to_numpy()
    for k in ("feature", "left", "right", "size", "depth"):
        out[k][t, n] = pdf[k].to_numpy()
    out["threshold"][t, n] = pdf["threshold"].to_numpy()
    out["trees"] = np.array([trees])
    return out


def _path_lengths(x: np.ndarray, m: dict[str, np.ndarray]) -> np.ndarray:
    """Mean isolation depth of each row over all trees (leaf depth plus the expected rest)."""
    trees = int(m["trees"][0])
    rows = np.arange(len(x))
    total = np.zeros(len(x))
    c_of = np.vectorize(average_path_length, otypes=[float])
    for t in range(trees):
        node = np.zeros(len(x), dtype=np.int64)
        while True:
            feat = m["feature"][t, node]
            inner = feat >= 0
            if not inner.any():
                break
            value = x[rows, np.where(inner, feat, 0)]
            nxt = np.where(value < m["threshold"][t, node], m["left"][t, node], m["right"][t, node])
            node = np.where(inner, nxt, node)
        total += m["depth"][t, node] + c_of(m["size"][t, node])
    return total / max(trees, 1)


def score_rows(std: DataFrame, nodes: DataFrame, sample_size: int, zcols: list[str]) -> DataFrame:
    """Add ``anomaly_score = -2^(-mean path / c(sample size))`` (lower is more anomalous)."""
    spark = std.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(_model_arrays(nodes))
    norm = average_path_length(sample_size) or 1.0
    schema = T.StructType(std.schema.fields + [T.StructField("anomaly_score", T.DoubleType())])

    def score(batches):
        m = bc.value
        for pdf in batches:
            x = pdf[zcols].to_numpy(dtype="float64")
            pdf["anomaly_score"] = -np.power(2.0, -_path_lengths(x, m) / norm) if len(pdf) else np.zeros(0)
            yield pdf

    return std.mapInPandas(score, schema)


def score_forest(features: DataFrame, trees: int = 200, max_samples: int = 256, contamination: float = 0.05,
                 seed: int = 42, model: "ForestModel | None" = None) -> tuple[DataFrame, ForestModel]:
    """Fit (unless a model is given) and score every feature row.

    ``anomaly_flag`` is -1 below the training scores' ``contamination``
    quantile, else 1. Returns the scored rows (raw features kept) and the model.
    """
    zcols = [f"z_{f}" for f in FEATURES]
    if model is None:
        scaler = fit_scaler(features).checkpoint(eager=True)
        std = apply_scaler(features, scaler, prefix="z_")
        train = std.select("window_start_time", "service", *[F.col(z).alias(f) for z, f in zip(zcols, FEATURES)])
        nodes, sample_size = fit_forest(train, trees, max_samples, seed)
        nodes = nodes.checkpoint(eager=True)
        scored_train = score_rows(std, nodes, sample_size, zcols).checkpoint(eager=True)
        offset = scored_train.agg(F.percentile("anomaly_score", F.lit(contamination))).first()[0]
        model = ForestModel(scaler, nodes, sample_size, float(offset) if offset is not None else None)
        scored = scored_train
    else:
        std = apply_scaler(features, model.scaler, prefix="z_")
        scored = score_rows(std, model.nodes, model.sample_size, zcols)
    cut = F.lit(model.offset).cast("double")
    flag = F.when(F.col("anomaly_score") < cut, F.lit(-1)).otherwise(F.lit(1)).cast("int")
    out = scored.select("window_start_time", "service", *FEATURES, flag.alias("anomaly_flag"), "anomaly_score",
                        (flag == -1).alias("is_anomaly"))
    return out, model


def training_summary(scored: DataFrame) -> DataFrame:
    """Rows, flagged rows and share, and the mean and population deviation of the scores."""
    return scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.count_if(F.col("anomaly_flag") == -1).alias("n_anomalies"),
        F.try_divide(F.count_if(F.col("anomaly_flag") == -1), F.count(F.lit(1))).cast("double").alias("anomaly_fraction"),
        F.avg("anomaly_score").alias("score_mean"),
        F.stddev_pop("anomaly_score").alias("score_std"))


def recent_windows(scored: DataFrame, as_of: datetime = DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """Scored windows that start within ``[as_of - hours, as_of]``."""
    end = as_utc(as_of)
    return scored.filter((F.col("window_start_time") >= ts_lit(end - timedelta(hours=hours)))
                         & (F.col("window_start_time") <= ts_lit(end)))


def recent_model_anomalies(scored: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flagged per-service windows of the last hour, most anomalous first."""
    return (recent_windows(scored, as_of).filter(F.col("is_anomaly"))
            .orderBy(F.col("anomaly_score").asc(), F.col("window_start_time").asc(), F.col("service").asc_nulls_first())
            .select("window_start_time", "service", "anomaly_score", "error_rate", "http_5xx_rate", "p95_duration_ms"))


SCORE_COLUMNS = ["window_start_time", "service", "anomaly_flag", "anomaly_score", "is_anomaly", "error_rate",
                 "http_5xx_rate", "p95_duration_ms", "num_rows", "p99_duration_ms", "deployment_sha_count"]


def append_scores(scored: DataFrame, dest: str) -> DataFrame:
    """Append windows not yet stored (NULL service matching NULL) and return the table afterwards."""
    spark = scored.sparkSession
    rows = scored.select(*SCORE_COLUMNS)
    existing = _read_scores(spark, dest)
    if existing is not None:
        seen = existing.select("window_start_time", F.col("service").alias("_svc"))
        rows = rows.join(seen, (rows.window_start_time == seen.window_start_time) & rows.service.eqNullSafe(seen._svc),
                         "left_anti")
    rows.coalesce(1).write.mode("append").parquet(dest)
    return _read_scores(spark, dest)


def _read_scores(spark, dest: str) -> DataFrame | None:
    return spark.read.option("mergeSchema", "true").parquet(dest) if path_exists(spark, dest) else None


def save_model(model: ForestModel, dest: str, version: int | None = None) -> int:
    """Store scaler, nodes and metadata as a new version (partitioned by ``version``)."""
    spark = model.nodes.sparkSession
    if version is None:
        latest = spark.read.parquet(f"{dest}/meta").agg(F.max("version")).first()[0] if path_exists(spark, f"{dest}/meta") else None
        version = 1 if latest is None else int(latest) + 1
    v = F.lit(version).cast("int")
    model.scaler.withColumn("version", v).coalesce(1).write.mode("append").partitionBy("version").parquet(f"{dest}/scaler")
    model.nodes.withColumn("version", v).coalesce(1).write.mode("append").partitionBy("version").parquet(f"{dest}/nodes")
    meta = spark.createDataFrame([(version, model.sample_size, model.offset)],
                                 "version int, sample_size int, offset double")
    meta.coalesce(1).write.mode("append").parquet(f"{dest}/meta")
    return version


def load_model(spark, dest: str, version: int | None = None) -> ForestModel:
    """Load one stored version (the latest by default)."""
    meta = spark.read.parquet(f"{dest}/meta")
    if version is None:
        version = int(meta.agg(F.max("version")).first()[0])
    row = meta.filter(F.col("version") == version).first()
    scaler = spark.read.parquet(f"{dest}/scaler").filter(F.col("version") == version).drop("version")
    nodes = spark.read.parquet(f"{dest}/nodes").filter(F.col("version") == version).drop("version")
    return ForestModel(scaler, nodes, int(row["sample_size"]), row["offset"])
