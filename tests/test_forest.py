"""Isolation forest: planted outliers score lowest, the model is deterministic, ~5% flagged."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logscope.operators import forest
from logscope.schema import FEATURES


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(7)
    t0 = datetime(2024, 1, 30)
    rows = []
    for i in range(400):
        v = rng.normal(0, 1, len(FEATURES)).tolist()
        rows.append((t0 + timedelta(minutes=5 * i), "svc", *[float(x) for x in v]))
    # Two planted outliers far from the rest (made-up windows).
    rows.append((t0 + timedelta(days=3), "svc", *[12.0] * len(FEATURES)))
    rows.append((t0 + timedelta(days=3, minutes=5), None, *[-10.0] * len(FEATURES)))
    schema = "window_start_time timestamp, service string, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_outliers_score_lowest(features):
    scored, model = forest.score_forest(features)
    rows = scored.orderBy("anomaly_score").limit(2).collect()
    assert {r.window_start_time for r in rows} == {datetime(2024, 2, 2), datetime(2024, 2, 2, 0, 5)}
    assert all(r.is_anomaly and r.anomaly_flag == -1 for r in rows)
    s = forest.training_summary(scored).collect()[0]
    assert s.training_rows == 402 and abs(s.anomaly_fraction - 0.05) < 0.02
    assert -1.0 <= scored.agg(F.min("anomaly_score")).first()[0] and scored.agg(F.max("anomaly_score")).first()[0] < 0


def test_deterministic_and_partition_independent(features):
    a, _ = forest.score_forest(features)
    b, _ = forest.score_forest(features.repartition(5))
    key = ["window_start_time", "service"]
    ja = a.select(*key, F.col("anomaly_score").alias("a"))
    jb = b.select(*key, F.col("anomaly_score").alias("b"))
    diff = ja.join(jb, [ja.window_start_time == jb.window_start_time, ja.service.eqNullSafe(jb.service)]).filter(
        F.abs(F.col("a") - F.col("b")) > 1e-12)
    assert diff.count() == 0


def test_standardize_laws(features):
    std = forest.standardize(features)
    stats = std.agg(*[F.avg(f) for f in FEATURES], *[F.stddev_pop(f) for f in FEATURES]).first()
    assert all(abs(x) < 1e-9 for x in stats[:len(FEATURES)])
    assert all(abs(x - 1) < 1e-9 for x in stats[len(FEATURES):])
    shifted = forest.standardize(features.withColumn("num_rows", F.col("num_rows") * 3 + 7))
    a = std.select("num_rows").collect()
    b = shifted.select("num_rows").collect()
    assert all(abs(x[0] - y[0]) < 1e-9 for x, y in zip(a, b))


def test_model_store_roundtrip_and_scores_append_once(spark, features):
    scored, model = forest.score_forest(features)
    work = tempfile.mkdtemp(prefix="model-")
    v1 = forest.save_model(model, os.path.join(work, "m"))
    v2 = forest.save_model(model, os.path.join(work, "m"))
    loaded = forest.load_model(spark, os.path.join(work, "m"))
    assert (v1, v2) == (1, 2) and loaded.sample_size == model.sample_size
    rescored, _ = forest.score_forest(features, model=loaded)
    assert rescored.exceptAll(scored).count() == 0
    dest = os.path.join(work, "scores")
    first = forest.append_scores(scored, dest).count()
    second = forest.append_scores(scored, dest).count()
    assert first == second == 402
