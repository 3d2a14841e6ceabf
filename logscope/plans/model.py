"""Isolation-forest jobs: features, training, scoring, storage and the refresh job."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.config import DEFAULT_AS_OF
from logscope.operators import forest, monitor
from logscope.plans.common import load_logs
from logscope.session import checkpoint_root, new_work_dir


def features_from_logs(logs: DataFrame, granularity: str = "5 minutes") -> DataFrame:
    """Per-service profile windows as model features (only the slices the model needs are profiled)."""
    checkpoint_root(logs.sparkSession)
    profile = monitor.profile_metrics(logs, granularities=(granularity,), slices=("service",))
    return forest.profile_features(profile, granularity)


def profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-feature matrix of per-service 5-minute windows."""
    return features_from_logs(load_logs(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features centred and scaled to unit population variance."""
    return forest.standardize(features_from_logs(load_logs(spark, tables_dir)))


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained forest's node table (200 trees, seed 42)."""
    feats = features_from_logs(load_logs(spark, tables_dir)).checkpoint(eager=True)
    nodes, _ = forest.fit_forest(forest.standardize(feats))
    return nodes


def _scored(spark: SparkSession, tables_dir: str):
    feats = features_from_logs(load_logs(spark, tables_dir)).checkpoint(eager=True)
    return forest.score_forest(feats)


def score_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored by a forest trained on all of them."""
    return _scored(spark, tables_dir)[0]


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of one training run."""
    return forest.training_summary(_scored(spark, tables_dir)[0])


def recent_model_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged windows of the last hour."""
    return forest.recent_model_anomalies(_scored(spark, tables_dir)[0])


def append_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last hour's scored windows appended to a fresh score table, read back."""
    scored, _ = _scored(spark, tables_dir)
    dest = os.path.join(new_work_dir(spark, "scores"), "scores")
    return forest.append_scores(forest.recent_windows(scored), dest)


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fitted model as a new version and load the latest: its node table with the version."""
    _, model = _scored(spark, tables_dir)
    dest = os.path.join(new_work_dir(spark, "models"), "forest")
    version = forest.save_model(model, dest)
    loaded = forest.load_model(spark, dest)
    return loaded.nodes.withColumn("version", F.lit(version)).withColumn("sample_size", F.lit(loaded.sample_size))


def refresh_model(logs: DataFrame, model_dir: str, scores_dest: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Train on all windows, store a model version, score the last hour with the latest
    version and append windows not yet stored. Returns the score table."""
    spark = logs.sparkSession
    feats = features_from_logs(logs).checkpoint(eager=True)
    _, model = forest.score_forest(feats)
    forest.save_model(model, model_dir)
    latest = forest.load_model(spark, model_dir)
    recent, _ = forest.score_forest(forest.recent_windows(feats, as_of), model=latest)
    return forest.append_scores(recent, scores_dest)


def model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model refresh against fresh model and score stores."""
    work = new_work_dir(spark, "model-refresh")
    return refresh_model(load_logs(spark, tables_dir), os.path.join(work, "forest"), os.path.join(work, "scores"))
