"""Stages of the corpus pipeline. Each takes the documents its predecessor kept and the folder of the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import decontamination, jaccard, mixing, token_files, toxicity
from logscope.llm.common import load
from logscope.llm.queries import TOXIC_SCORE, word_vocabulary
from logscope.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    model = toxicity.fit_classifier(docs, load(spark, tables_dir, "labels"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return toxicity.score_toxicity(docs.select("text", row), model).filter(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return jaccard.keep_first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontamination.drop_leaks(docs, load(spark, tables_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in as many copies as their source's target weight asks for."""
    return mixing.repeat_to_targets(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return their index: ``doc_id, file, file_start, n_tokens, start``."""
    return token_files.write_token_files(docs, new_work_dir(spark, "token-files"), word_vocabulary())
