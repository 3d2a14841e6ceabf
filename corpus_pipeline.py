"""Clean, deduplicate, decontaminate, mix and tokenize a document table, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.llm import stages
from logscope.session import new_work_dir, prepare_session

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("source mixing", stages.mix_to_targets),
    ("token files", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``. Each stage's result is written as
    Parquet in the checkpoint folder and read again, so a later failure repeats one stage at most."""
    prepare_session(spark)
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
