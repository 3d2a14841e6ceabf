"""The whole corpus pipeline on planted documents (all texts are made up)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logscope.llm import stages
from tests.llm.test_text_operators import words

INSULTS = ["zzrude", "zznasty", "zzvile", "zzmean"]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"<unk>": 0, "<end>": 1, **{f"w{i}": i + 2 for i in range(3000)}}, unk_token="<unk>"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = {i: words(i, 60) + (f" {INSULTS[i % 4]} {INSULTS[(i // 4) % 4]}ish" if i % 5 == 0 else "") for i in range(1, 400)}
    passage = words(5000, 40)
    texts |= {1000: texts[1] + " w1 w2", 1001: words(5001, 30) + " " + passage + " " + words(5002, 30), 1002: texts[2]}
    rows = [(i, t, "en", "a", len(t), 0.5) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1, 250)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts


def test_only_clean_first_copies_are_tokenized(spark, tables):
    folder, texts = tables
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())
    clean = {i for i in texts if i % 5 and i < 1000}
    assert set(found) <= clean | {i for i in range(250, 400)} and not found.keys() & {1000, 1001, 1002}
    assert len(clean - set(found)) <= 5 and sum(i % 5 == 0 for i in found) <= 5
    assert set(found.values()) == {1}  # the only source takes every document once


def test_toxic_documents_go_and_columns_stay(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stages.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema and kept.filter("score = 0.5").count() == kept.count() > 300
    assert kept.filter(F.col("doc_id") % 5 == 0).count() <= 5
