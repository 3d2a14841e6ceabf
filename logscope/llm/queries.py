"""Each text operator run over its whole stored table with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm import (conversation_trie, decontamination, jaccard, language_model, mixing, quality, relative_parsing, source_divergence,
                          suffix_buckets, token_files, toxicity, urls, vectors)
from logscope.llm.common import load, text_bytes
from logscope.session import new_work_dir

# Rules kept by hand: (host, start of the path, verdict).
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return urls.judge_urls(load(spark, tables_dir, "pages"), URL_RULES)


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document so that sources reach their target weights."""
    return mixing.mix_sources(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, with the item they repeat."""
    return decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read every document's ids back."""
    docs = load(spark, tables_dir, "documents")
    index = token_files.write_token_files(docs, new_work_dir(spark, "token-files"), word_vocabulary())
    return token_files.read_token_digests(index)


def word_vocabulary() -> str:
    """The tokenizer definition shipped to the workers, from the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ids."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_classifier(docs, load(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a language model learned from nine tenths of the ids."""
    texts = text_bytes(load(spark, tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    training = texts.filter(~held_out)
    counts = language_model.count_words(training).checkpoint()
    model = language_model.fit_class_model(training, counts)
    return language_model.score_texts(texts, model, counts).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return vectors.link_vectors(load(spark, tables_dir, "embeddings"))


def remove_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 words that earlier documents hold."""
    return relative_parsing.remove_repeated_passages(load(spark, tables_dir, "documents")).drop("kept_text")


def remove_document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that start earlier."""
    return suffix_buckets.remove_repeated_strings(load(spark, tables_dir, "documents")).drop("kept")


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word sequences."""
    return jaccard.group_similar(load(spark, tables_dir, "documents"))


def audit_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set every source apart."""
    return source_divergence.audit_sources(load(spark, tables_dir, "documents"))


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ids."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(docs, load(spark, tables_dir, "labels").filter(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def build_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each continued from the opening of the first one of its hundred."""
    paths = conversation_trie.conversation_paths(load(spark, tables_dir, "conversations"))
    return conversation_trie.prefix_trie(conversation_trie.restart_from_openings(paths))
