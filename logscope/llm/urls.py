"""URL filter: hand-kept rules first, then a logistic regression on hashed character n-grams of host and path.

DataFrame operations and Spark's own ML transformers only; nothing runs in Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import lower_ascii

# Words that name unwanted kinds of sites (gambling, adult, pharmacy spam, ad trackers, link farms).
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "poker", "spam", "track", "viagra", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.
    Path: from there up to ``?``, ``#`` or the end. Both are empty for NULL or without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return (lower_ascii(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``, or NULL. A rule (host, path, verdict)
    fits its host and all subdomains when the path starts with the rule's path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def label_by_words(urls: DataFrame, max_rows: int = 5000, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """A small labelled URL table (``host, path, label``): 1 where a part of the host, cut at dots and
    hyphens, is an unwanted word. At most ``max_rows`` distinct hosts and paths, chosen by hash, so the
    training set stays the same size however many pages there are."""
    parts = F.split(F.col("host"), "[.-]")
    listed = F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words]))
    return (urls.filter("host <> ''").select("host", "path").distinct()
            .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_rows)
            .withColumn("label", listed.cast("double")))


def character_grams(host: Column, path: Column, lengths: Sequence[int] = (3, 4, 5)) -> Column:
    """Distinct character n-grams of host and path; each is marked with the part it comes from."""
    def grams(text: Column, mark: str, n: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))
    return F.array_distinct(F.concat(*[grams(part, mark, n) for part, mark in ((host, "h"), (path, "p")) for n in lengths]))


def train_url_model(labelled: DataFrame, features: int = 1 << 14, regularization: float = 1e-4) -> PipelineModel | None:
    """Fit the classifier on ``host, path, label``; None when the table does not hold both labels."""
    rows = labelled.filter("label is not null").withColumn("grams", character_grams(F.col("host"), F.col("path")))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(maxIter=50, regParam=regularization, standardization=False, probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction")]).fit(rows)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], labelled: DataFrame | None = None,
               threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page row; ``score`` is the chance that the URL is unwanted.

    A fitting rule decides; without one the model blocks at ``threshold``.
    Rows without a host, and all rows when there is nothing to learn from, score 0 and are allowed.
    ``labelled`` defaults to a bounded sample of the pages themselves, labelled by host words.
    Other columns are ignored; repeated rows are judged one by one.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    model = train_url_model(label_by_words(urls) if labelled is None else labelled)
    if model is None:
        scored = urls.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(urls.withColumn("grams", character_grams(F.col("host"), F.col("path")))).withColumn(
            "score", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("_probability")[1]))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_score = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("_rule"), "score").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", by_score).alias("verdict"), "score")
