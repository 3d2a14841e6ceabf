"""Toxicity scores by weak supervision.

Many weak voters look at a text: word stems that are far more common in
texts marked toxic, and a few writing patterns. A generative label model
estimates how often each voter is right and which voters repeat each other, and
turns their votes into a probability. A linear classifier learns that
probability from all words, and scores every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEM_LENGTHS = (4, 6)
SAMPLE_PARTITIONS = 4
# Writing patterns that often come with insults. The marks hold a character that no stem has.
PATTERNS = {"!shouting": r"\p{Lu}{5}", "!repeated marks": r"[!?]{3}", "!masked word": r"\p{L}\*{2}"}


def _first_letters(count: int) -> Callable[[Column], Column]:
    return lambda word: F.substring(word, 1, count)


def signs(text: Column, lengths: Sequence[int] = STEM_LENGTHS) -> Column:
    """What voters and classifier see of a text: the distinct first letters of its words, in
    lower case (shorter words stay whole), and the names of the patterns found in it."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.lower(text), r"[^\p{L}]+")
    stems = [F.transform(words, _first_letters(n)) for n in lengths]
    found = F.array(*[F.when(text.rlike(pattern), name).otherwise("") for name, pattern in PATTERNS.items()])
    return F.array_distinct(F.concat(*stems, found))


def mine_lexicon(labelled: DataFrame, size: int = 200, min_texts: int = 5, min_share: float = 0.01,
                 min_ratio: float = 25.0) -> list[str]:
    """The voters: signs found in at least ``min_texts`` toxic texts and ``min_share`` of them,
    and ``min_ratio`` times as often, by share of texts, as in the others: at most ``size``, those in most toxic texts first."""
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(n or 0) for n in totals)
    if not toxic or not clean:
        return []
    counts = labelled.select(F.explode("signs").alias("stem"), "toxic").groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / clean)
    rows = counts.filter((F.length("stem") > 2) & (F.col("bad") >= max(min_texts, min_share * toxic)) & (ratio >= min_ratio)).orderBy(F.desc("bad"), "stem")
    return [r["stem"] for r in rows.limit(size).collect()]


@dataclass
class LabelModel:
    """Log-odds of toxicity before any vote, what each vote adds, and what it adds that nobody votes.
    A voter that finds nothing abstains."""

    prior: float
    votes: np.ndarray
    no_vote: float


def fit_label_model(votes: np.ndarray, counts: np.ndarray, share: float, rounds: int = 30) -> LabelModel:
    """Estimate the voters' accuracies without looking at labels, by expectation maximization.

    ``votes`` is different patterns by voters (0 or 1), ``counts`` how many texts have each
    pattern, ``share`` the expected share of toxic texts. Voters that repeat each other inside a class share one vote: each is
    divided by the sum of its strong correlations.
    """
    votes = votes.astype(float)
    share = min(max(share, 0.01), 0.5)
    prior = float(np.log(share / (1 - share)))
    silent = votes.sum(1) == 0
    posterior = np.where(silent, 0.01, 0.9)
    for _ in range(rounds):
        sides = posterior * counts, (1 - posterior) * counts
        toxic, clean = ((p @ votes + 0.02) / (p.sum() + 1.0) for p in sides)
        rest = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
        spread = np.sqrt(counts @ rest ** 2 / counts.sum()) + 1e-6
        related = rest.T @ (rest * counts[:, None]) / counts.sum() / np.outer(spread, spread)
        np.fill_diagonal(related, 1)
        gains = np.log(toxic / clean) / np.where(related > 0.5, related, 0).sum(1)
        no_vote = float(np.log((sides[0] @ silent + 0.02) / (sides[0].sum() + 1) / (sides[1] @ silent + 0.02) * (sides[1].sum() + 1)))
        posterior = 1 / (1 + np.exp(-(prior + votes @ gains + silent * no_vote)))
    return LabelModel(prior, gains, no_vote)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, features: int = 1 << 16,
                   penalty: tuple[float, float] = (3e-4, 1.0)) -> PipelineModel | None:
    """Train on at most ``max_rows`` labelled texts, chosen by a hash of their id; None without texts of both labels.

    Labels choose the lexicon and give the share of toxic texts; what the
    classifier learns are the label model's probabilities.
    """
    chosen = (labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample is small. Every round of training costs one task and one gradient for each of its partitions, and with
    # more than five partitions one more stage, whose broadcast fills the driver's memory.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", signs(F.col("text")).alias("signs")).repartition(
        SAMPLE_PARTITIONS).checkpoint()
    lexicon = mine_lexicon(texts)
    if not lexicon:
        return None
    fired = F.array_intersect("signs", F.array(*[F.lit(x) for x in lexicon]))
    # Few texts have a pattern of votes of their own, so the driver gets far fewer rows than texts.
    rows = texts.groupBy(F.array_sort(fired).alias("fired")).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect()
    votes = np.array([[x in found for x in lexicon] for found in (set(r.fired) for r in rows)])
    counts = np.array([r.texts for r in rows], float)
    label_model = fit_label_model(votes, counts, sum(r.toxic for r in rows) / counts.sum())

    gains = F.create_map(*[F.lit(x) for pair in zip(lexicon, map(float, label_model.votes)) for x in pair])
    odds = F.aggregate(fired, F.lit(label_model.prior) + F.when(F.size(fired) == 0, label_model.no_vote).otherwise(0.0), lambda total, x: total + gains[x])
    chance = F.col("chance")
    posterior = texts.select("signs", (1 / (1 + F.exp(-odds))).alias("chance")).select("signs", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), chance.alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - chance).alias("weight")))))
    hashing = HashingTF(inputCol="signs", outputCol="_hashed", numFeatures=features, binary=True)
    # The driver holds many vectors as long as the features. One that so few texts have, or lack, that its gradient
    # stays below the L1 penalty gets no weight anyway, so it is left out.
    share = 0.99 * penalty[0] * penalty[1]
    selector = VarianceThresholdSelector(featuresCol="_hashed", outputCol="_features", varianceThreshold=share * (1 - share)).fit(hashing.transform(texts))
    classifier = LogisticRegression(featuresCol="_features", weightCol="weight", maxIter=40, regParam=penalty[0], elasticNetParam=penalty[1], standardization=False,
                                    probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    return PipelineModel([hashing, selector, classifier.fit(selector.transform(hashing.transform(posterior.filter("weight > 0.001"))))])


def score_toxicity(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 added (replacing a column of that name).

    NULL and empty texts get the score of a text without any known word; without
    a model every score is 0. Repeated rows get equal scores.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    scored = model.transform(docs.select(row, signs(F.col("text")).alias("signs")))
    kept = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "score"]
    return scored.select(*kept, vector_to_array("_probability")[1].alias("score"))
