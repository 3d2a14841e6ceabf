"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text that resembles the
good ones becomes smaller with the good dictionary. The difference of both sizes per byte, together with how
small the text becomes at all, is turned into a probability that is calibrated on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are compressed in pieces, so that the dictionary counts as much at the end of a long text as at its start.
PIECE_BYTES = 512
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def build_dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the plain pieces where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the weights of (1, size difference per byte, smaller size per byte)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def measure(self, texts: Iterable[bytes]) -> np.ndarray:
        """For each text 1, the difference of its two compressed sizes, and the smaller one, per byte (empty: 1, 0, 1)."""
        options = {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}
        good, bad = (zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options) for d in (self.good, self.bad))
        rows = []
        for text in texts:
            pieces = _pieces(text)
            sizes = [sum(len(c.compress(p)) for p in pieces) for c in (good, bad)]
            rows.append((1.0, (sizes[1] - sizes[0]) / len(text), min(1.0, min(sizes) / len(text))) if text else (1.0, 0.0, 1.0))
        return np.array(rows).reshape(-1, 3)

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measure(texts) @ np.array(self.weights), -500, 500)))


def calibrate(measures: np.ndarray, good: np.ndarray, ridge: float = 1e-3, rounds: int = 25) -> tuple[float, float, float]:
    """Logistic regression of ``good`` (0 or 1) on the measures, by Newton's method."""
    weights = np.zeros(3)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(measures @ weights, -500, 500)))
        slope = measures.T @ (good - chance) - ridge * weights
        weights += np.linalg.solve(measures.T @ (measures * (chance * (1 - chance))[:, None]) + ridge * np.eye(3), slope)
    return tuple(map(float, weights))


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 6000, max_pieces: int = 16_000) -> QualityModel | None:
    """Learn from at most ``max_texts`` labelled texts, chosen by a hash of their id.

    One half of them gives the dictionaries, from at most ``max_pieces`` pieces of 512 bytes per label, again
    chosen by hash; the other half calibrates. None unless one half has texts of both labels.
    """
    chosen = (labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "text", (F.col("quality") > 0).cast("int").alias("good"), half.alias("half")).checkpoint()

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, text, good in zip(frame["doc_id"], frame["text"], frame["good"]):
                pieces = _pieces(text)
                yield pd.DataFrame({"good": good, "piece": pieces, "doc_id": doc, "number": range(len(pieces))})

    pieces = texts.filter("half = 0").mapInPandas(cut, "good int, piece binary, doc_id long, number int")
    samples = [[bytes(r.piece) for r in pieces.filter(F.col("good") == label).orderBy(F.xxhash64("doc_id", "number"), "piece")
                .select("piece").limit(max_pieces).toLocalIterator()] for label in (1, 0)]
    if not all(samples):
        return None
    model = QualityModel(*map(build_dictionary, samples), (0.0, 0.0, 0.0))

    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            _, difference, size = model.measure(frame["text"]).T
            yield pd.DataFrame({"difference": difference, "size": size, "good": frame["good"].to_numpy()})

    rest = texts.filter("half = 1").mapInPandas(measure, "difference double, size double, good int").toPandas()
    measures = np.column_stack([np.ones(len(rest)), rest["difference"], rest["size"]])
    return QualityModel(model.good, model.bad, calibrate(measures, rest["good"].to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 (bad) to 1 (good) for every row of ``docs``.

    The score depends on the whole text alone: NULL counts as empty, repeated rows get equal scores, and other
    columns are dropped. Without a model every score is 0.5.
    """
    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(frame["text"])})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double") if model else texts.select("doc_id", F.lit(0.5).alias("score"))
