"""Class-based n-gram language model: words belong to classes, and classes follow each other.

The probability of a word is that of its class after the class before it, times
that of the word inside its class. Exchange clustering finds the classes: each
word moves to the class under which its neighbours are most likely, until no
word moves. Words seen too seldom to tell share one more class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import hash_words

END = hash_words([b" "])  # stands for the end of a text: no word holds a space
SMOOTHING = 0.1
LEAST_COUNT = 5  # words seen less often share a class: their few neighbours fit many classes equally well
PAIRS_PER_STEP = 1 << 22
WORDS_PER_BUCKET = 4096


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words with A-Z in lower case, then one for the end of the text."""
    return np.concatenate([hash_words(text.lower().split()), END])


@dataclass
class WordTable:
    """The clustered words in order of their hash, with their counts and their ``slots``: 0 for the most
    frequent word, and so on. All other words have the slot after the last."""

    words: np.ndarray
    counts: np.ndarray
    slots: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of words in the table, or -1."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def slots_of(self, at: np.ndarray) -> np.ndarray:
        return np.where(at < 0, len(self.words), self.slots[at])


@dataclass
class ClassModel:
    """``classes`` by slot (the last: all other words); logarithms (base 10) of the chance of each class
    after each class (the last row: at the start of a text) and of the divisor of word counts in each class."""

    table: WordTable
    classes: np.ndarray
    transitions: np.ndarray
    divisors: np.ndarray
    base_divisor: float
    train_tokens: int


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``count`` over all texts, summed per batch before the shuffle."""
    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                words, counts = np.unique(np.concatenate([tokens(t) for t in frame["text"]]), return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "count": counts})

    return texts.select("text").mapInPandas(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def neighbour_lists(texts: DataFrame, table: WordTable) -> DataFrame:
    """How often each slot follows each slot, over all texts, listed for both; the last slot is the start of a text.

    Slots are dealt over buckets, and all rows of a bucket are in one partition. ``packed`` holds three columns of
    numbers: place of the slot in its bucket, neighbour and count. ``after``: the neighbours follow the slot.
    """
    shared, width = texts.sparkSession.sparkContext.broadcast(table), len(table.words) + 2
    buckets = width // WORDS_PER_BUCKET + 1

    def pack(keys: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        pairs, counts = np.unique(np.concatenate(keys), return_counts=True)
        before, behind = pairs // width, pairs % width
        for after, slots, others in ((True, before, behind), (False, behind, before)):
            order = np.lexsort((slots, slots % buckets))
            ends = np.searchsorted((slots % buckets)[order], np.arange(buckets + 1))
            columns = np.stack([slots // buckets, others, counts]).astype(np.uint32)[:, order]
            parts = [columns[:, start:end].tobytes() for start, end in zip(ends, ends[1:])]
            rows = pd.DataFrame({"bucket": np.arange(buckets), "after": after, "size": np.diff(ends),
                                 "packed": [pa.compress(part, "zstd", asbytes=True) for part in parts]})
            yield rows[rows["size"] > 0]

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, held = [], 0
        for frame in frames:
            for text in frame["text"]:
                slots = shared.value.slots_of(shared.value.find(tokens(text)))
                keys.append(np.concatenate([[width - 1], slots[:-1]]) * width + slots)
                held += len(slots)
                if held >= PAIRS_PER_STEP:
                    yield from pack(keys)
                    keys, held = [], 0
        if keys:
            yield from pack(keys)

    lists = texts.select("text").mapInPandas(count, "bucket int, after boolean, size int, packed binary").repartition("bucket").checkpoint()
    shared.destroy()
    return lists


def class_neighbours(lists: DataFrame, classes: np.ndarray, chances: np.ndarray | None = None,
                     sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each class, and the best class of every slot.

    ``chances`` (logarithms) of each class after each class and ``sizes`` (logarithms) of
    the classes say which class is best; without them every slot keeps its own.
    """
    kinds, buckets = int(classes.max()) + 1, len(classes) // WORDS_PER_BUCKET + 1
    shared = lists.sparkSession.sparkContext.broadcast((classes, chances, sizes))

    def gather(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, chances, sizes = shared.value
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for bucket, after, size, packed in zip(frame["bucket"], frame["after"], frame["size"], frame["packed"]):
                places, others, counts = np.frombuffer(pa.decompress(packed, 12 * size, "zstd", asbytes=True), np.uint32).reshape(3, -1)
                if bucket not in sums:
                    sums[bucket] = np.zeros((2, len(range(bucket, len(classes), buckets)), kinds))
                part = sums[bucket][int(after)]
                part += np.bincount(places.astype(np.int64) * kinds + classes[others], counts, part.size).reshape(part.shape)
        links, best = np.zeros((kinds, kinds)), []
        for bucket, (before, after) in sums.items():
            own = classes[bucket::buckets]
            np.add.at(links, own, after)
            if chances is not None:
                free = kinds - 2
                gain = before @ chances[:, :free] + after @ chances[:free].T - before.sum(1, keepdims=True) * sizes
                own = gain.argmax(1).astype(classes.dtype)
            best.append(own.tobytes())
        if sums:  # one table of links for the whole task
            yield pd.DataFrame({"bucket": list(sums), "best": best, "links": [links.tobytes()] + [None] * (len(sums) - 1)})

    needed = lists if chances is not None else lists.filter("after")
    rows = needed.mapInPandas(gather, "bucket int, best binary, links binary").toPandas()
    shared.destroy()
    best, links = classes.copy(), np.zeros((kinds, kinds))
    for bucket, own, part in zip(rows["bucket"], rows["best"], rows["links"]):
        best[bucket::buckets] = np.frombuffer(own, classes.dtype)
        if part is not None:
            links += np.frombuffer(part).reshape(kinds, kinds)
    best[-2:] = classes[-2:]
    return links, best


def exchange(lists: DataFrame, counts: np.ndarray, n_classes: int, rounds: int = 40, least_gain: float = 0.01,
             seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The class of each slot, and how often each class follows each class. ``counts`` are those of the words by slot.
    The last two slots (all other words, the start of a text) keep classes of their own. After five rounds, clustering ends
    when three of them together raise the log-likelihood of a word by less than ``least_gain``."""
    free = len(counts)
    gains = []
    classes = np.concatenate([np.random.default_rng(seed).integers(0, n_classes, free), [n_classes, n_classes + 1]]).astype(np.int16)
    links, _ = class_neighbours(lists, classes)
    for step in range(rounds):
        smooth = links + SMOOTHING
        _, best = class_neighbours(lists, classes, np.log(smooth / smooth.sum(1, keepdims=True)),
                                       np.log(np.bincount(classes[:free], counts, n_classes) + 1.0))
        moved = best != classes
        if not moved.any():
            break
        # Half of the words that want to move do so at a time; all at once they could swap for ever.
        classes = np.where(moved & ((np.arange(free + 2) + step) % 2 == 0), best, classes)
        links, _ = class_neighbours(lists, classes)
        sizes = np.bincount(classes[:free], counts, n_classes) + 1.0
        chance = (links + SMOOTHING) / (links + SMOOTHING).sum(1, keepdims=True)
        gains.append(((links * np.log(chance)).sum() - (sizes * np.log(sizes)).sum()) / max(links.sum(), 1))
        if step >= 5 and gains[-1] - gains[-4] < least_gain:
            break
    return classes, links


def clustered_words(counts: DataFrame, least_count: int) -> tuple[WordTable, np.ndarray]:
    """The words seen ``least_count`` times or more and the end of a text, and their counts by slot.
    They come as Arrow columns: as rows, every word would take some hundred bytes of the driver's memory."""
    top = counts.filter((F.col("count") >= least_count) | (F.col("word") == int(END.view(np.int64)[0]))).select("word", "count").toArrow()
    words, by_slot = top["word"].to_numpy(), top["count"].to_numpy()
    del top
    if not len(words):
        words, by_slot = END.view(np.int64), np.zeros(1, np.int64)
    order = np.lexsort((words, -by_slot))
    words, by_slot = words[order].view(np.uint64), by_slot[order]
    order = np.argsort(words)
    return WordTable(words[order], by_slot[order], order.astype(np.int32)), by_slot


def fit_class_model(texts: DataFrame, counts: DataFrame, n_classes: int = 32, least_count: int = LEAST_COUNT) -> ClassModel:
    """Cluster the words that ``texts`` hold ``least_count`` times or more and estimate the model from all words.
    ``counts`` is their word table. The clustered words (22 bytes each) are held in memory; their neighbours are not.
    """
    n_tokens, n_words = (int(v or 0) for v in counts.agg(F.sum("count"), F.count("count")).first())
    table, by_slot = clustered_words(counts, least_count)
    classes, links = exchange(neighbour_lists(texts, table), by_slot, n_classes)
    own = classes[:-2]
    words_in = np.bincount(own, minlength=n_classes + 1).astype(float)
    links = links[:, :n_classes + 1] + SMOOTHING
    links[:, :n_classes][:, words_in[:n_classes] == 0] = 0  # empty classes have no words to give
    sizes = np.bincount(own, by_slot, n_classes + 1)
    sizes[-1], words_in[-1] = n_tokens - sizes.sum(), n_words - len(own) + 1
    with np.errstate(divide="ignore"):
        return ClassModel(table, classes[:-1], np.log10(links / links.sum(1, keepdims=True)), np.log10(sizes + SMOOTHING * words_in),
                          float(np.log10(n_tokens + SMOOTHING * (n_words + 1))), n_tokens)


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``doc_id, text`` (bytes).

    Both scores are base-10 logarithms of the text's probability: ``base_score``
    under smoothed word frequencies, ``score`` under the class model. Clustered
    words are looked up in memory, all others by a join with the word table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "row long, doc_id long, word long, n long, n_tokens long, n_known long, base double, score double"

    def parts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for frame in frames:
            totals, rare_rows, rare_words = [], [], []
            for row, doc_id, text in zip(frame["row"], frame["doc_id"], frame["text"]):
                hashes = tokens(text)
                at = m.table.find(hashes)
                classes = m.classes[m.table.slots_of(at)]
                known = np.log10(m.table.counts[at[at >= 0]] + SMOOTHING).sum()
                path = m.transitions[np.concatenate([[-1], classes[:-1]]), classes].sum() - m.divisors[classes].sum()
                totals.append((row, doc_id, None, None, len(at), (m.table.counts[at[at >= 0]] > 0).sum(),
                               known - len(at) * m.base_divisor, known + path))
                rare_words.append(hashes[at < 0].view(np.int64))
                rare_rows.append(np.full(len(rare_words[-1]), row))
            if totals:
                yield pd.DataFrame(totals, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64", "word": "Int64", "n": "Int64"})
                rare = pd.DataFrame({"row": np.concatenate(rare_rows), "word": np.concatenate(rare_words)}).value_counts().rename("n").reset_index()
                empty = pd.array([None] * len(rare), "Int64")
                yield rare.assign(doc_id=empty, n_tokens=0, n_known=0, base=0.0, score=0.0)[[c.split()[0] for c in schema.split(", ")]]

    rows = docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(parts, schema)
    found = F.coalesce("count", F.lit(0))
    rare = F.coalesce(F.col("n") * F.log10(found + SMOOTHING), F.lit(0.0))
    return (rows.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(found > 0, F.coalesce("n", F.lit(0))).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base_score"), F.sum(F.col("score") + rare).alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
