"""Find benchmark passages in training documents with spaced seeds.

A mask picks some of the tokens of a short span and ignores the others, so two
passages share its hash even when ignored tokens were replaced. Hashes of
documents and benchmark items are joined; around every hit the aligned tokens
are compared, and enough equal ones make a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import MULTIPLIER, hash_words, mix

# 1: the token counts, 0: it is ignored. With each mask, the shortest and longest item it serves. Whichever fifth of
# the tokens of an item, or of 20 aligned tokens, is replaced: one of its masks still fits between the replaced ones.
ANY = 1 << 31
MASKS = (("1101111", 12, ANY), ("111010000011", 12, ANY), ("1101000111", 12, ANY), ("111011000001", 12, ANY),
         ("111", 3, 11), ("1101", 4, 11), ("11", 2, 2), ("1", 1, 1))
MARGIN = 19  # tokens on each side of the first of a span: all windows of 20 that hold the span
FILTER_SLOTS = 1 << 22
OTHER_MARKS = re.compile(r"[^\w\x00-\x7F]+")
ASCII_MARKS = bytes(c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256))
TEXTS_PER_STEP = 100
SEED_SCHEMA = "id long, seed long, around binary, n_tokens int"


def tokenize(text: str | None) -> list[bytes]:
    """The letter and digit runs of a text, in lower case."""
    text = (text or "").lower()
    return (text if text.isascii() else OTHER_MARKS.sub(" ", text)).encode().translate(ASCII_MARKS).split()


def masked_seed(tokens: np.ndarray, number: int) -> np.ndarray:
    """Hash of the span at every position under one mask."""
    mask = MASKS[number][0]
    count = max(0, len(tokens) - len(mask) + 1)
    seed = np.full(count, number + 1, np.uint64)
    for offset, kept in enumerate(mask):
        if kept == "1":
            seed = seed * MULTIPLIER + tokens[offset:offset + count]
    return mix(seed)


def filter_slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of a seed in the fixed-size membership filter."""
    return (seeds & np.uint64(FILTER_SLOTS - 1)).astype(np.int64), (seeds >> np.uint64(40)).astype(np.int64) % FILTER_SLOTS


def seed_rows(rows: DataFrame, id_column: str, present: np.ndarray | None = None, shortest: int = 1) -> DataFrame:
    """One row per masked span: its hash and the 32-bit token hashes around it.

    Without ``present``, the rows are benchmark items, and each gets the masks for its length. With it, they are
    documents, and get all masks that items of ``shortest`` tokens or more use. ``present`` drops seeds that no
    item has; it may keep a few others, which the join removes.
    """
    shared = rows.sparkSession.sparkContext.broadcast(present) if present is not None else None

    def seeds_of(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), TEXTS_PER_STEP):
                piece = frame.iloc[part:part + TEXTS_PER_STEP]
                found = [tokenize(t) for t in piece["text"]]
                sizes = np.array([len(t) for t in found])
                # The texts stand in one row with gaps of empty tokens, wide enough for what is read around a span.
                starts = MARGIN + np.cumsum(sizes + MARGIN) - (sizes + MARGIN)
                row = np.repeat(np.arange(len(piece)), sizes)
                place = np.arange(len(row)) + MARGIN * (row + 1)
                tokens = np.zeros(MARGIN + int((sizes + MARGIN).sum()), np.uint64)
                tokens[place] = hash_words(list(chain.from_iterable(found)))
                spans = []
                for number, (mask, least, most) in enumerate(MASKS):
                    if most < shortest:
                        continue
                    seed = masked_seed(tokens, number)
                    if shared is not None:
                        one, two = filter_slots(seed)
                        at = np.flatnonzero(shared.value[one] & shared.value[two])
                    else:
                        at = np.arange(len(seed))
                    text = np.searchsorted(starts, at, "right") - 1
                    kept = (text >= 0) & (at + len(mask) <= (starts + sizes)[text])
                    if shared is None:
                        kept &= (sizes[text] >= least) & (sizes[text] <= most)
                    spans.append((at[kept], seed[at[kept]], text[kept]))
                at, seed, text = (np.concatenate(column) for column in zip(*spans))
                short = (tokens >> np.uint64(32)).astype(np.uint32)
                short[place] |= np.uint32(1)
                around = short[at[:, None] + np.arange(-MARGIN, MARGIN + 1)]
                yield pd.DataFrame({"id": piece["id"].astype("Int64").array[text], "seed": seed.view(np.int64),
                                    "around": [a.tobytes() for a in around], "n_tokens": sizes[text].astype(np.int32)})

    return rows.select(F.col(id_column).cast("long").alias("id"), "text").mapInPandas(seeds_of, SEED_SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 20, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, matched, hits`` for every document that repeats a benchmark item.

    A document repeats an item when, in some ``window`` of aligned tokens, at
    least ``share`` of the item's tokens are equal (of all its tokens if it is
    shorter, so an item of one to four tokens is repeated wherever all of them stand
    in a row). With the default ``window`` and ``share``, no such document is missed.
    NULL and empty texts never match. Rows with the same id count as one document or
    item. No benchmark: no rows.
    """
    items = seed_rows(benchmark, "item_id").checkpoint()
    # At most FILTER_SLOTS small numbers reach the driver, however large the benchmark is.
    slots = items.select(F.explode(F.array(
        F.col("seed").bitwiseAND(F.lit(FILTER_SLOTS - 1)),
        F.pmod(F.shiftrightunsigned("seed", 40), F.lit(FILTER_SLOTS)))).alias("slot")).distinct().toPandas()["slot"]
    present = np.zeros(FILTER_SLOTS, bool)
    present[slots.to_numpy(np.int64)] = True
    shortest = items.agg(F.min("n_tokens")).first()[0] or ANY

    def verify(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = 2 * MARGIN + 1
        for frame in frames:
            sides = [np.frombuffer(b"".join(frame[c]), np.uint32).reshape(-1, width) for c in ("around", "item_around")]
            equal = np.pad(((sides[0] == sides[1]) & (sides[0] != 0)).cumsum(1), ((0, 0), (1, 0)))
            matched = (equal[:, window:] - equal[:, :-window]).max(1, initial=0)
            good = matched >= share * np.minimum(window, frame["item_tokens"].to_numpy())
            yield pd.DataFrame({"doc_id": frame["id"], "item_id": frame["item_id"], "matched": matched})[good]

    pairs = seed_rows(docs, "doc_id", present, shortest).join(items.select(
        "seed", F.col("id").alias("item_id"), F.col("around").alias("item_around"), F.col("n_tokens").alias("item_tokens")), "seed")
    found = pairs.select("id", "item_id", "around", "item_around", "item_tokens").mapInPandas(
        verify, "doc_id long, item_id long, matched long")
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.count(F.lit(1)).alias("hits"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
