"""Find every run of W symbols that also occurs elsewhere, without moving all runs through a shuffle.

1. Shorter grams at positions picked by their own content are put into buckets; those alone in theirs drop out.
   Every run of W symbols holds at least one picked gram, and equal runs hold the same ones.
2. Each bucket is refined by the name of all text that its runs reach, at offsets before and after the gram.
   All but the first position of a refined bucket repeat earlier text as a whole.
3. First positions that share their gram with other ones match in part at most. Only their runs are compared one by one.

Positions that repeat within one batch of documents are settled there and spread over all tasks, so a passage
that a third of the documents share does not land in one task. Every step reads its rows in sorted order and
remembers only the gram at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import MULTIPLIER, free_shuffle_files, mix

HASH_BYTES = 5  # of a run inside the bucket of its 64-bit gram and its offset from it


class Grams:
    """Identifiers of runs of growing length. Two neighbouring runs of n symbols name one of 2n,
    and overlapping ones name the lengths between, so each length reuses the identifiers before it."""

    def __init__(self, symbols: np.ndarray):
        self.names, self.length = mix(symbols.astype(np.uint64) + MULTIPLIER), 1

    def grow(self, length: int) -> np.ndarray:
        while self.length < length:
            step = min(self.length, length - self.length)
            joined = self.names[:-step] * MULTIPLIER + self.names[step:] if len(self.names) > step else self.names[:0]
            self.names, self.length = joined ^ (joined >> np.uint64(29)), self.length + step
        return self.names


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


class Picker:
    """Picks grams whose smallest part stands at either end. Of ``window - gram + 1`` grams in a row one is always picked."""

    def __init__(self, window: int, part: int):
        self.window, self.part = window, part
        self.gram = (window + part) // 2

    def pick(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, Grams]:
        """Positions and identifiers of the picked grams; nothing for texts shorter than a window."""
        grams = Grams(symbols)
        if len(symbols) < self.window:
            return np.empty(0, int), np.empty(0, np.uint64), grams
        parts, width = mix(grams.grow(self.part)), self.gram - self.part + 1
        lowest = sliding_minimum(parts, width)
        at = np.flatnonzero((parts[:len(lowest)] == lowest) | (parts[width - 1:] == lowest))
        return at, grams.grow(self.gram)[at], grams


def in_parts(frames: Iterable[pd.DataFrame], size: int = 500) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for part in range(0, len(frame), size):
            yield frame.iloc[part:part + size]


def spread(doc_id: np.ndarray) -> np.ndarray:
    """A bucket for every document, for rows that need no comparison any more. Side by side, they also compress well."""
    return mix(doc_id.view(np.uint64) * MULTIPLIER)


def repeated_grams(texts: DataFrame, picker: Picker, symbols: Callable[[bytes], np.ndarray]) -> DataFrame:
    """``doc_id, marks``: where each document has picked grams that occur more than once.

    48 bits of a gram's identifier are enough here: a chance match only adds runs that later steps drop.
    """
    def pick(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_parts(frames):
            found = [picker.pick(symbols(t))[:2] for t in piece["text"]]
            doc_id = piece["doc_id"].to_numpy(np.int64).repeat([len(at) for at, _ in found])
            at, names = (np.concatenate(c) for c in zip(*found))
            _, first, same, count = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            twice = count[same] > 1
            settled = twice & (first[same] != np.arange(len(names)))
            gram = np.where(settled, spread(doc_id), names) >> np.uint64(16)
            yield pd.DataFrame({"gram": gram.view(np.int64), "twice": twice, "doc_id": doc_id, "at": at.astype(np.int32)})

    def drop_single(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, seen = None, None  # the last row so far, and whether its gram is known to be repeated
        for frame in frames:
            if waiting is not None:
                frame = pd.concat([waiting, frame], ignore_index=True)
            gram = frame["gram"].to_numpy()
            same = gram[1:] == gram[:-1]
            repeated = np.concatenate([[bool(seen)], same]) | np.concatenate([same, [False]]) | frame["twice"].to_numpy(bool)
            if len(frame):
                waiting, seen = frame.iloc[-1:], repeated[-1]
                yield frame.iloc[:-1].loc[repeated[:-1], ["doc_id", "at"]]
        if seen:
            yield waiting[["doc_id", "at"]]

    grams = texts.filter("doc_id is not null").mapInPandas(pick, "gram long, twice boolean, doc_id long, at int")
    single_free = grams.repartition("gram").sortWithinPartitions("gram").mapInPandas(drop_single, "doc_id long, at int")
    return single_free.groupBy("doc_id").agg(F.collect_list("at").alias("marks"))


def runs_by_gram(text: np.ndarray, marks: np.ndarray, picker: Picker) -> tuple[np.ndarray, ...]:
    """``at, gram, first, last`` and the hashes of all runs: the runs from ``first`` up to ``last`` have their
    first picked gram at ``at``. Runs with a gram that occurs once (not in ``marks``) are left out."""
    reach = picker.window - picker.gram
    at, names, grams = picker.pick(text)
    hashes = mix(grams.grow(picker.window))
    after = np.where(np.isin(at, marks), len(text) + reach, at)[::-1]
    stop = np.minimum.accumulate(after)[::-1] - reach  # runs from here on reach the next single gram
    first = np.maximum(np.concatenate([[0], at[:-1] + 1]), at - reach)
    last = np.minimum(np.minimum(at + 1, stop), len(hashes))
    used = first < last
    return at[used], names[used], first[used], last[used], hashes


def refine_buckets(texts: DataFrame, picker: Picker, symbols: Callable[[bytes], np.ndarray], inside: bool) -> DataFrame:
    """``doc_id, spans, left``: stretches that repeat earlier text as a whole, and marks whose runs are left to compare.

    Two runs that overlap, the first and the last around a gram, name all text between them."""
    window = picker.window

    def name(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_parts(frames):
            found = []
            for doc_id, text, marks in zip(piece["doc_id"], piece["text"], piece["marks"]):
                at, gram, first, last, hashes = runs_by_gram(symbols(text), marks, picker)
                shape = ((at - first) << 32 | (last - first)).astype(np.uint64)
                names = mix(mix(hashes[first] * MULTIPLIER + hashes[last - 1]) + shape * MULTIPLIER)
                found.append((np.full(len(at), doc_id, np.int64), at, gram, names, first << 32 | (last - 1 + window)))
            doc_id, at, gram, names, span = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((at, doc_id))
            doc_id, at, gram, names, span = (c[order] for c in (doc_id, at, gram, names, span))
            _, first, same = np.unique(mix(gram) + names, return_index=True, return_inverse=True)
            settled = first[same] != np.arange(len(at)) if inside else doc_id[first][same] != doc_id
            yield pd.DataFrame({"gram": np.where(settled, spread(doc_id), gram).view(np.int64), "name": names.view(np.int64),
                                "doc_id": doc_id, "at": at.astype(np.int32), "span": span, "settled": settled})

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # first positions of the gram at hand, while all its positions have one name
        last_gram = last_name = first_doc = count = 0
        for frame in frames:
            settled = frame["settled"].to_numpy(bool)
            yield frame.loc[settled, ["doc_id", "span"]].assign(at=-1)
            frame = frame[~settled]
            if frame.empty:
                continue
            gram, names, doc = (frame[c].to_numpy() for c in ("gram", "name", "doc_id"))
            new_gram = np.concatenate([[not count or gram[0] != last_gram], gram[1:] != gram[:-1]])
            new_name = new_gram | np.concatenate([[names[0] != last_name], names[1:] != names[:-1]])
            first = np.concatenate([[first_doc], doc[new_name]])[np.cumsum(new_name)]
            left = new_name if inside else doc == first
            group = np.cumsum(new_gram)  # 0: the gram of the rows before
            sizes = np.bincount(group, weights=new_name)
            sizes[0] += count
            yield frame.loc[~left, ["doc_id", "span"]].assign(at=-1)
            rows = frame[["doc_id", "span", "at"]]
            yield rows[left & (sizes[group] > 1)]
            if held is not None and sizes[0] > 1:
                yield held
            if group[-1] or sizes[0] > 1:
                held = None
            if sizes[-1] == 1:
                held = pd.concat([held, rows[left & (group == group[-1])]])
            last_gram, last_name, first_doc, count = gram[-1], names[-1], first[-1], sizes[-1]

    named = texts.mapInPandas(name, "gram long, name long, doc_id long, at int, span long, settled boolean")
    ordered = named.repartition("gram").sortWithinPartitions("gram", "name", "doc_id", "at")
    return ordered.mapInPandas(compare, "doc_id long, span long, at int").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("at") < 0, F.col("span"))).alias("spans"),
        F.collect_list(F.when(F.col("at") >= 0, F.col("at"))).alias("left")).mapInPandas(
            join_spans, "doc_id long, spans array<long>, left array<int>")


def join_spans(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans that touch or overlap become one."""
    def joined(spans: np.ndarray) -> np.ndarray:
        spans = np.sort(spans)
        starts, ends = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
        new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(spans) else np.empty(0, int)
        return starts[new] << 32 | ends[np.append(new[1:] - 1, len(spans) - 1)[:len(new)]]

    for frame in frames:
        yield frame.assign(spans=[joined(s) for s in frame["spans"]])


def candidate_runs(texts: DataFrame, picker: Picker, symbols: Callable[[bytes], np.ndarray]) -> DataFrame:
    """Rows ``gram, doc_id, at, first, runs``: hashes of the consecutive runs from position ``first``
    whose first picked gram stands at ``at``, for the marks that are ``left``."""
    def expand(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_parts(frames, 50):
            rows: list[tuple] = []
            for doc_id, text, marks, left in zip(piece["doc_id"], piece["text"], piece["marks"], piece["left"]):
                at, gram, first, last, hashes = runs_by_gram(symbols(text), marks, picker)
                short = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                for i in np.flatnonzero(np.isin(at, left)):
                    rows.append((gram[i].view(np.int64), doc_id, at[i], first[i], short[first[i]:last[i]].tobytes()))
            if rows:
                yield pd.DataFrame(rows, columns=["gram", "doc_id", "at", "first", "runs"])

    return texts.mapInPandas(expand, "gram long, doc_id long, at int, first int, runs binary")


def later_runs(candidates: DataFrame, window: int, inside: bool) -> DataFrame:
    """``doc_id, spans``: the stretches of each document covered by windows that start earlier, too: in a
    document with a smaller id or, with ``inside``, further ahead in the same document."""
    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"gram": [], "key": [], "doc": [], "at": []}).astype({"gram": "i8", "key": "u8", "doc": "i8", "at": "i8"})
        for frame in frames:
            for part in range(0, len(frame), 4000):
                piece = frame.iloc[part:part + 4000]
                sizes = piece["runs"].str.len().to_numpy() // HASH_BYTES
                row = np.repeat(np.arange(len(piece)), sizes)
                step = np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)
                at = piece["first"].to_numpy(np.int64)[row] + step
                hashes = np.zeros((len(row), 8), np.uint8)
                hashes[:, :HASH_BYTES] = np.frombuffer(b"".join(piece["runs"]), np.uint8).reshape(-1, HASH_BYTES)
                gram = piece["gram"].to_numpy()
                offset = (piece["at"].to_numpy(np.int64)[row] - at).astype(np.uint64)
                key = mix(mix(gram.view(np.uint64)[row] + offset * MULTIPLIER) + hashes.view(np.uint64).ravel())
                doc = piece["doc_id"].to_numpy()[row]
                before = len(kept)
                keys, docs, places = (np.concatenate([kept[c].to_numpy(), new]) for c, new in (("key", key), ("doc", doc), ("at", at)))
                _, first, same = np.unique(keys, return_index=True, return_inverse=True)
                later = docs != docs[first][same]
                if inside:
                    later |= places != places[first][same]
                later = later[before:]
                # One span for every stretch of later windows inside a row.
                edge = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(later, row, -1)])) != 0)
                ends = np.append(edge[1:], len(row))
                used = later[edge] if len(edge) else np.empty(0, bool)
                yield pd.DataFrame({"doc_id": doc[edge[used]], "span": at[edge[used]] << 32 | (at[ends[used] - 1] + window)})
                grams = np.concatenate([kept["gram"].to_numpy(), gram[row]])[first]
                current = first[grams == gram[-1]]
                kept = pd.DataFrame({"gram": gram[-1], "key": keys[current], "doc": docs[current], "at": places[current]})

    ordered = candidates.repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
    return ordered.mapInPandas(compare, "doc_id long, span long").groupBy("doc_id").agg(F.collect_list("span").alias("more"))


def repeated_spans(texts: DataFrame, window: int, part: int, symbols: Callable[[bytes], np.ndarray], inside: bool) -> DataFrame:
    """``texts`` (``doc_id, text`` as bytes) with ``spans``, the stretches in symbols that repeat earlier text (NULL: none).
    A span is one number: its start in the upper 32 bits, its end in the lower ones.

    Each step's small result is stored, and the shuffle files behind it are deleted before the next step."""
    picker, spark = Picker(window, part), texts.sparkSession
    placed = mark_copies(texts)
    fresh = placed.filter("not copy").drop("copy")
    marks = repeated_grams(fresh, picker, symbols).checkpoint()
    free_shuffle_files(spark)
    marked = fresh.join(marks, "doc_id")
    refined = refine_buckets(marked, picker, symbols, inside).checkpoint()
    free_shuffle_files(spark)
    left = marked.join(refined.filter(F.size("left") > 0).select("doc_id", "left"), "doc_id")
    rest = later_runs(candidate_runs(left, picker, symbols), window, inside)
    whole = F.array(F.lit(2 ** 31 - 1).cast("long"))
    none = F.array().cast("array<long>")
    found = F.concat(F.coalesce("spans", none), F.coalesce("more", none))
    return placed.join(refined.select("doc_id", "spans"), "doc_id", "left").join(rest, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("copy"), whole).otherwise(found).alias("spans"))


def mark_copies(texts: DataFrame) -> DataFrame:
    """``texts`` with ``copy``: whether a smaller ``doc_id`` has the very same text. A copy repeats earlier text from
    end to end and adds nothing to compare with. The texts are shuffled once, by ``doc_id``, for all readers of the result."""
    name = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    names = texts.filter("doc_id is not null").select("doc_id", name.alias("name"))
    several = names.groupBy("name").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = names.join(several, "name").filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("name").alias("copies"))
    return texts.repartition("doc_id").join(copies, "doc_id", "left").select(
        "doc_id", "text", F.coalesce(F.array_contains("copies", name), F.lit(False)).alias("copy"))


def covered(spans: object, length: int, window: int) -> np.ndarray:
    """True for every symbol inside a span, for a text of ``length`` symbols; shorter ones than a window have none."""
    steps = np.zeros(length + 1, np.int64)
    if spans is not None and len(spans) and length >= window:
        starts, ends = (np.minimum(side, length) for side in (spans >> 32, spans & 0xFFFFFFFF))
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
    return steps[:-1].cumsum() > 0
