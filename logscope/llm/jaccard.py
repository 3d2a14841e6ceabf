"""Group documents whose sets of word n-grams overlap, by a prefix-tree join.

n-grams have one global order. Two sets that overlap enough share some of their
first elements, so only those are shuffled; of the shared ones each set ignores as many of the most
common as it can afford. The sets that still meet are compared in a trie: sets that begin
alike share their partial overlap, and a branch ends when even all its
remaining elements could not make the overlap large enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import free_shuffle_files, hash_words, mix, text_bytes
from logscope.llm.components import connected_components
from logscope.llm.repeats import Grams

MARGIN = 10  # percent of a set that the first screen reads beyond the shortest safe prefix; the more, the fewer accidental partners
TRIE_ROWS = 256
FILTER_SLOTS = 1 << 22


def shingles(text: bytes, length: int) -> np.ndarray:
    """The sorted set of hashed word n-grams, A-Z in lower case; a shorter text is one n-gram, no words give an empty set."""
    words = hash_words(text.lower().split())
    size = min(length, len(words))
    return np.unique(mix(Grams(words).grow(size) + np.uint64(size)).view(np.int64)) if size else np.empty(0, np.int64)


def set_name(grams: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    return int(mix(grams.view(np.uint64)).sum(dtype=np.uint64).view(np.int64))


def describe_sets(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, key, n, set`` for every row: ``key`` is the hash of its text; ``set`` is NULL for an empty one."""
    def describe(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, length) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "key": frame["key"], "n": [len(s) for s in sets],
                                "set": pd.array([set_name(s) if len(s) else None for s in sets], "Int64")})

    return texts.withColumn("key", F.xxhash64("text")).mapInPandas(describe, "doc_id long, key long, n long, set long")


def prefixes(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``gram, set, n``: the elements at the front of each set in order of their hash. Linked sets have at least
    ``MARGIN`` percent of the smaller one in common there."""
    def fronts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 1000):
                sets = [s for s in (shingles(t, length) for t in frame["text"].iloc[part:part + 1000]) if len(s)]
                if sets:
                    sizes = np.array([len(s) for s in sets])
                    kept = (100 - percent) * sizes // 100 + (MARGIN * sizes + 99) // 100
                    yield pd.DataFrame({"gram": np.concatenate([s[:k] for s, k in zip(sets, kept)]) >> 16,
                                        "set": np.repeat([set_name(s) for s in sets], kept), "n": np.repeat(sizes, kept).astype(np.int32)})

    return texts.select("text").mapInPandas(fronts, "gram long, set long, n int")


def filter_slot(name: int) -> int:
    """The slot of a set in the fixed-size filter that spares most texts the way through a shuffle."""
    return name & (FILTER_SLOTS - 1)


def read_sets(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``set, grams`` for the ``wanted`` sets. At most ``FILTER_SLOTS`` small numbers reach the driver."""
    slots = wanted.select(F.col("set").bitwiseAND(F.lit(FILTER_SLOTS - 1)).alias("slot")).distinct().toPandas()["slot"]
    present = np.zeros(FILTER_SLOTS, bool)
    present[slots.to_numpy(np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast(present)

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            named = [(set_name(s), s) for s in (shingles(t, length) for t in frame["text"]) if len(s)]
            yield pd.DataFrame([x for x in named if shared.value[filter_slot(x[0])]], columns=["set", "grams"])

    return texts.select("text").mapInPandas(read, "set long, grams array<long>").join(wanted, "set", "left_semi").dropDuplicates(["set"])


def shared_elements(elements: DataFrame, percent: int) -> DataFrame:
    """The rows ``gram, set, n`` whose element another set of fitting size has, too."""
    def meet(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, linked = None, False  # the last row so far, and whether it fits the one before it
        for frame in frames:
            frame = pd.concat([last, frame], ignore_index=True) if last is not None else frame
            gram, name, size = (frame[c].to_numpy() for c in ("gram", "set", "n"))
            fresh = np.concatenate([[True], (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])])[:len(frame)]
            frame, gram, size = frame[fresh], gram[fresh], size[fresh].astype(np.int64)
            if len(frame):
                fits = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:])
                found = np.concatenate([[linked], fits]) | np.concatenate([fits, [False]])
                last, linked = frame.iloc[-1:], bool(found[-1])
                yield frame.iloc[:-1][found[:-1]]
        if linked:
            yield last

    return elements.repartition("gram").sortWithinPartitions("gram", "n", "set").mapInPandas(meet, "gram long, set long, n int")


def rarest_shared(shared: DataFrame, common: float) -> DataFrame:
    """Drop the most frequent shared elements of each set, in one global order. When linked sets have at
    least ``common`` of their size in common, dropping one less than that leaves every link an element."""
    counted = shared.join(shared.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")), "gram")
    rank = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("sets"), "gram"))
    spare = F.floor((F.col("n") * round(common * 10_000) + 9999) / 10_000) - 1
    return counted.withColumn("_rank", rank).filter(F.col("_rank") > spare).select("gram", "set", "n")


def overlaps_in_trie(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sorted ``sets`` overlap the sorted ``probe`` enough.

    The sets are visited in depth-first order of their trie: each goes on from the
    node where it leaves the one before, with the overlap counted up to there.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    found = np.zeros(len(sets), bool)
    before, counts, cut = np.empty(0, np.int64), np.zeros(1, np.int64), 0
    for i in order:
        own = sets[i]
        shorter = min(len(own), len(before))
        differs = np.flatnonzero(own[:shorter] != before[:shorter])
        depth = min(int(differs[0]) if len(differs) else shorter, len(counts) - 1)
        needed = -(-percent * (len(own) + len(probe)) // (100 + percent))
        path = [counts[:depth + 1]]
        overlap = int(counts[depth])
        while depth < len(own) and overlap + len(own) - depth >= needed:
            step = own[depth:depth + 64]
            at = np.minimum(np.searchsorted(probe, step), len(probe) - 1)
            path.append(overlap + np.cumsum(probe[at] == step))
            overlap, depth = int(path[-1][-1]), depth + len(step)
        before, counts = own, np.concatenate(path)
        found[i] = depth == len(own) and overlap >= needed
    return found


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that overlap enough. All partners of ``a`` are compared in tries of bounded size."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        probe = frame["probe"].notna().to_numpy()
        partners = frame[~probe]
        found = overlaps_in_trie(frame["probe"][probe].iloc[0], partners["grams"].tolist(), percent)
        return partners.loc[found, ["a", "b"]]

    pairs = pairs.join(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TRIE_ROWS).alias("parts")), "a")
    part = F.pmod(F.xxhash64("b"), F.col("parts")).cast("int")
    partners = pairs.select("a", part.alias("part"), "b").join(sets.select(F.col("set").alias("b"), "grams"), "b").select(
        "a", "part", "b", "grams", F.lit(None).cast("array<long>").alias("probe"))
    probes = pairs.select("a", part.alias("part")).distinct().join(sets.select(F.col("set").alias("a"), "grams"), "a").select(
        "a", "part", F.col("a").alias("b"), F.lit(None).cast("array<long>").alias("grams"), F.col("grams").alias("probe"))
    return partners.union(probes).groupBy("a", "part").applyInPandas(compare, "a long, b long")


def link_remaining(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets of different components, for ``gram, set, component``.

    Sets that meet by way of any shared elements form a circle. Each circle is cut into blocks, and blocks
    are compared with each other inside tasks: no list of pairs is ever made.
    """
    several = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("set").alias("b")).filter("low < high").select("gram", "b")
    meeting = placed.join(several, "gram").select(F.col("set").alias("a"), "b").distinct()
    circles = connected_components(meeting).select(F.col("node").alias("set"), F.col("component").alias("circle"))
    members = circles.join(placed.select("set", "component").distinct(), "set").join(sets, "set")
    blocks = circles.groupBy("circle").agg(F.ceil(F.count(F.lit(1)) / TRIE_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    members = members.join(blocks, "circle").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame["own"] == frame["own"].min()
        left = frame[first]
        right = frame[~first] if not first.all() else left
        grams, names, groups = (right[c].to_numpy() for c in ("grams", "set", "component"))
        sizes, found = np.array([len(g) for g in grams]), []
        for probe, name, group in zip(left["grams"], left["set"], left["component"]):
            fits = np.flatnonzero((groups != group) & (100 * sizes >= percent * len(probe)) & (percent * sizes <= 100 * len(probe)))
            linked = fits[overlaps_in_trie(probe, list(grams[fits]), percent)]
            found += [(name, other) for other in names[linked]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return members.groupBy("circle", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).applyInPandas(
        compare, "a long, b long").distinct()


def name_groups(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id, key, n, component`` for every row: the hash of its text, the size of its set and
    a name that linked sets share (NULL for an empty set)."""
    texts = text_bytes(docs)
    described = describe_sets(texts, length).checkpoint()
    screened = rarest_shared(shared_elements(prefixes(texts, length, percent), percent).checkpoint(), MARGIN * percent / 10_000)
    sets = read_sets(texts, screened.select("set").distinct().checkpoint(), length).checkpoint()
    free_shuffle_files(docs.sparkSession)

    # The few sets that are left are looked at whole, so that a passage they share no longer makes them partners.
    whole = sets.select(F.explode("grams").alias("gram"), "set", F.size("grams").alias("n"))
    shared = rarest_shared(shared_elements(whole, percent), percent / 100).checkpoint()

    # First every set meets two others for each shared element: enough to join up groups of copies.
    order = Window.partitionBy("gram").orderBy("n", "set")
    near = shared.select(F.col("set").alias("b"), "n", F.lag("set").over(order).alias("a1"), F.lag("n").over(order).alias("m1"),
                         F.first("set").over(order).alias("a2"), F.first("n").over(order).alias("m2")).select("b", "n", F.inline(F.array(
                             *[F.struct(F.col(f"a{i}").alias("a"), F.col(f"m{i}").alias("m")) for i in (1, 2)])))
    near = near.filter((100 * F.col("m") >= percent * F.col("n")) & (F.col("a") != F.col("b"))).select("a", "b").distinct()
    links = verified(near.checkpoint(), sets, percent).checkpoint()
    groups = connected_components(links)

    # Then whatever still shares an element without being in one group.
    placed = shared.join(groups, shared["set"] == groups["node"], "left").select(
        "gram", "set", F.coalesce("component", "set").alias("component")).checkpoint()
    groups = connected_components(links.union(link_remaining(placed, sets, percent)))

    return described.join(groups, described["set"] == groups["node"], "left").select(
        "doc_id", "key", "n", F.coalesce("component", "set").alias("component"))


def group_similar(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when their intersection is at least ``percent`` hundredths of
    their union; ``component_id`` is the smallest ``doc_id`` reachable by links. NULL and
    empty texts have no n-grams and link with nothing. Equal sets count as one. Other columns are ignored.
    """
    named = name_groups(docs, length, percent).checkpoint()
    firsts = named.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return named.join(firsts, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, length: int = 5, percent: int = 75) -> DataFrame:
    """One row of each group: one with the smallest id, with all its columns. Rows with the same id and
    text count as a group, too; other texts with that id are judged by themselves. Rows without an id stay."""
    rows = name_groups(docs, length, percent).filter("doc_id is not null").groupBy("doc_id", "key", "component").agg(
        F.count(F.lit(1)).alias("copies")).checkpoint()
    firsts = rows.filter("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    judged = rows.join(firsts, "component", "left").select(
        "doc_id", "key", "copies", F.coalesce(F.struct("doc_id", "key") == F.col("first"), F.lit(True)).alias("kept"))
    # Only rows that are there several times go through a shuffle with their texts.
    special = judged.filter("not kept or copies > 1").select(
        F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("kept").alias("_kept")).checkpoint()
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    same = (F.col("doc_id") == F.col("_id")) & (key == F.col("_key"))
    single = docs.join(special, same, "left_anti")
    several = docs.join(special.filter("_kept"), same).dropDuplicates(["_id", "_key"])
    return single.select(*docs.columns).unionByName(several.select(*docs.columns))
