"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are cut into shards of neighbouring ids. A shard has a vertical index: for each (position, turn),
the bitset of conversations with that turn there. Starting from all conversations, the bitset of a node is
intersected with the postings of its next turns; each result is a child. Nodes of different shards are the same
node when the digests of their paths are equal. Only one row per shard and node is moved for that.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NODE_SCHEMA = ("shard long, node int, parent int, last int, path binary, depth long, first long, members long, length long, "
               "inner boolean, ends binary")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path`` from rows ``conv_id, turn, role, text``: per conversation its turns in order, each as the
    digest of role and text and the text's length. NULL turns come first, equal ones in order of role and text;
    NULL roles and texts count as empty. Rows without ``conv_id`` are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    numbered = turns.select("conv_id", F.row_number().over(order).alias("place"),
                            F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("turn"), F.length("text").alias("length"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "turn", "length")))
    return numbered.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["turn"], x["length"])).alias("path"))


def restart_from_openings(paths: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Conversations that begin with the opening of the first id of their ``group``, as when many chats are
    continued from one template: fewer than ``most`` turns (by a hash of the id) are taken from there, and the
    conversation goes on with its own turns after as many. A first id that does not exist gives no turns."""
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    first = F.col("conv_id") - F.col("conv_id") % group
    openings = paths.filter(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("first"), F.slice("path", 1, most - 1).alias("opening"))
    opening = F.when(F.col("opening").isNull(), F.array().cast(paths.schema["path"].dataType)).otherwise(F.slice("opening", F.lit(1), F.col("taken")))
    return (paths.withColumn("first", first).withColumn("taken", taken.cast("int")).join(openings, "first", "left")
            .select("conv_id", F.concat(opening, F.slice("path", F.col("taken") + 1, F.size("path"))).alias("path")))


def walk(ids: Sequence[int], turns: Sequence[Sequence[str]], lengths: Sequence[Sequence[int]]) -> Iterator[tuple]:
    """The nodes of one shard, each before its children: parent's number, path digest, depth, smallest member,
    members, length of the last text, whether it has children, and the ids that end there. ``ids`` ascend."""
    postings = defaultdict(int)
    for number, path in enumerate(turns):
        for place in enumerate(path):
            postings[place] |= 1 << number
    stack = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    node = 0
    while stack:
        members, depth, path, parent, length = stack.pop()
        left, ends, children = members, [], []
        while left:
            lowest = (left & -left).bit_length() - 1
            if len(turns[lowest]) == depth:
                ends.append(ids[lowest])
                left &= left - 1
                continue
            turn = turns[lowest][depth]
            child = members & postings[depth, turn]
            left &= ~child
            children.append((child, depth + 1, hashlib.md5(path + bytes.fromhex(turn)).digest(), node, lengths[lowest][depth]))
        yield parent, path, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), length, bool(children), np.array(ends, "<i8").tobytes()
        stack.extend(reversed(children))
        node += 1


def _shard_nodes(frames: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The nodes of every ``size`` conversations that follow each other, with the number after the last one below them."""
    for frame in frames:
        for start in range(0, len(frame), size):
            part = frame.iloc[start:start + size]
            ids = [int(i) for i in part["conv_id"]]
            nodes = pd.DataFrame(walk(ids, part["turns"].tolist(), part["lengths"].tolist()),
                                 columns=["parent", "path", "depth", "first", "members", "length", "inner", "ends"])
            parents, below = nodes["parent"].to_numpy(), np.ones(len(nodes), np.int64)
            for node in range(len(nodes) - 1, 0, -1):
                below[parents[node]] += below[node]
            yield nodes.assign(shard=ids[0], node=range(len(nodes)), last=np.arange(len(nodes)) + below)


def _sum_subtrees(frame: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to its nodes: children, leaves and saved characters of the nodes whose smallest member it
    holds. Every node is counted by exactly one shard, which also has all nodes above it."""
    frame = frame.sort_values("node", ignore_index=True)
    own, parent, last = (frame[c].to_numpy() for c in ("own", "parent", "last"))
    below = own & (parent >= 0)
    sums = {name: np.concatenate([[0], np.where(own, frame[name], 0).cumsum()]) for name in ("leaf", "saved")}
    return pd.DataFrame({
        "path": frame["path"], "n_children": np.bincount(parent[below], minlength=len(frame)),
        "n_leaves": sums["leaf"][last] - sums["leaf"][:-1], "saved_tokens": sums["saved"][last] - sums["saved"][:-1],
        "parent_conv_id": pd.Series(frame["conv_id"].to_numpy()[parent], dtype="Int64").where(below)})


def _digest_ends(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of all ids that end at a node, joined by commas. Rows come sorted, and only one digest is held."""
    path, digest = None, None
    for frame in frames:
        done = []
        for key, ends in zip(frame["path"], frame["ends"]):
            ids = ",".join(map(str, np.frombuffer(ends, "<i8").tolist())).encode()
            if digest is not None and key == path:
                digest.update(b"," + ids)
                continue
            if digest is not None:
                done.append((path, digest.hexdigest()))
            path, digest = key, hashlib.sha256(ids)
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(path, digest.hexdigest())], columns=["path", "ends_sha256"])


def prefix_trie(paths: DataFrame, shard: int = 1024) -> DataFrame:
    """One row per distinct opening of the conversations ``conv_id, path``, the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``parent_conv_id`` that of the opening one turn shorter.
    ``n_convs`` start so and ``n_children`` different turns follow. ``n_leaves`` openings below (or it itself)
    are not continued. ``saved_tokens`` are the characters of last texts, over the opening and all below it, that
    need not be stored again for every conversation after the first. ``ends_sha256`` is the digest of the ids that end there.
    Conversations without turns end at the empty opening. No conversations: no rows. Ids must be distinct.
    ``shard`` is the number of conversations in a bitset.
    """
    turns, lengths = F.transform("path", lambda x: x["turn"]), F.transform("path", lambda x: x["length"])
    nodes = (paths.select("conv_id", turns.alias("turns"), lengths.alias("lengths")).repartitionByRange("conv_id").sortWithinPartitions("conv_id")
             .mapInPandas(lambda frames: _shard_nodes(frames, shard), NODE_SCHEMA).checkpoint())
    merged = nodes.groupBy("path").agg(F.min("first").alias("conv_id"), F.sum("members").alias("n_convs"), F.max("depth").alias("depth"),
                                       (~F.max("inner")).alias("leaf"), ((F.sum("members") - 1) * F.max("length")).alias("saved"))
    joined = nodes.drop("depth", "ends").join(merged, "path").withColumn("own", F.col("first") == F.col("conv_id"))
    sums = (joined.select("shard", "node", "parent", "last", "path", "conv_id", "leaf", "saved", "own").groupBy("shard")
            .applyInPandas(_sum_subtrees, "path binary, n_children long, n_leaves long, saved_tokens long, parent_conv_id long")
            .groupBy("path").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("parent_conv_id").alias("parent_conv_id")))
    ends = (nodes.filter(F.length("ends") > 0).select("path", "first", "ends").repartition("path").sortWithinPartitions("path", "first")
            .mapInPandas(_digest_ends, "path binary, ends_sha256 string"))
    nothing: Column = F.lit(hashlib.sha256(b"").hexdigest())
    return merged.join(sums, "path").join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
