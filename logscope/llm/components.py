"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.common import free_shuffle_files

EDGES_PER_TASK = 1 << 20


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges, and the smallest node that these edges connect it with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        sides = root[left], root[right]
        apart = sides[0] != sides[1]
        if not apart.any():
            return nodes, nodes[root]
        left, right = left[apart], right[apart]
        np.minimum.at(root, np.maximum(*sides)[apart], np.minimum(*sides)[apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def _join_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stars ``a, b`` for the edges of one task, made from bounded numbers of edges at a time."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= 2 * EDGES_PER_TASK:
            edges = pd.concat(held)
            yield pd.DataFrame(dict(zip("ab", star_forest(edges["a"].to_numpy(), edges["b"].to_numpy()))))
            held = []
    if held:
        edges = pd.concat(held)
        yield pd.DataFrame(dict(zip("ab", star_forest(edges["a"].to_numpy(), edges["b"].to_numpy()))))


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them. With ``larger_only`` these are the
    neighbours above the node itself, otherwise the node and those below it."""
    if larger_only:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = sides.join(lowest, "a")
    if larger_only:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = linked.select("a", F.col("low").alias("b")).union(linked.select(F.col("b").alias("a"), F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (long): the smallest node reachable from it.

    Each round first joins up the edges inside tasks of bounded size. Nodes that then belong to different stars
    in different tasks connect those stars: two kinds of star contraction, whose rounds grow with the logarithm
    of the component size, bring them together for the next round. Rounds are kept in the checkpoint folder.
    """
    edges = edges.filter("a <> b").select("a", "b").checkpoint()
    while True:
        tasks = edges.count() // EDGES_PER_TASK + 1
        stars = edges.coalesce(tasks).mapInPandas(_join_up, "a long, b long")
        nodes = stars.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).checkpoint()
        if nodes.filter("low < high").isEmpty():
            return nodes.select(F.col("a").alias("node"), F.col("low").alias("component"))
        edges = _stars(_stars(stars.filter("a <> b"), True), False).checkpoint()
        free_shuffle_files(edges.sparkSession)
