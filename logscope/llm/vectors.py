"""Near-duplicate vectors by PCA-ordered tiled comparison.

Vectors are turned so that the directions of most variance come first. Only
vectors that lie close in the leading directions meet in a tile. A tile adds up
products from the front and drops vectors as soon as the lengths of the remaining
parts show that no cosine with them can reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.llm.components import connected_components

TILE_ROWS = 2048
STEPS = (8, 24)  # leading dimensions after which hopeless vectors are dropped


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def unit_vector(vectors: pd.Series) -> pd.Series:
    """Each vector divided by its length, in double precision; NULL if it is empty, zero, or holds NULL or non-finite numbers."""
    def unit(vector: np.ndarray | None) -> np.ndarray | None:
        values = np.asarray(() if vector is None else vector, float)
        top = np.abs(values).max(initial=0.0)
        if not 0 < top < np.inf:
            return None
        scaled = values / top  # large and tiny numbers must not overflow when squared
        return scaled / np.sqrt(np.square(scaled).sum())

    return pd.Series([unit(v) for v in vectors], dtype=object)


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """All axes of the vectors' second moments, the one of most variance first, from all rows."""
    def moments(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions, dimensions))
        for frame in frames:
            if len(frame):
                rows = np.stack(frame["unit"])
                total += rows.T @ rows
        yield pd.DataFrame({"cell": np.arange(dimensions ** 2), "value": total.ravel()})

    cells = vectors.select("unit").mapInPandas(moments, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return np.linalg.eigh(cells.sort_values("cell")["value"].to_numpy().reshape(dimensions, dimensions))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the pairs whose product reaches the threshold, for unit vectors in order of variance."""
    rows, columns, total, done = np.arange(len(left)), np.arange(len(right)), 0.0, 0
    for upto in (*[s for s in STEPS if s < left.shape[1]], left.shape[1]):
        total = total + left[rows, done:upto] @ right[columns, done:upto].T
        rest = [np.sqrt((side[:, upto:] ** 2).sum(1)) for side in (left[rows], right[columns])]
        possible = total + np.outer(*rest) >= threshold - (1e-12 if upto < left.shape[1] else 0)
        keep = possible.any(1), possible.any(0)
        rows, columns, total, done = rows[keep[0]], columns[keep[1]], total[np.ix_(*keep)], upto
    links = np.zeros((len(left), len(right)), bool)
    links[np.ix_(rows, columns)] = total >= threshold
    return links


def roots(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    found = np.full(len(links), -1)
    for start in range(len(links)):
        waiting = [start] if found[start] < 0 else []
        found[waiting] = start
        while waiting:
            fresh = np.flatnonzero(links[waiting.pop()] & (found < 0))
            found[fresh] = start
            waiting.extend(fresh)
    return found


def _compare_tile(threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        turned, copies, key = np.stack(tile["turned"]), tile["copies"].to_numpy(), tile["key"].to_numpy()
        second = tile["second"].to_numpy()
        if tile["alone"].iloc[0]:
            links = linked_pairs(turned, turned, threshold)
            links |= links.T
            np.fill_diagonal(links, False)
        else:
            links = np.zeros((len(tile), len(tile)), bool)
            links[np.ix_(~second, second)] = linked_pairs(turned[~second], turned[second], threshold)
            links |= links.T
        linked = links.any(1)
        return pd.DataFrame({"key": key, "root": key[roots(links)], "n": links @ copies})[linked]
    return compare


def link_vectors(table: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding",
                 group_column: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: how many other rows with the same label have
    a cosine of at least ``threshold`` with it, and the smallest id reachable by such links.

    Rows whose label is NULL, or whose vector is NULL, empty, zero or holds NULL or
    non-finite numbers, link with nothing; so do vectors of different lengths. Equal vectors are compared once and counted as often
    as they occur. Repeated ids are rows of their own. An empty table gives no rows; other columns are ignored.
    """
    rows = table.select(F.col(id_column).alias("id"), F.col(group_column).alias("label"), unit_vector(F.col(vector_column).cast("array<double>")).alias("unit"))
    usable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "unit"))).checkpoint()
    distinct = rows.filter("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")).checkpoint()
    links = None
    for (dimensions,) in distinct.select(F.size("unit")).distinct().collect():
        found = _tile_links(distinct.filter(F.size("unit") == dimensions), dimensions, threshold)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    groups = (distinct.join(counts, "key", "left").join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(firsts, "component").select("key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(groups, "key", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _tile_links(distinct: DataFrame, dimensions: int, threshold: float) -> DataFrame:
    """Partial link counts and one spanning link per vector and tile (``key, root, n``).

    Linked unit vectors are at most ``reach`` apart, in every direction too. Cells of that
    width over the two leading directions therefore only meet their neighbours.
    A full cell is cut into parts, so that no tile holds more than a few thousand vectors.
    """
    axes, reach = principal_axes(distinct, dimensions), float(np.sqrt(max(2 - 2 * threshold, 1e-6)))

    def turn(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                turned = np.stack(frame["unit"]) @ axes
                cells = np.floor(np.pad(turned, ((0, 0), (0, 1)))[:, :2] / (reach * (1 + 1e-9))).astype(int)
                yield pd.DataFrame({"key": frame["key"], "label": frame["label"], "copies": frame["copies"], "turned": list(turned),
                                    "x": cells[:, 0], "y": cells[:, 1]})

    label = distinct.schema["label"].dataType.simpleString()
    vectors = distinct.select("key", "label", "copies", "unit").mapInPandas(
        turn, f"key long, label {label}, copies long, turned array<double>, x int, y int").checkpoint()
    cells = vectors.groupBy("label", "x", "y").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    near = cells.select("label", "x", "y", "parts", F.explode(steps).alias("_")).select("label", "x", "y", "parts", "_.*")
    other = cells.select("label", (F.col("x")).alias("ox"), F.col("y").alias("oy"), F.col("parts").alias("other_parts"))
    near = near.join(other.withColumnRenamed("label", "ol"), (F.col("label") == F.col("ol")) & (F.col("x") + F.col("dx") == F.col("ox"))
                     & (F.col("y") + F.col("dy") == F.col("oy"))).drop("ol")
    same = (F.col("dx") == 0) & (F.col("dy") == 0)
    tiles = (near.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
             .filter(~same | (F.col("part") <= F.col("other"))).withColumn("alone", same & (F.col("part") == F.col("other")))
             .withColumn("tile", F.xxhash64("label", "x", "y", "dx", "dy", "part", "other")))
    first = tiles.select("label", "x", "y", "part", "tile", "alone", F.lit(False).alias("second"))
    second = tiles.filter("not alone").select("label", F.col("ox").alias("x"), F.col("oy").alias("y"), F.col("other").alias("part"), "tile",
                                              "alone", F.lit(True).alias("second"))
    placed = vectors.join(cells, ["label", "x", "y"]).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    return (placed.join(first.union(second), ["label", "x", "y", "part"])
            .select("tile", "alone", "second", "key", "copies", "turned")
            .groupBy("tile").applyInPandas(_compare_tile(threshold), "key long, root long, n long"))
