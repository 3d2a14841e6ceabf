"""Exact quantiles per group, however large a group is.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, which fails for a group holding a large share of the data (a day of
one hot route). Here rows are counted per distinct value and per bucket of
nearby values. The bucket counts of a group are few; they tell which buckets
hold the wanted ranks. Only the values in those buckets are then put in order.
Everything is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per factor of e: neighbouring bucket limits lie 0.5% apart.
BUCKETS_PER_E = 200


def same_keys(keys: list[str], left: str, right: str) -> Column:
    """Join condition on ``keys`` of two aliased tables; NULL keys match each other."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def value_bucket(value: Column) -> Column:
    """A whole number that never falls when ``value`` rises, with at most some 300,000 different results."""
    size = F.log1p(F.abs(value) * 1e6)
    return F.floor(F.when(F.isnan(value) | (F.abs(value) > 1e300), F.lit(1e3)).otherwise(size) * F.when(value < 0, -BUCKETS_PER_E).otherwise(BUCKETS_PER_E))


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """One row per group with ``count`` of non-NULL values and one column per quantile.

    Results equal ``percentile(value, p)`` (position ``p x (n - 1)``, linear
    interpolation). A NULL key is its own group; groups without values give no row.
    """
    cells = (df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
             .agg(F.count(F.lit(1)).alias("_c")))
    return counted_quantiles(cells, keys, probs, names)


def counted_quantiles(cells: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """``group_quantiles`` of values already counted: one row of ``cells`` per group and distinct
    value ``_v``, with its count ``_c``."""
    def positions(n: Column) -> list[Column]:
        return [F.lit(float(p)) * (n - 1) for p in probs]

    cells = cells.withColumn("_b", value_bucket(F.col("_v")))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    start, end = F.col("_start"), F.col("_start") + F.col("_size")
    wanted = F.lit(False)
    for position in positions(F.col("_n")):
        wanted = wanted | ((start <= F.ceil(position)) & (end > F.floor(position)))
    # ``_skipped`` counts the values in unwanted buckets before a wanted one.
    buckets = (cells.groupBy(*keys, "_b").agg(F.sum("_c").alias("_size"))
               .select("*", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"), F.sum("_size").over(whole).alias("_n"))
               .withColumn("_wanted", wanted)
               .withColumn("_skipped", F.coalesce(F.sum(F.when(F.col("_wanted"), 0).otherwise(F.col("_size"))).over(before), F.lit(0)))
               .filter("_wanted"))
    run = whole.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = (cells.alias("c").join(buckets.alias("b"), same_keys([*keys, "_b"], "c", "b"))
               .select("c.*", "b._n", "b._skipped").withColumn("_end", F.col("_skipped") + F.sum("_c").over(run)))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_end") > rank, F.col("_v")))

    picked = ordered.groupBy(*keys).agg(
        F.max("_n").alias("count"),
        *[value_at(F.floor(p)).alias(f"_low{i}") for i, p in enumerate(positions(F.col("_n")))],
        *[value_at(F.ceil(p)).alias(f"_high{i}") for i, p in enumerate(positions(F.col("_n")))])

    def between(i: int, position: Column) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(position) - position) * low + (position - F.floor(position)) * high)

    return picked.select(*keys, "count", *[between(i, p).alias(names[i]) for i, p in enumerate(positions(F.col("count")))])
