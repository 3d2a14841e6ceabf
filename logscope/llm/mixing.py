"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

A source's words are brought to its target by whole copies of its documents
plus a sample. The sample ranks documents by random odds divided by their
inclusion odds and takes them in that order until the missing words are there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import word_count

RANK_BUCKETS = 4096


def fill(rows: DataFrame, keys: list[str], total: str, weight: str, cap: str, out: str) -> DataFrame:
    """Share ``total`` among the rows of each key by ``weight``; no row gets more than its
    ``cap``, and what it leaves is shared again among the others.

    The level L with sum(min(cap, L * weight)) = total is the largest of those
    that hold when the first rows, by cap per weight, are full.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(cap) / F.col(weight), weight)
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    unfilled = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = rows.withColumn("_level", (F.col(total) - full) / unfilled)
    level = F.greatest(F.max("_level").over(Window.partitionBy(*keys)), F.lit(0.0))
    return levels.withColumn(out, F.least(F.col(cap), level * F.col(weight))).drop("_level")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """``_key, source_size, target`` per source: sources in order of ``_key`` take the weights
    in turn and share the words of the whole corpus."""
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(everything.orderBy("_key")) - 1) % len(weights) + 1
    sources = sizes.groupBy("_key").agg(F.sum("size").alias("source_size")).select(
        "_key", "source_size", F.lit(0).alias("_all"), F.sum("source_size").over(everything).cast("double").alias("_total"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("_weight"),
        (F.col("source_size") * float(max_copies)).alias("_cap"))
    return fill(sources, ["_all"], "_total", "_weight", "_cap", "target").select("_key", "source_size", "target")


def _class_copies(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Per source and length class: certain whole copies, the chance of one more, and the words the source still misses.

    Expected copies fall by an eighth power of two per doubling of length, so
    that a few very long texts do not make up a source.
    """
    classes = sizes.filter("size > 0").groupBy("_key", "_class").agg(F.sum("size").cast("double").alias("_words"))
    classes = classes.join(targets, "_key").withColumn("_cap", F.col("_words") * max_copies).withColumn(
        "_weight", F.col("_words") * F.pow(F.lit(2.0), -F.col("_class") / 8))
    expected = F.col("_share") / F.col("_words")
    classes = (fill(classes, ["_key"], "target", "_weight", "_cap", "_share")
               .withColumn("_whole", F.floor(expected + 1e-9))
               .withColumn("_chance", F.greatest(expected - F.col("_whole"), F.lit(0.0))))
    missing = F.col("target") - F.sum(F.col("_words") * F.col("_whole")).over(Window.partitionBy("_key"))
    return classes.select("_key", "_class", "_whole", "_chance", missing.alias("_missing"))


def _uniform(*columns: Column) -> Column:
    """A repeatable number strictly between 0 and 1 for a row."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12).cast("double") + 0.5) / float(1 << 52)


def _sample(rows: DataFrame) -> DataFrame:
    """Mark ``_extra`` (0 or 1) by Pareto order until the missing words are reached, never beyond.

    Words are first summed by rank bucket and only then row by row inside each
    bucket, so a source with a large share of all rows is spread over tasks.
    """
    odds = (F.col("_draw") / (1 - F.col("_draw"))) / (F.col("_chance") / (1 - F.col("_chance")))
    rows = rows.withColumn("_odds", F.when(F.col("_chance") > 0, odds)).withColumn(
        "_bucket", F.coalesce(F.floor(F.col("_odds") / (1 + F.col("_odds")) * RANK_BUCKETS), F.lit(RANK_BUCKETS + 1)))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("_key", "_bucket").agg(F.sum("size").alias("_sum")).select(
        "_key", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_key", "_bucket").orderBy("_odds", "_row").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_before") + F.sum("size").over(inside)
    return rows.join(buckets, ["_key", "_bucket"]).withColumn(
        "_extra", ((F.col("_chance") > 0) & (reached <= F.col("_missing"))).cast("int"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_copies: int = 3, seed: int = 7) -> DataFrame:
    """``row, doc_id, size, source_size, target, copies, taken`` for every input row.

    ``taken`` is ``size`` times ``copies``, at most ``max_copies``. After the
    sample, one more document ends each source: the one whose size is closest
    to the words still missing, if it brings the source nearer to its target.

    NULL and empty texts have size 0 and no copies; NULL sources form one source,
    the last in order; repeated rows are documents of their own; an empty table
    gives no rows; other columns are ignored. Reruns on the same table agree.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    # The sizes are kept once: every later step works on these narrow rows and not on the texts.
    sizes = docs.select(
        "doc_id", key.alias("_key"), word_count(F.col("text")).alias("size"),
        _uniform(F.col("doc_id"), F.col("text"), F.lit(seed)).alias("_draw"), F.monotonically_increasing_id().alias("_row"),
    ).withColumn("_class", F.floor(F.log2(F.greatest("size", F.lit(1)).cast("double"))).cast("int")).checkpoint()
    targets = source_targets(sizes, weights, max_copies)
    rows = _sample(sizes.filter("size > 0").join(_class_copies(sizes, targets, max_copies), ["_key", "_class"]))

    gaps = rows.groupBy("_key").agg((F.first("_missing") - F.sum(F.col("size") * F.col("_extra"))).alias("_gap"))
    off = F.abs(F.col("_gap") - F.col("size"))
    last = (rows.join(gaps, "_key").filter((F.col("_extra") == 0) & (F.col("_whole") < max_copies) & (off < F.col("_gap")))
            .groupBy("_key").agg(F.min(F.struct(off.alias("off"), "_draw", "_row")).alias("_last"))
            .select("_key", F.col("_last._row").alias("_last_row")))
    copies = F.col("_whole") + F.col("_extra") + F.coalesce((F.col("_row") == F.col("_last_row")).cast("int"), F.lit(0))
    chosen = rows.join(last, "_key", "left").select("_row", copies.cast("int").alias("copies"))
    return (sizes.join(targets, "_key").join(chosen, "_row", "left")
            .select(F.col("_row").alias("row"), "doc_id", "size", "source_size", "target",
                    F.coalesce("copies", F.lit(0)).alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def repeat_to_targets(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``mix_sources`` takes it, with all its columns.

    Documents without words are left out. Rows that share a ``doc_id`` are repeated as often as the first of them.
    """
    copies = mix_sources(docs, **options).filter("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"])).select(
        *[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy")).drop("_copy")
