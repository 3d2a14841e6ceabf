"""How far the vocabularies of a language's sources lie apart.

Equal texts of a language are collapsed into one row that remembers how often each source holds it. Every
distinct text is cut into terms once, and its counts are weighted by those multiplicities. Sources are then
compared pair by pair from the terms they do hold; terms that a source lacks all have the same share and are
never listed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.llm.common import LOWER, UPPER

# Terms are runs of ASCII letters and of characters beyond ASCII: all other bytes separate them.
TO_TERMS = bytes(c if c > 127 or chr(c) in LOWER else ord(chr(c).lower()) if chr(c) in UPPER else 32 for c in range(256))
# What one task holds before it passes its counts on, in (language, source, term) entries.
MAX_HELD = 400_000
COUNT_SCHEMA = "lang string, source string, term string, n long, texts long"
PARTS_PER_ONE = 1_000_000_000


def collapse_texts(docs: DataFrame) -> DataFrame:
    """``lang, text, sources`` for each distinct text of a language; ``sources`` lists ``source`` and ``copies``.

    Copies are counted by the text's digest, so only one copy per task of each text is moved.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn(
        "digest", F.sha2("text", 256))
    copies = (texts.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    return texts.select("lang", "digest", "text").dropDuplicates(["lang", "digest"]).join(copies, ["lang", "digest"]).select(
        "lang", "text", "sources")


def count_terms(collapsed: DataFrame) -> DataFrame:
    """``lang, source, term, n, texts``: occurrences of each term and documents holding it, copies included.

    Every source of a language also has a row with an empty term, so that sources without terms are known.
    """
    def rows_of(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source, copies), (found, texts) in held.items():
            terms = pa.array(found.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)).cast(pa.string()), pa.repeat(source, len(found)).cast(pa.string()), terms,
                 pa.array([n * copies for n in found.values()], pa.int64()),
                 pa.array([texts[t] * copies for t in found], pa.int64())], ["lang", "source", "term", "n", "texts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter({b"": 0}), Counter())), 0
        for batch in batches:
            for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"], batch["sources"].to_pylist()):
                terms = text.as_py().translate(TO_TERMS).split()
                for entry in sources:
                    found, texts = held[lang, entry["source"], entry["copies"]]
                    size -= len(found)
                    found.update(terms)
                    texts.update(set(terms))
                    size += len(found)
                if size > MAX_HELD:
                    yield from rows_of(held)
                    held.clear()
                    size = 0
        yield from rows_of(held)

    parts = collapsed.select("lang", F.col("text").cast("binary").alias("text"), "sources").mapInArrow(count, COUNT_SCHEMA)
    # Each task has added up its terms, so the rows of a frequent term are few, and one shuffle serves all later grouping by term.
    parts = parts.repartition("lang", "term")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: Column, total: Column) -> Column:
    """The smoothed share of a term in parts per billion, in whole numbers of any size."""
    return F.lit(1) + F.call_function("div", (n + 5).cast("decimal(20,0)") * F.lit(PARTS_PER_ONE).cast("decimal(10,0)"), total.cast("decimal(38,0)"))


def audit_sources(docs: DataFrame, min_texts: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs``.

    Part ``pair`` has the distance to each other source of the language, farthest first: the differences of
    smoothed term shares, in parts per billion, summed over the terms found in ``min_texts`` documents of the
    language or more. Part ``term`` has up to ``top_terms`` terms that the source uses most above the language's share.
    NULL language, source and text count as empty ones; a source without any such term still has its pairs, and
    without documents there are no rows. Repeated rows count each time, other columns are ignored.
    """
    # One row per term of a language, with an entry for each source that holds it.
    terms = (count_terms(collapse_texts(docs)).groupBy("lang", "term")
             .agg(F.collect_list(F.struct("source", "n")).alias("held"), F.sum("texts").alias("texts"))
             .filter((F.col("term") == "") | (F.col("texts") >= min_texts)).checkpoint())
    kept = terms.filter("term <> ''")
    listed = kept.select("lang", "term", F.inline("held"))

    # One row per language: its number of terms, and each source's total with the share of a term it lacks.
    sizes = listed.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_held"))
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    groups = (terms.filter("term = ''").select("lang", F.inline("held")).select("lang", "source")
              .join(sizes, ["lang", "source"], "left").join(n_terms, "lang", "left").fillna(0, ["total", "n_held", "n_terms"])
              .withColumn("smoothed", F.col("total") + 5 * F.col("n_terms"))
              .withColumn("lacking", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("smoothed"))).otherwise(0)).checkpoint())
    langs = groups.groupBy("lang").agg((F.sum("total") + 5 * F.max("n_terms")).alias("lang_smoothed"))

    shares = (kept.select("lang", "term", F.aggregate("held", F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("lang_n"), F.inline("held"))
              .join(groups.select("lang", "source", "smoothed", "lacking"), ["lang", "source"])
              .withColumn("share", _share(F.col("n"), F.col("smoothed"))))
    above = (shares.join(langs, "lang").withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_smoothed")))
             .filter((F.col("value") > 0) & (F.col("n") > 0)).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    # Distance = what either source's terms differ from the other's lacking share, plus the terms both lack,
    # put right for terms that both hold.
    one, two = (groups.select("lang", *[F.col(c).alias(f"{c}_{i}") for c in ("source", "n_held", "lacking")], *more)
                for i, more in ((1, ["n_terms"]), (2, [])))
    pairs = one.join(two, "lang").filter("source_1 <> source_2")
    by_share = shares.groupBy("lang", F.col("source").alias("source_1"), "share").agg(F.count(F.lit(1)).alias("terms"))
    alone = (by_share.join(two, "lang").groupBy("lang", "source_1", "source_2")
             .agg(F.sum(F.col("terms") * F.abs(F.col("share") - F.col("lacking_2"))).alias("alone")))
    sides = F.transform("shares", lambda a: F.struct(a["source"].alias("source_1"), F.transform(F.filter("shares", lambda b: b["source"] > a["source"]), lambda b: F.struct(
        b["source"].alias("source_2"), (F.abs(a["share"] - b["share"]) - F.abs(a["share"] - b["lacking"]) - F.abs(b["share"] - a["lacking"])
                                        + F.abs(a["lacking"] - b["lacking"])).alias("both"))).alias("others")))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "lacking")).alias("shares"))
            .select("lang", F.inline(sides)).select("lang", "source_1", F.inline("others"))
            .groupBy("lang", "source_1", "source_2").agg(F.sum("both").alias("both")))
    key = ["lang", "source_1", "source_2"]
    turned = [F.col("lang"), F.col("source_2").alias("source_1"), F.col("source_1").alias("source_2")]
    parts = (pairs.select(*key, ((F.col("n_terms") - F.col("n_held_1") - F.col("n_held_2")) * F.abs(F.col("lacking_1") - F.col("lacking_2"))).alias("value"))
             .unionByName(alone.filter("source_1 <> source_2").select(*key, F.col("alone").alias("value")))
             .unionByName(alone.filter("source_1 <> source_2").select(*turned, F.col("alone").alias("value")))
             .unionByName(both.select(*key, F.col("both").alias("value"))).unionByName(both.select(*turned, F.col("both").alias("value"))))
    apart = parts.groupBy(*key).agg(F.sum("value").alias("value")).select(
        "lang", F.col("source_1").alias("source"), F.lit("pair").alias("part"), F.col("source_2").alias("item"), "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return apart.withColumn("rank", place).unionByName(above.withColumn("rank", place).filter(F.col("rank") <= top_terms))
