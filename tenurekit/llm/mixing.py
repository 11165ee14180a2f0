"""Mixing sources to target weights by systematic sampling.

Every document has an expected number of copies.  The running sum of these
within its source, shifted by one random offset, crosses a whole number once for
each copy that is taken.  Documents are lined up by size, so that each source's
words come out close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A source gives at most so many times its own words.
MOST_REPEATS = 3
#: Weights of the sources in order, used again and again.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: shares of all words by weight, none above ``most`` times its source.

    Sources are ordered by code point, null last.  What a source can't take goes
    to the others by weight.  One row per source: the list of sources is assumed
    to fit one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"), (F.col("source_size") * most).cast("double").alias("bound"))
    # The sources that end at their bound are those with the smallest bound for their weight.
    by_ratio = Window.partitionBy(F.lit(0)).orderBy(F.col("bound") / F.col("weight"), F.encode("source", "utf-8"))
    everything = Window.partitionBy(F.lit(0))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighed.withColumn("level", level).withColumn("full", F.col("bound") <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("bound")).otherwise(common * F.col("weight")).alias("target"))


def systematic_copies(rows: DataFrame, expected: Column, seed: int = 7) -> DataFrame:
    """Add ``copies`` to ``rows(source, size, place, ...)``: how often each row is taken.

    ``expected``: each row's expected copies, 0 or more.  Rows are lined up by
    source, size and place in ranges, each stored with its number; the sums
    before a range come from one row per range and source.
    """
    counted = rows.withColumn("expected", F.round(expected * (1 << 32)).cast("decimal(38,0)"))  # whole numbers: sums don't depend on their order
    ranges = stored(counted.repartitionByRange(F.col("source").isNull(), "source", "size", "place").withColumn("range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("source", "range").agg(F.sum("expected").alias("own"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("size", "place")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 32))
    placed = ranges.withColumn("upto", F.sum("expected").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    end = F.col("before") + F.col("upto") + offset
    whole = lambda x: F.floor(x.cast("decimal(38,0)") / F.lit(1 << 32).cast("decimal(11,0)"))
    return placed.withColumn("copies", (whole(end) - whole(end - F.col("expected"))).cast("long")).drop("of", "at", "before", "upto", "range", "expected")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """How often each document is taken to bring its source to its target.

    Returns one row per input row: ``doc_id``, ``text_key`` (xxhash64 of the
    text), ``source``, ``size`` in words, ``source_size``, ``target`` and
    ``copies``.  Null texts have size 0, as have texts without words.  The same
    rows give the same result in every run.  A source without words has target 0
    and gives nothing.  An empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64(text).alias("text_key"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized.withColumn("place", F.xxhash64("doc_id", "text_key", F.lit(seed))), "sizes")
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "of")
    rows = sized.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of")  # a row for each source
    expected = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    return systematic_copies(rows, expected, seed).drop("place")


def taken_words(docs: DataFrame) -> DataFrame:
    """Words that the mix takes of each document."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated ones as often as they are taken, with all columns."""
    copies = mix_sources(docs).groupBy("doc_id", "text_key", "source").agg(F.sum("copies").alias("__copies"), F.count("*").alias("__rows"))
    found = copies.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("source").alias("__source"), "__copies", "__rows")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__key")) & F.col("source").cast("string").eqNullSafe(F.col("__source"))
    rows = docs.join(found.where("__copies > 0"), same)
    # Rows that repeat share their copies; the first ones take what doesn't divide.
    alike = Window.partitionBy("__id", "__key", "__source").orderBy(F.lit(0))
    nth = F.row_number().over(alike)
    own = F.floor(F.col("__copies") / F.col("__rows")) + (nth <= F.col("__copies") % F.col("__rows")).cast("int")
    return rows.withColumn("__own", own).withColumn("__nth", F.explode(F.sequence(F.lit(0), F.col("__own")))).where("__nth > 0").select(*(F.col(f"`{c}`") for c in docs.columns))
