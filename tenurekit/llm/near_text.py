"""Near-duplicate texts: documents whose sets of word n-grams have a high Jaccard similarity.

Only n-grams among a document's rarest few are used to find partners (prefix
filter); length, position and suffix filters drop most of what is left, and
every remaining pair is compared once on its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tenurekit.llm.common import connected_components, hash_words, mix, slices, stored, word_codes

#: Most common words whose counts every task gets (16 bytes each); all others count as rare.
#: Only the order of n-grams, hence speed, depends on it.
COMMON_WORDS = 50_000
#: Bits of the filter that says whose texts take part in a comparison (4 MB).
FILTER_BITS = 1 << 25
#: Cells of the coarse histogram behind the suffix filter.
CELLS = 128


def _common_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and counts of the most common words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            words, codes, _ = word_codes(texts)
            n = np.bincount(codes, minlength=len(words))
            often = np.flatnonzero(n > 1)  # the others can't be common
            yield pa.RecordBatch.from_arrays([pa.array(hash_words([words[i] for i in often]).view(np.int64)), pa.array(n[often])], ["word", "n"])

    top = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas().sort_values("word", key=lambda x: x.to_numpy().view(np.uint64))
    return rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)


def gram_sets(texts: list[bytes], size: int, common: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct word n-grams as ascending 63-bit numbers, rarest first.

    The top six bits grow with the count of an n-gram's least common word, which
    bounds how often the n-gram itself can occur outside copies; the others are
    its hash.  Fewer words than ``size`` make one n-gram of all of them.
    """
    words, codes, offsets = word_codes(texts)
    if not words:
        return [np.empty(0, np.int64) for _ in texts]
    hashes = hash_words(words)
    level = np.zeros(len(words), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        level = np.where(common[at] == hashes, np.minimum(63, 2 * np.log2(counts[at] + 1)).astype(np.int64), 0)
    hashes, level, n = hashes[codes], level[codes], max(0, len(codes) - size + 1)
    grams = mix(*(hashes[k : k + n] for k in range(size)))
    least = np.minimum.reduce([level[k : k + n] for k in range(size)])
    ranked = (least << 57) | (grams >> np.uint64(7)).astype(np.int64)
    out = []
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= size:
            out.append(np.unique(ranked[a : b - size + 1]))
        elif b > a:
            short = mix(*(hashes[k : k + 1] for k in range(a, b)))
            out.append((level[a:b].min(keepdims=True) << 57) | (short >> np.uint64(7)).astype(np.int64))
        else:
            out.append(np.empty(0, np.int64))
    return out


def _set_key(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(np.bitwise_xor.reduce(mix(grams.view(np.uint64))) ^ mix(np.array([len(grams)], np.uint64))[0]) - (1 << 63) if len(grams) else 0


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values) if values else [], kind))


def near_duplicates(docs: DataFrame, size: int = 5, similarity: tuple[int, int] = (4, 5), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-duplicate documents, linked where the Jaccard similarity is at least ``similarity``.

    Returns one row per input row: the id, ``n_shingles`` (distinct n-grams),
    ``component_id`` (smallest id reachable by links, itself included),
    ``set_key`` (equal for equal n-gram sets), ``component_key`` (equal within a
    component) and ``text_key`` (xxhash64 of the text).  Texts without words, null ones included, have no
    n-grams and are linked with nothing: their component is their own id.
    Rows with equal sets, such as repeated rows, are one node of the graph, so a
    large group of copies costs no pairs.  Null ids count only where no other
    row of the component has an id.  An empty table gives an empty result.

    Pairs are sought in two passes: first each n-gram's documents are compared
    with the one that has the fewest rare n-grams, which joins groups of near
    copies; then with each other, where they are still in different components.
    """
    num, den = similarity
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    shared = spark.sparkContext.broadcast(_common_words(docs))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            sets = gram_sets(texts, size, *shared.value)
            n = np.array([len(s) for s in sets], np.int64)
            rare = [s[: len(s) + (-num * len(s) // den) + 1] if len(s) else s for s in sets]  # any partner shares one of these
            cells = [np.minimum(np.bincount(s & CELLS - 1, minlength=CELLS), 127).astype(np.int8) for s in sets]  # cutting counts never adds to a difference
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), pa.array(n), pa.array([_set_key(s) for s in sets], pa.int64()), _lists(rare, pa.int64()), _lists(cells, pa.int8())], ["id", "text_key", "n", "key", "rare", "cells"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.mapInArrow(prefixes, f"id {kind}, text_key long, n long, key long, rare array<long>, cells array<tinyint>"), "sets")
    nodes = stored(rows.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("text_key").alias("text_key"), F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("cells").alias("cells")), "nodes")

    # The set whose rarest n-grams are the most common leads wherever it occurs, so near copies share one leader.
    central = (1 << 23) - 1 - F.shiftright(F.element_at("rare", -1), 40)
    order = central * (1 << 40) + F.col("key").bitwiseAND((1 << 40) - 1)
    spots = nodes.select("key", "n", order.alias("order"), F.posexplode("rare").alias("pos", "gram"))
    lists = spots.groupBy("gram").agg(F.count("*").alias("docs"), F.min("order").alias("first")).where("docs > 1").drop("docs")
    spots = stored(spots.join(lists, "gram").select("gram", "key", "n", "pos", (F.col("order") == F.col("first")).alias("lead")), "spots")

    def whole_sets(pairs: DataFrame) -> DataFrame:
        """``(key, grams)`` of the texts in pairs(at, bt), made from the texts again: only these sets are ever shuffled."""
        wanted = spark.sparkContext.broadcast(_filter_of(pairs.select(F.explode(F.array("at", "bt")).alias("key"))))

        def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.frombuffer(wanted.value, np.uint8)
            for _, texts in slices((batch.filter(pa.array(_in_filter(bits, batch.column("text_key").to_numpy()))) for batch in batches), "text"):
                sets = gram_sets(texts, size, *shared.value)
                yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()), _lists(sets, pa.int64())], ["key", "grams"])

        return docs.select("text", "text_key").mapInArrow(whole, "key long, grams array<long>").groupBy("key").agg(F.first("grams").alias("grams"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs(a, b), those whose whole sets are similar enough."""
        cells = nodes.select("key", "n", "cells", "text_key")
        pairs = pairs.join(cells.toDF("a", "xn", "xc", "at"), "a").join(cells.toDF("b", "yn", "yc", "bt"), "b")
        pairs = stored(pairs.where(_may_share(num, den, "xc", "yc")).select("a", "b", "at", "bt"), "pairs")
        sets = whole_sets(pairs)
        return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(_similar(num, den)("x", "y")).select("a", "b")

    compared = _pairs(spots.where(~F.col("lead")), spots.where("lead"), num, den)
    compared = stored(compared.distinct(), "compared")
    links = stored(linked(compared), "links")
    known = connected_components(links)

    rest = spots.where(~F.col("lead")).join(known.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    split = rest.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("gram")
    rest = stored(rest.join(split, "gram", "left_semi").join(nodes.select("key", "cells"), "key"), "rest")
    more = _pairs(rest, rest, num, den, apart=True).distinct().join(compared, ["a", "b"], "left_anti")
    roots = connected_components(links.union(stored(linked(more), "links"))).withColumnRenamed("node", "key")

    nodes = nodes.select("key", "id").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    found = stored(nodes.join(least, "root").select("key", "root", "component_id"), "components")
    return rows.select("id", "text_key", "n", "key").join(found, "key", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), F.col("key").alias("set_key"), F.col("root").alias("component_key"), "text_key")


def _pairs(left: DataFrame, right: DataFrame, num: int, den: int, apart: bool = False) -> DataFrame:
    """Pairs (a < b) that share an n-gram of their rarest ones and pass the length and position filters."""
    names = [c for c in ("key", "n", "pos", "root", "cells") if c in left.columns]
    x = left.select("gram", *(F.col(c).alias(f"x{c}") for c in names))
    y = right.select("gram", *(F.col(c).alias(f"y{c}") for c in names))
    near = (F.least("xn", "yn") * den >= F.greatest("xn", "yn") * num) & (F.least(F.col("xn") - F.col("xpos"), F.col("yn") - F.col("ypos")) * (num + den) >= num * (F.col("xn") + F.col("yn")))
    if apart:
        near = (F.col("xkey") < F.col("ykey")) & (F.col("xroot") != F.col("yroot")) & near & _may_share(num, den, "xcells", "ycells")
    return x.join(y, "gram").where(near & (F.col("xkey") != F.col("ykey"))).select(F.least("xkey", "ykey").alias("a"), F.greatest("xkey", "ykey").alias("b"))


def _may_share(num: int, den: int, x: str, y: str) -> Column:
    """Suffix filter: whether histograms of two sets, of ``xn`` and ``yn`` n-grams, allow enough common ones."""
    apart = F.aggregate(F.zip_with(x, y, lambda a, b: F.abs(a - b)), F.lit(0), lambda s, v: s + v)
    return (F.col("xn") + F.col("yn") - apart) * (num + den) >= 2 * num * (F.col("xn") + F.col("yn"))


def _filter_of(keys: DataFrame) -> bytes:
    """A bitmap of FILTER_BITS bits with those of the keys set; the driver gets no more than that."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    parts = keys.select(F.floor(bit / 32768).cast("int").alias("part"), (bit % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[part * 4096 : part * 4096 + 4096] = np.frombuffer(bits, np.uint8)
    return out.tobytes()


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether :func:`_filter_of` set the bits of ``keys``; a few others may share them."""
    at = keys % FILTER_BITS
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _similar(num: int, den: int):
    @pandas_udf("boolean")
    def similar(x, y):
        import pandas as pd

        same = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(x, y)], np.int64)
        return pd.Series(same * (num + den) >= num * (x.str.len().to_numpy() + y.str.len().to_numpy())) if len(x) else pd.Series([], dtype=bool)

    return similar


def representatives(docs: DataFrame, size: int = 5, similarity: tuple[int, int] = (4, 5)) -> DataFrame:
    """``docs``, with all columns, but one document of each near-duplicate group: that with the smallest id.

    Texts without words are in no group and stay.  Of rows that repeat an id and
    its text, one stays.
    """
    groups = near_duplicates(docs, size, similarity).where("n_shingles > 0")
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    first = groups.groupBy("component_key").agg(F.min(own).alias("first"))
    others = groups.join(first, "component_key").where(own != F.col("first"))
    others = others.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    key = F.xxhash64(F.col("text").cast("string"))
    kept = docs.join(others, F.col("doc_id").eqNullSafe(F.col("__id")) & (key == F.col("__key")), "left_anti")
    if groups.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn("__key", key).dropDuplicates(["doc_id", "__key"]).drop("__key")
