"""How far the sources of each language differ in the words that they use.

A language's terms are those in several of its documents.  Each source gives each
term a probability, smoothed by one count, in billionths; two sources are compared
by the chi-square distance of these, in exact whole numbers.

Terms are dealt into blocks and numbered within them, so that a source's counts in a
block are a short sorted array.  For each pair of sources the two arrays of a block
meet in one row.  The shorter is looked up in the longer, which prices the terms that
both have, those of one side only, and at once all that neither has, in both
directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import stored

#: Everything but ASCII letters and characters outside ASCII parts terms.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Probabilities are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms in a block, about.
BLOCK_TERMS = 1 << 15
#: Texts that are taken apart at a time, in bytes.
PART_BYTES = 4 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)`` of texts: occurrences of each term, and how many rows have it."""

    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        lists = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), BETWEEN_TERMS)
        words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
        full = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(full).dictionary_encode()
        codes, rows = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), rows.filter(full).to_numpy().astype(np.int64)
        terms = max(len(coded.dictionary), 1)
        places: dict[tuple, int] = {}
        group = np.array([places.setdefault(k, len(places)) for k in zip(part.column("lang").to_pylist(), part.column("source").to_pylist())])
        in_row, n = np.unique(rows * terms + codes, return_counts=True)
        in_group, at, rows_with = np.unique(group[in_row // terms] * terms + in_row % terms, return_inverse=True, return_counts=True)
        total = np.bincount(at, n, len(in_group)).astype(np.int64)
        lang, source = (pa.array(names, pa.string()).take(pa.array(in_group // terms)) for names in zip(*places))
        return pa.RecordBatch.from_arrays([lang, source, coded.dictionary.take(pa.array(in_group % terms)), pa.array(total), pa.array(rows_with)], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
                yield counted(batch.slice(start, stop - start))
                start = stop

    counts = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # All that is asked of a term later is found where its rows now meet.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def billionths(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, three digits at a time, so that nothing overflows."""
    rest, out = counts + 1, 0
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + out


def _share(count: str, total: str) -> Column:
    """:func:`billionths` as a column."""
    rest, out = f"({count} + 1)", "0"
    for _ in range(3):
        out, rest = f"({out} * 1000 + {rest} * 1000 div {total})", f"({rest} * 1000 % {total})"
    return F.expr(f"1 + {out}")


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each term adds to the distance of ``p`` from ``q``, and to that of ``q`` from ``p``."""
    square = (p - q) ** 2
    return np.array([square // q, square // p])


def compared(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], total_a: int, total_b: int, terms: int) -> np.ndarray:
    """Both distances of two sources over a block of ``terms`` terms.

    ``a`` and ``b``: ascending term numbers and their counts.
    """
    if len(a[0]) > len(b[0]):
        return compared(b, a, total_b, total_a, terms)[::-1]
    if not terms:
        return np.zeros(2, np.int64)
    p, q = billionths(a[1], total_a), billionths(b[1], total_b)
    none = np.zeros(1, np.int64)
    p0, q0 = billionths(none, total_a), billionths(none, total_b)
    at = np.searchsorted(b[0], a[0])
    both = np.append(b[0], -1)[at] == a[0]
    alone = np.ones(len(q), bool)
    alone[at[both]] = False
    neither = terms - len(p) - np.count_nonzero(alone)
    parts = [distances(p[both], q[at[both]]), distances(p[~both], q0), distances(p0, q[alone]), distances(p0, q0) * neither]
    return np.concatenate(parts, axis=1).sum(axis=1)


def _packed(counts: DataFrame) -> DataFrame:
    """``(lang, source, block, entries, data)``: a source's term numbers and counts in a block, compressed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, entries = [], []
            for row in batch.column("found"):
                at, n = (np.asarray(row.values.field(i)) for i in (0, 1))
                entries.append(len(at))
                data.append(pa.compress(np.diff(at, prepend=0).astype("<i8").tobytes() + n.astype("<i8").tobytes(), codec="zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), batch.column("block"), pa.array(entries, pa.int64()), pa.array(data, pa.binary())], ["lang", "source", "block", "entries", "data"])

    found = counts.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("found"))
    return found.mapInArrow(pack, "lang string, source string, block long, entries long, data binary")


def _unpacked(entries: int | None, data: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    if not entries:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps, n = np.frombuffer(pa.decompress(data, entries * 16, codec="zstd"), "<i8").reshape(2, -1)
    return np.cumsum(steps), n


def _pair_distances(pairs: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: two rows for each pair of sources and block, one for each direction."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compared(_unpacked(ea, a), _unpacked(eb, b), ta, tb, terms) for ea, a, eb, b, ta, tb, terms in zip(*(batch.column(c).to_pylist() for c in ("entries", "data", "other_entries", "other_data", "total", "other_total", "terms")))]
            there, back = np.array(rows, np.int64).reshape(-1, 2).T
            for source, item, value in (("source", "other", there), ("other", "source", back)):
                yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column(source), batch.column(item), pa.array(value)], ["lang", "source", "item", "value"])

    return pairs.mapInArrow(compare, "lang string, source string, item string, value long")


def divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` has a row for each other source of the language, with the distance
    from it over all terms.  Part ``term`` has the ``top_terms`` terms that a source
    uses more than its language does.  Terms are those in at least ``least_docs`` rows
    of the language.  Ranks start at 1 for the greatest value; ties go to the item
    that comes first by code points.

    Null texts, languages and sources count as empty.  Repeated rows count each.
    Sources without terms are compared too; in a language without terms all
    distances are 0.  An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(rows).withColumn("row", F.monotonically_increasing_id())
    counts = counts.select("lang", "source", "term", "n", "row", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("docs"), F.min("row").over(of_term).alias("at"))
    # A term's number is that of its first row, by which it is counted, too.
    kept = stored(counts.where(F.col("docs") >= least_docs).select("lang", "source", "term", "n", "lang_n", "at", (F.col("row") == F.col("at")).alias("first")), "term-counts")

    terms = kept.where("first")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), (F.sum("lang_n") + F.count("*")).alias("lang_total"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("own"))
    total = F.coalesce("own", F.lit(0)) + F.coalesce("kept", F.lit(0))
    groups = rows.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.select("lang", "source", total.alias("total"), "kept", "lang_total"), "sources")

    # Terms are dealt into blocks by hash.
    blocks = groups.groupBy("lang").agg(F.max(F.floor(F.coalesce("kept", F.lit(0)) / BLOCK_TERMS) + 1).alias("blocks"))
    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    sizes = terms.join(blocks, "lang").groupBy("lang", block).agg(F.count("*").alias("terms"))
    entries = kept.join(blocks, "lang").select("lang", "source", block, "at", "n")
    sides = groups.join(sizes, "lang", "left").join(_packed(entries), ["lang", "source", "block"], "left")
    sides = stored(sides.select("lang", "source", "total", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("terms", F.lit(0)).alias("terms"), "entries", "data"), "sides")
    others = sides.select("lang", "block", *(F.col(c).alias(n) for c, n in (("source", "other"), ("total", "other_total"), ("entries", "other_entries"), ("data", "other_data"))))
    pairs = sides.join(groups.select("lang", F.col("source").alias("other")), "lang").where("source < other").join(others, ["lang", "other", "block"])
    pairs = _pair_distances(pairs).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    used = kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    more = used.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(pairs, "pair").union(ranked(more, "term").where(F.col("rank") <= top_terms))
