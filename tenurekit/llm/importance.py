"""Drawing documents that look like a target text collection.

Runs of one to three words are hashed into buckets.  A bucket's gain says how much
commoner it is in the target than in the documents; a document's weight is the sum
over its runs.  Adding Gumbel noise to the weights and keeping the highest draws
without replacement, in proportion to the weights' exponentials.

Texts are taken apart by Arrow's kernels, in slices.  A run of words is a pair: the
run without its last word, and that word.  Each distinct pair is hashed once, by
carrying the CRC of the first on over the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import stored

#: Everything but letters, digits and characters outside ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST_RUN = 3
#: Texts that are taken apart at a time, in bytes.
PART_BYTES = 4 << 20


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows with about PART_BYTES of text; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def _coded(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


@lru_cache(1 << 10)
def _carried(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of a CRC, as four tables.

    A CRC is linear: the tables' entries, combined by exclusive or with the CRC of the
    bytes themselves, give that of the whole.
    """
    more = bytes(length)
    zero = crc32(more)
    tables = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        half = 1 << bit % 8
        tables[bit // 8, half : 2 * half] = tables[bit // 8, :half] ^ (crc32(more, 1 << bit) ^ zero)
    return tables


def run_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of every run of one to three words of ``texts``; null texts have none."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BETWEEN_WORDS)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy().astype(np.int32)
    full = pc.greater(pc.binary_length(words), 0)
    rows = rows[full.to_numpy(zero_copy_only=False)]
    distinct, codes = _coded(words.filter(full))
    if not len(codes):
        return rows, codes
    distinct = distinct.cast(pa.binary()).to_pylist()
    sums = np.fromiter(map(crc32, distinct), np.uint32, len(distinct))
    tails = np.fromiter((crc32(b" " + w) for w in distinct), np.uint32, len(distinct))
    lengths, length_of = np.unique(np.fromiter(map(len, distinct), np.int64, len(distinct)), return_inverse=True)
    carried = np.stack([_carried(int(n) + 1) for n in lengths])
    found_rows, found, runs = [rows], [(sums % buckets)[codes]], codes
    for length in range(2, LONGEST_RUN + 1):
        # A run is followed by the word ``length - 1`` places on, if that is in the same text.
        inside = rows[length - 1 :] == rows[: max(len(rows) - length + 1, 0)]
        pairs, runs = _coded(pa.array(runs[: len(inside)] * len(distinct) + codes[length - 1 :]))
        before, last = np.divmod(pairs.to_numpy(), len(distinct))
        before, by_length = sums[before], length_of[last]
        sums = tails[last]
        for k in range(4):
            sums ^= carried[by_length, k, before >> np.uint32(8 * k) & np.uint32(255)]
        found_rows.append(rows[: len(inside)][inside])
        found.append((sums % buckets)[runs[inside]])
    return np.concatenate(found_rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket.  Tasks add their own up first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _parts(batch.column("text")):
                total += np.bincount(run_buckets(part, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():  # one row per bucket at most
        out[row.bucket] = row.n
    return out


def gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share of the target over its share of all runs, both smoothed."""
    s, t = of_all.astype(float), of_target.astype(float)
    n = len(s)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row: its runs of words and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _parts(batch.column("text")):
                rows, found = run_buckets(part, len(gain))
                order = np.argsort(rows, kind="stable")
                n = np.bincount(rows, minlength=len(part))
                # A segment for each row; one more value ends those that are empty at the end.
                sums = np.add.reduceat(np.append(gain[found[order]], 0), np.cumsum(n) - n)
                # Of w words, w + (w - 1) + (w - 2) runs are left, or w for one word.
                words = np.where(n > 1, n // LONGEST_RUN + 1, n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(part)), pa.array(words), pa.array(n), pa.array(np.where(n > 0, sums, 0))], ["doc_id", "n_words", "n_features", "weight"])
                start += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def drawn(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every row of ``docs(doc_id, text)``.

    ``percent`` of the rows with at least ``least_words`` words are drawn, those with
    the highest scores, and ranked from 1; others have no rank.  Ties go to the
    smaller id, a null id counting as the greatest.  The noise depends on ``seed``
    and the id only, so reruns agree and repeated rows score alike.  Null and empty
    texts weigh 0; without a target text the gains favour rare runs.  An empty table
    gives an empty result; other columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = weighted(docs, gain).withColumn("score", F.col("weight") + gumbel).withColumn("usable", F.col("n_words") >= least_words)
    # Ranks over all rows: rows are stored in ranges of ascending rank, and each range starts where those before it end.
    order = [(~F.col("usable")).alias("o1"), (-F.col("score")).alias("o2"), F.col("doc_id").isNull().alias("o3"), F.col("doc_id")]
    scored = stored(scored, "weights")  # finding the ranges reads them once more
    ranged = stored(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "scores")
    sizes = ranged.groupBy("range").agg(F.count_if("usable").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    all_usable = F.sum("n").over(Window.partitionBy())
    starts = sizes.select("range", before.alias("before"), F.floor(all_usable * percent / 100).alias("draws"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order, "n_features", "weight"))
    rank = F.when(F.col("usable") & (F.col("place") <= F.col("draws")), F.col("place")).cast("long")
    return ranged.join(F.broadcast(starts), "range").withColumn("place", place).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
