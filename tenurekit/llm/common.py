"""Shared pieces: stored intermediate tables, word hashing, components of a graph."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.sources.workspace import checkpoint_root

#: Texts are worked on in slices of about so many bytes, so that a task's memory
#: does not depend on how many rows Spark hands over at once.
SLICE_BYTES = 8 << 20


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own for this call in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tenurekit/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so later stages and lost executors reread files instead of
    recomputing what came before.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_of(ident: str) -> Column:
    """crc32 of an id written as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(ident).cast("string"), F.lit("")))


def slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that each part's texts (UTF-8, null as empty) are about ``slice_bytes``."""
    for batch in batches:
        texts = batch.column(column)
        if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type):
            texts = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
        start, size = 0, 0
        for i, n in enumerate(pa.compute.binary_length(texts).to_pylist()):
            if size and size + (n or 0) > slice_bytes:
                yield batch.slice(start, i - start), [t or b"" for t in texts.slice(start, i - start).to_pylist()]
                start, size = i, 0
            size += (n or 0) + 1
        if batch.num_rows > start:
            yield batch.slice(start), [t or b"" for t in texts.slice(start).to_pylist()]


def word_codes(texts: list[bytes], end: bytes | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct lower-cased words, each text's words as positions among them, and each text's offset.

    Words are runs of anything but ASCII white space; only A-Z are lower-cased,
    which is what ``bytes`` does.  ``end``: a last word added to every text.
    """
    words: list[bytes] = []
    offsets = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.lower().split()
        if end is not None:
            words.append(end)
        offsets[i + 1] = len(words)
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), offsets


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(*parts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of hashes in this order."""
    out = np.full(len(parts[0]), 0x9E3779B97F4A7C15 * len(parts) & (1 << 64) - 1, np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(32)
    return out


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, root being the smallest node it reaches.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest neighbour it knows.  The
    minimum of each neighbourhood is aggregated before it is joined back, so a
    node with very many links is spread over tasks.  Every round is stored.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
