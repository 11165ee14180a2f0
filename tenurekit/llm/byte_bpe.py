"""Byte-level byte-pair encoding and decoding of whole texts.

Texts are split into words by the vocabulary's pattern.  Each distinct word of a
slice of documents is encoded once, by a fold of Spark's higher-order functions
over its bytes: every step joins the adjacent pieces whose union has the lowest
rank.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurekit.llm.common import slices

#: How the vocabulary's texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Buckets of the rank map: Spark looks maps up entry by entry, so each is kept to a few entries.
BUCKETS = 1 << 16
#: Documents go on in blocks of about so many bytes of text.
BLOCK_BYTES = 4 << 20
#: A task's blocks share a dictionary, which begins anew with the block after so many distinct words or bytes of them.
DICTIONARY_WORDS, DICTIONARY_BYTES = 1 << 19, 16 << 20
#: Longer words, whose fold would take time in the square of their length, are merged by a heap.
LONG_WORD = 200


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _ranks_of(ranks: dict[bytes, int]):
    """Column function: the rank of a piece, or null.  Bytes are held as characters 0 to 255."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        text = piece.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % BUCKETS][text] = rank
    literal = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
    return lambda piece: F.element_at(F.get(literal, (F.crc32(piece) % BUCKETS).cast("int")), piece)


def _merged(word: Column, rank) -> Column:
    """Ids of a word: itself if it is in the vocabulary, or else what the ranked merges leave."""

    def step(pieces: Column, _: Column) -> Column:
        ranked = F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda y, i: rank(F.concat(F.get(pieces, i), y)).cast("long") * 65536 + i)
        best = F.transform(F.array(F.array_min(ranked)), lambda b: (b % 65536).cast("int"))
        return F.get(
            F.transform(best, lambda i: F.when(i.isNull(), pieces).otherwise(F.concat(F.slice(pieces, F.lit(1), i), F.array(F.concat(F.get(pieces, i), F.get(pieces, i + 1))), F.slice(pieces, i + 3, F.size(pieces))))),
            F.lit(0),
        )

    fold = F.aggregate(F.sequence(F.lit(2), F.greatest(F.length(word), F.lit(2))), F.split(word, ""), lambda p, k: F.when(F.size(p) > 1, step(p, k)).otherwise(p))
    return F.coalesce(F.transform(F.array(rank(word)), lambda r: F.when(r.isNotNull(), F.array(r)))[0], F.transform(fold, rank))


def _heap_merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one long word."""
    import heapq

    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapq.heapify(queue)
    alive = [True] * size
    while queue:
        _, i, end = heapq.heappop(queue)
        if not alive[i] or (j := ends[i]) >= size or ends[j] != end:
            continue
        alive[j], ends[i] = False, end
        if end < size:
            before[end] = i
            if (rank := ranks.get(word[i : ends[end]])) is not None:
                heapq.heappush(queue, (rank, i, ends[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    return [ranks[word[i : ends[i]]] for i in range(size) if alive[i]]


class _Positions(dict):
    """Gives each new key the next position."""

    def __missing__(self, key):
        self[key] = len(self)
        return self[key]


def encode(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` of every row: the token ids of its whole text, without special tokens.

    Null and empty texts have no ids; repeated rows and null ids keep a row each;
    other columns are ignored.  ``rank_path``: a file of base64 pieces and ranks
    that holds all single bytes.
    """
    ranks = read_ranks(rank_path)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(PATTERN).findall
        kept, codes, offsets, size = [], array("i"), array("i", [0]), 0
        words, before, held = _Positions(), 0, 0

        def block() -> pa.RecordBatch:
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            raw = [w.encode() for w in islice(words, before, None)]
            short = pa.array([w.decode("latin-1") if len(w) <= LONG_WORD else "" for w in raw], pa.string())
            long = pa.array([w for w in raw if len(w) > LONG_WORD], pa.binary())
            ids = pa.concat_arrays(kept)
            columns = [one(ids), one(pa.array(np.frombuffer(codes, np.int32))), one(pa.array(np.frombuffer(offsets, np.int32))), one(short), one(long), pa.array([before == 0])]
            return pa.RecordBatch.from_arrays(columns, ["keys", "codes", "offsets", "words", "long", "anew"])

        for batch, texts in slices(batches, "text"):
            kept.append(batch.column("id"))
            for text in texts:
                codes.extend(map(words.__getitem__, find(text.decode())))
                offsets.append(len(codes))
                size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                kept, codes, offsets, size = [], array("i"), array("i", [0]), 0
                held += sum(map(len, islice(words, before, None)))
                before = len(words)
                if before >= DICTIONARY_WORDS or held >= DICTIONARY_BYTES:
                    words, before, held = _Positions(), 0, 0
        if kept:
            yield block()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = flat = np.empty(0, np.int64)  # of all words since the dictionary began; a task's blocks come in order
        for batch in batches:
            for row in range(batch.num_rows):
                part = lambda name: batch.column(name)[row].values
                merged, long = part("merged"), iter(part("long").to_pylist())
                own_sizes, own_flat = merged.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), merged.flatten().to_numpy(zero_copy_only=False)
                if late := [(i, _heap_merged(next(long), ranks)) for i in np.flatnonzero(own_sizes == 0)]:
                    pieces = np.split(own_flat, np.cumsum(own_sizes)[:-1])
                    for i, ids in late:
                        pieces[i] = np.array(ids, np.int32)
                    own_sizes, own_flat = np.array([len(p) for p in pieces]), np.concatenate(pieces)
                if batch.column("anew")[row].as_py():
                    sizes, flat = own_sizes, own_flat
                else:
                    sizes, flat = np.concatenate([sizes, own_sizes]), np.concatenate([flat, own_flat])
                bounds = np.cumsum(sizes) - sizes
                codes, offsets, keys = part("codes").to_numpy(), part("offsets").to_numpy(), part("keys")
                for a in range(0, len(keys), 2000):
                    b = min(a + 2000, len(keys))
                    own = codes[offsets[a] : offsets[b]]
                    n = sizes[own]
                    ends = np.cumsum([0, *n]) if len(n) < 100 else np.concatenate([[0], np.cumsum(n)])
                    at = np.repeat(bounds[own] - ends[:-1], n) + np.arange(ends[-1])
                    yield pa.RecordBatch.from_arrays([keys.slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends[offsets[a : b + 1] - offsets[a]], pa.int32()), pa.array(flat[at], pa.int32()))], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    blocks = texts.mapInArrow(split, f"keys array<{kind}>, codes array<int>, offsets array<int>, words array<string>, long array<binary>, anew boolean")
    rank = _ranks_of(ranks)
    merged = blocks.select("keys", "codes", "offsets", "long", "anew", F.transform("words", lambda w: F.when(w == "", F.array().cast("array<int>")).otherwise(_merged(w, rank))).alias("merged"))
    return merged.mapInArrow(join, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, rank_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, ids, decoded)``: the bytes that the ids stand for, their pieces put together.

    No or null ids give no bytes; an id that is not in the file fails.
    """
    ranks = read_ranks(rank_path)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            table[rank] = piece
        vocabulary = pa.array(table, pa.binary())
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                lists = part.column("ids").fill_null(pa.scalar([], part.column("ids").type))
                parts = vocabulary.take(lists.flatten())
                if parts.null_count:
                    raise ValueError("an id is not in the vocabulary")
                n = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
                _, ends, data = parts.buffers()
                ends = np.frombuffer(ends, np.int32)[parts.offset :] if len(parts) else np.zeros(1, np.int32)
                whole = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends[n].astype(np.int32).tobytes()), data or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, whole], ["id", "ids", "decoded"])

    kind = tokens.schema[id_column].dataType.simpleString()
    rows = tokens.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(pieces, f"id {kind}, ids array<int>, decoded binary").withColumnRenamed("id", id_column)


def token_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    path = os.path.join(tokenizer_dir, RANK_FILE)
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
