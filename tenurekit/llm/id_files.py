"""Token-id files in Simple-8b words, and their reader.

A word of 64 bits holds a selector (4 bits) and as many equally wide numbers as
the selector says.  Numbers come in blocks, each of which starts a word anew, so
that all blocks of a file can be packed and unpacked at once.

A file: the bytes ``S8B1``; the number of documents, of blocks and of words as
64-bit integers; each document's id, whether it has one, and its number of token
ids; each block's first word; the words.  All numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import new_folder, slices, stored
from tenurekit.llm.files import committed, make_folder, read

TOKENIZER_FILE = "byte_bpe_50k.json"
#: The id put at the end of every document.
END_ID = 2
MAGIC = b"S8B1"
#: Numbers in a block.
BLOCK = 1024
#: How many numbers a word holds, by selector, and their width; the last selector
#: says that the next word is one number of 64 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 14
#: A file ends with the document that takes it to so many token ids.
FILE_IDS = 1 << 24
#: Texts are cut into words in slices of so many bytes; a task's slices share a dictionary, which begins anew after so many words.
SLICE_BYTES, DICTIONARY_WORDS = 2 << 20, 1 << 18
#: Numbers that are packed or unpacked at a time, unless one document has more; a multiple of BLOCK.
STEP_NUMBERS = 1 << 18


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and each block's first word, of numbers below 2**64."""
    numbers = numbers.astype(np.uint64)
    n, blocks = len(numbers), -(-len(numbers) // BLOCK)
    # For each place, the selector that packs most of what follows within the block.
    ends = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    choice = np.full(n, ESCAPE, np.int8)
    place = np.arange(n)
    for s in range(ESCAPE - 1, -1, -1):
        wide = np.concatenate([[0], np.cumsum(numbers >> np.uint64(WIDTHS[s]) > 0)])
        upto = place + COUNTS[s]
        fits = (upto <= ends) & (wide[np.minimum(upto, n)] == wide[:-1])
        choice[fits] = s
    # All blocks move on by one word at a time.
    at, ending = np.arange(blocks) * BLOCK, np.minimum(np.arange(1, blocks + 1) * BLOCK, n)
    starts = []
    while len(at):
        starts.append(at)
        at = at + COUNTS[choice[at]]
        going = at < ending
        at, ending = at[going], ending[going]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    selector = choice[starts].astype(np.int64)
    size = 1 + (selector == ESCAPE)
    where = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    words[where] = selector.astype(np.uint64) << np.uint64(60)
    for s in range(ESCAPE):
        own = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[where[own]] |= numbers[starts[own] + k] << np.uint64(k * WIDTHS[s])
    words[where[selector == ESCAPE] + 1] = numbers[starts[selector == ESCAPE]]
    return words, where[np.searchsorted(starts, np.arange(blocks) * BLOCK)]


def unpack(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The numbers of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selector >= ESCAPE).any():
        # What follows an escape is a number, whatever its first bits say.
        for first, end in zip(firsts, [*firsts[1:], len(words)]):
            if (selector[first:end] >= ESCAPE).any():
                at = first
                while at < end:
                    if selector[at] == ESCAPE:
                        raw[at + 1] = True
                        at += 1
                    at += 1
    count = np.where(raw, 1, np.where(selector == ESCAPE, 0, COUNTS[np.minimum(selector, ESCAPE)]))
    ends = np.cumsum(count)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    out[(ends - count)[raw]] = words[raw]
    for s in range(ESCAPE):
        own = np.flatnonzero((selector == s) & ~raw)
        for k in range(COUNTS[s]):
            out[ends[own] - COUNTS[s] + k] = words[own] >> np.uint64(k * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return out


class IdFile:
    """A file in the making; token ids are packed as they come, so that few lie open in memory."""

    def __init__(self):
        self.docs, self.counts, self.size = array("q"), array("q"), 0
        self.known, self.open, self.waiting = bytearray(), [], 0
        self.firsts, self.words, self.length = [], [], 0

    def add(self, doc: int | None, ids: bytes) -> None:
        """Add a document, its ids as little-endian 32-bit integers."""
        self.docs.append(doc or 0)
        self.known.append(doc is not None)
        self.counts.append(len(ids) // 4)
        self.size += len(ids) // 4
        self.open.append(ids)
        self.waiting += len(ids) // 4
        if self.waiting >= STEP_NUMBERS:
            self._pack(self.waiting // BLOCK * BLOCK)

    def _pack(self, upto: int) -> None:
        numbers = np.frombuffer(b"".join(self.open), "<u4")
        for a in range(0, upto, STEP_NUMBERS):
            words, firsts = pack(numbers[a : min(a + STEP_NUMBERS, upto)])
            self.firsts.append((firsts + self.length).astype("<u8").tobytes())
            self.words.append(words.astype("<u8").tobytes())
            self.length += len(words)
        self.open, self.waiting = [numbers[upto:].tobytes()], len(numbers) - upto

    def parts(self) -> Iterator[bytes]:
        """The file's bytes, piece by piece."""
        self._pack(self.waiting)
        head = np.array([len(self.docs), sum(map(len, self.firsts)) // 8, self.length], "<u8")
        yield MAGIC + head.tobytes() + np.array(self.docs, "<i8").tobytes() + bytes(self.known) + np.array(self.counts, "<u8").tobytes()
        yield from self.firsts
        yield from self.words


def read_file(data: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Some documents' ids, their numbers of token ids, and these token ids, in order until the file ends."""
    if data[:4] != MAGIC:
        raise ValueError("not a token-id file")
    docs, blocks, words = (int(n) for n in np.frombuffer(data, "<u8", 3, 4))
    at = 28
    ids = np.frombuffer(data, "<i8", docs, at)
    known = np.frombuffer(data, np.uint8, docs, at := at + 8 * docs)
    counts = np.frombuffer(data, "<u8", docs, at := at + docs).astype(np.int64)
    firsts = np.frombuffer(data, "<u8", blocks, at := at + 8 * docs).astype(np.int64)
    packed = np.frombuffer(data, "<u8", words, at + 8 * blocks)
    edges, ends = np.append(firsts, words), np.concatenate([[0], np.cumsum(counts)])
    a = 0
    while a < docs:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + STEP_NUMBERS, "right")) - 1)
        first, last = ends[a] // BLOCK, -(-ends[b] // BLOCK)
        numbers = unpack(packed[edges[first] : edges[last]], firsts[first:last] - edges[first])
        yield [i if k else None for i, k in zip(ids[a:b].tolist(), known[a:b])], counts[a:b], numbers[ends[a] - first * BLOCK : ends[b] - first * BLOCK]
        a = b


def _pieces(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct strings that can be encoded apart, the texts as positions among them, and each text's offset.

    Byte-level tokenizers never join what lies on both sides of a lone space, and
    put the space to what follows, so texts are cut before such spaces.
    """
    words, offsets = [], np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        words += text.split(b" ")
        offsets[i + 1] = len(words)
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes, known = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.cast(pa.string()).to_pylist()
    opens = np.array([w != "" and not w[0].isspace() for w in known], bool)[codes]
    closes = np.array([w != "" and not w[-1].isspace() for w in known], bool)[codes]
    cut = np.concatenate([[True], opens[1:] & closes[:-1]])
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(words))
    first = np.isin(starts, offsets[:-1], assume_unique=True)
    place, pieces = codes[starts], [" " + w for w in known]
    for i in np.flatnonzero(first | (ends - starts > 1)):
        place[i] = len(pieces)
        pieces.append(("" if first[i] else " ") + b" ".join(words[starts[i] : ends[i]]).decode())
    used, place = np.unique(place, return_inverse=True)
    return [pieces[i] for i in used], place, np.searchsorted(starts, offsets)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, ids)``: each text's token ids, as little-endian 32-bit integers, and the end id.

    Rows come in ascending order of ids, over all partitions; null ids are last and
    repeated ones ordered by content.  Texts are sorted before they are encoded,
    because Spark reads its input twice to find the ranges.  Null texts count as
    empty.  Each distinct word is encoded once for each dictionary of a task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = [F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.encode_special_tokens = True
        # The end id is the first entry.
        empty = lambda: ({None: 0}, np.ones(1, np.int64), np.array([end_id], "<u4"))
        known, sizes, values = empty()
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            if len(known) > DICTIONARY_WORDS:
                known, sizes, values = empty()
            pieces, place, offsets = _pieces(texts)
            before = len(known)
            entries = np.fromiter((known.setdefault(p, len(known)) for p in pieces), np.int64, len(pieces))
            new = list(islice(known, before, None))
            for a in range(0, len(new), 10_000):
                ids = [e.ids for e in tokenizer.encode_batch_fast(new[a : a + 10_000], add_special_tokens=False)]
                sizes = np.append(sizes, np.fromiter(map(len, ids), np.int64, len(ids)))
                values = np.append(values, np.fromiter(chain.from_iterable(ids), "<u4"))
            firsts, place = np.cumsum(sizes) - sizes, entries[place]
            found = []
            for a, b in zip(offsets, offsets[1:]):
                own = np.append(place[a:b], 0)
                n = sizes[own]
                found.append(values[np.repeat(firsts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "ids"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary")


def write_id_files(tokens: DataFrame, folder: str, file_ids: int = FILE_IDS) -> DataFrame:
    """Write ``tokens(doc_id, ids)`` in the order of :func:`tokenized` and return the manifest.

    The manifest has a row per file: ``shard`` and ``part``, which order the files,
    ``file``, ``docs``, ``ids`` and ``start``, the number of token ids in all files
    before it.  An empty table writes no files.
    """
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, part, current = TaskContext.get().partitionId(), 0, IdFile()

        def flush() -> pa.RecordBatch:
            file = f"ids-{shard:06d}-{part:05d}.s8b"
            with committed(f"{folder}/{file}") as out:
                for data in current.parts():
                    out.write(data)
            return pa.RecordBatch.from_pylist([{"shard": shard, "part": part, "file": file, "docs": len(current.docs), "ids": current.size}])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id"), batch.column("ids")):
                current.add(doc.as_py(), ids.as_py())
                if current.size >= file_ids:
                    yield flush()
                    part, current = part + 1, IdFile()
        if current.docs:
            yield flush()

    files = stored(tokens.mapInArrow(write, "shard long, part long, file string, docs long, ids long"), "manifest")
    before = Window.partitionBy(F.lit(0)).orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_id_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document, ``start`` being the number of token ids before it."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start = file["start"]
                for ids, counts, numbers in read_file(read(f"{folder}/{file['file']}")):
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(numbers.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ends[:-1] + start), lists], ["doc_id", "start", "ids"])
                    start += int(ends[-1])

    return manifest.select("file", "start").repartition(max(1, manifest.count()), "file").mapInArrow(load, "doc_id long, start long, ids array<long>")


def id_file_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in the checkpoint folder and report what reading them back gives."""
    folder = new_folder(docs.sparkSession, "ids")
    found = read_id_files(write_id_files(tokenized(docs, os.path.join(tokenizer_dir, TOKENIZER_FILE)), folder), folder)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.compute.list_value_length(batch.column("ids")).cast(pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return found.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
