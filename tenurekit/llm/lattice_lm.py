"""Document probabilities under a subword lattice.

A word's probability sums over every way to cut it into pieces of an existing
vocabulary, by a forward recursion in log space; words seen in training can also
be taken whole.  The vocabulary file gives the pieces and their first scores,
which training words then re-estimate.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurekit.llm.common import crc_of, slices, stored, word_codes

PIECE_FILE = "piece_bpe_32k.model"
#: Documents share a dictionary of distinct words until their texts reach so many bytes.
DICTIONARY_BYTES = 8 << 20
#: Texts are cut into words in slices of so many bytes.
SLICE_BYTES = 2 << 20
#: Documents whose words are looked up at a time.
ROWS = 500
#: Of each training word's count, so much is kept for words not seen.
DISCOUNT = 0.75
#: Shares of the distinct training words that re-estimate the pieces, one after the other.
ROUNDS = (1 / 16, 3 / 16, 3 / 4)
#: The end of a text; no word is empty.
END = b""
BASE = np.uint64(1_000_003)


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces, lower-cased and without word marks, and their log probabilities.

    The file scores pieces by their place, most common first; Zipf's law turns a
    place into a probability.  All single bytes and an end of word (the empty
    piece, placed first) are added.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", "").encode().lower()
            scores[piece] = scores.get(piece, 0.0) + 1 / (10 - model.get_score(i))
    scores.pop(b"", None)
    least = min(scores.values(), default=1.0)
    scores = {b"": sum(scores.values()) / 4} | {bytes([b]): least for b in range(256)} | scores
    weights = np.array(list(scores.values()))
    return list(scores), np.log(weights / weights.sum())


class Lattice:
    """Sums over all segmentations of many words at once."""

    def __init__(self, pieces: list[bytes], logs: np.ndarray):
        self.end, self.logs, self.longest = logs[0], logs, max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for b in piece:
            value = (value * 1_000_003 + b + 1) & (1 << 64) - 1
        return value

    def _spans(self, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each span of the words' bytes: start, end, which words have a piece there, and which piece."""
        length = table.shape[1]
        for start in range(length):
            value = np.zeros(len(table), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                value = value * BASE + table[:, end - 1] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == value)
                if len(hit):
                    yield start, end, hit, self.order[at[hit]]

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for part in np.array_split(same, len(same) // 20_000 + 1):
                if len(part) and lengths[part[0]]:
                    yield part, np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(len(part), -1).astype(np.uint64)

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability; the empty word has that of ending at once."""
        out = np.full(len(words), self.end)
        for part, table in self._by_length(words):
            forward = np.full((table.shape[1] + 1, len(part)), -np.inf)
            forward[0] = 0
            for start, end, hit, piece in self._spans(table):
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + self.logs[piece])
            out[part] += forward[-1]
        return out

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words' segmentations."""
        counts = np.zeros(len(self.logs))
        counts[0] = len(words)
        for part, table in self._by_length(words):
            forward = np.full((table.shape[1] + 1, len(part)), -np.inf)
            forward[0], backward = 0, np.full_like(forward, -np.inf)
            backward[-1], spans = 0, list(self._spans(table))
            for start, end, hit, piece in spans:
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + self.logs[piece])
            for start, end, hit, piece in reversed(spans):
                backward[start, hit] = np.logaddexp(backward[start, hit], backward[end, hit] + self.logs[piece])
                counts += np.bincount(piece, np.exp(forward[start, hit] + self.logs[piece] + backward[end, hit] - forward[-1, hit]), len(counts))
        return counts


def _trained(words: DataFrame, path: str) -> tuple[list[bytes], np.ndarray]:
    """Re-estimate the pieces' probabilities from distinct training words, each used once."""
    pieces, logs = read_pieces(path)
    spark, done = words.sparkSession, 0.0
    for share in ROUNDS:
        shared = spark.sparkContext.broadcast((pieces, logs))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(*shared.value), 0
            for batch in batches:
                total = total + lattice.expected_counts(batch.column("word").to_pylist())
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

        place = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)
        own = words.where((place >= done) & (place < done + share) & (F.length("word") > 0)).select("word")
        counts = own.mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        n = np.exp(logs) * 100  # the estimate so far weighs like 100 pieces
        n[counts["piece"]] += counts["n"]
        logs, done = np.log(n / n.sum()), done + share
    return pieces, logs


def text_sums(codes: np.ndarray, offsets: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For every ``ROWS`` texts: the first one's place, their numbers of words, and the sums of the words' ``values``.

    ``codes``: the words of all texts, as places in ``values``; no text is without a word.
    """
    for a in range(0, len(offsets) - 1, ROWS):
        ends = offsets[a : a + ROWS + 1]
        words = codes[ends[0] : ends[-1]]
        yield a, np.diff(ends), [np.add.reduceat(v[words], ends[:-1] - ends[0]) for v in values]


def lattice_scores(docs: DataFrame, piece_path: str) -> DataFrame:
    """The log10 probability of every whole text under a model of all training documents.

    Documents whose id's crc32 leaves 1 when divided by 5 are held out, the others
    train.  A text is its lower-cased words and one end.  A word's probability is
    its discounted share of the training words plus what the discounts leave times
    its lattice probability.  Null and empty texts are an end alone; repeated rows
    and null ids keep a row each; other columns are ignored; an empty table gives
    an empty result.  ``base_score`` is that of single words with half a count
    added, for comparison.

    Each block of documents keeps its words as positions in a dictionary, and only
    dictionaries are joined with the corpus's word table.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        empty = lambda: ([], [], {}, array("i"), array("q", [0]), [0])
        ids, held, words, codes, offsets, size = empty()
        train = np.zeros(0, np.int64)

        def block() -> pa.RecordBatch:
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [pa.array([uuid.uuid4().int >> 65]), one(pa.concat_arrays(ids)), one(pa.concat_arrays(held)), one(pa.array(np.frombuffer(codes, np.int32))), one(pa.array(np.frombuffer(offsets, np.int64)))]
            return pa.RecordBatch.from_arrays([*columns, one(pa.array(list(words), pa.binary())), one(pa.array(train[: len(words)]))], ["block", "ids", "held", "codes", "offsets", "words", "train"])

        for batch, texts in slices(batches, "text", SLICE_BYTES):
            own, position, ends = word_codes(texts, END)
            place = np.fromiter((words.setdefault(w, len(words)) for w in own), np.int64, len(own))
            train = np.concatenate([train, np.zeros(max(0, len(words) - len(train)), np.int64)])
            out = batch.column("held").to_numpy(zero_copy_only=False)
            learn = np.repeat(~out, np.diff(ends))
            train += np.bincount(place[position[learn]], minlength=len(train))
            codes.frombytes(place[position].astype(np.int32).tobytes())
            offsets.frombytes((ends[1:] + offsets[-1]).tobytes())
            ids.append(batch.column("id"))
            held.append(batch.column("held"))
            size[0] += sum(map(len, texts))
            if size[0] >= DICTIONARY_BYTES:
                yield block()
                ids, held, words, codes, offsets, size = empty()
                train = np.zeros(0, np.int64)
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").alias("id"), (crc_of("doc_id") % 5 == 1).alias("held"), F.col("text").cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(pack, f"block long, ids array<{kind}>, held array<boolean>, codes array<int>, offsets array<long>, words array<binary>, train array<long>"), "blocks")

    entries = blocks.select(F.explode(F.arrays_zip("words", "train")).alias("e")).select(F.col("e.words").alias("word"), F.col("e.train").alias("n"))
    words = stored(entries.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(_trained(words.where("n > 0"), piece_path))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            n = batch.column("n").to_numpy()
            left = np.log(DISCOUNT * distinct / total) if total else 0.0
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(n - DISCOUNT, 0) / max(total, 1))
            logs = np.logaddexp(whole, left + lattice.log_probability(batch.column("word").to_pylist())) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(logs)], ["word", "n", "log"])

    scored = words.mapInArrow(score, "word binary, n long, log double")
    dictionary = blocks.select("block", F.posexplode("words").alias("at", "word")).join(scored, "word")
    dictionary = dictionary.groupBy("block").agg(F.collect_list(F.struct("at", "n", "log")).alias("known"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = lambda name: batch.column(name)[row].values
                known = part("known")
                at = known.field("at").to_numpy()
                n, logs = np.empty(len(at), np.int64), np.empty(len(at))
                n[at], logs[at] = known.field("n").to_numpy(), known.field("log").to_numpy()
                base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
                ids, held = part("ids"), part("held")
                for a, n_tokens, sums in text_sums(part("codes").to_numpy(), part("offsets").to_numpy(), (n > 0).astype(np.int64), base, logs):
                    yield pa.RecordBatch.from_arrays([ids.slice(a, ROWS), held.slice(a, ROWS), pa.array(n_tokens), *map(pa.array, sums)], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    joined = blocks.select("block", "ids", "held", "codes", "offsets").join(dictionary, "block").drop("block")
    found = joined.mapInArrow(add_up, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Scores of all documents with the pieces of the folder's vocabulary."""
    return lattice_scores(docs, os.path.join(tokenizer_dir, PIECE_FILE))
