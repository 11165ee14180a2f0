"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Ranked merges leave one encoding of every prefix of a word, so each prefix has one
last token.  An automaton over the vocabulary names the tokens that end at a byte,
longest first.  The one that can follow the last token of what is before it is
stored for the prefix; going back from the word's end gives its tokens.  The work
grows with a word's length, not with its square.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurekit.llm.byte_bpe import PATTERN
from tenurekit.llm.common import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pairs of tokens whose test, and words whose tokens, a task remembers, about.
REMEMBERED = 1 << 18
#: Instead of a prefix's last token: none is known yet; there is nothing before the word.
NONE, START = -1, -2
#: Rows that are handed on at a time.
ROWS = 2000


def _byte_characters() -> dict[str, int]:
    """The character by which tokenizer files write each byte: itself if it is visible, or else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens numbered in the order in which merges make them, after the 256 single bytes.

    ``spec``: the text of a tokenizer file of byte-level BPE without a normaliser.
    """

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a plain byte-level BPE file")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        byte_of = _byte_characters()
        raw = lambda piece: bytes(map(byte_of.__getitem__, piece))
        names = sorted(byte_of, key=byte_of.get)
        self.parts, self.joined = [(b, b) for b in range(256)], {}
        number = {name: b for b, name in enumerate(names)}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.joined[number[left], number[right]] = len(names)
            self.parts.append((number[left], number[right]))
            if number.setdefault(left + right, len(names)) != len(names):
                raise ValueError(f"two merges make {left + right}")
            names.append(left + right)
        self.ids = [model["vocab"].get(name) for name in names]
        self.whole = {raw(name): [i] for name, i in zip(names, self.ids)}
        self.sizes = [len(name) for name in names]
        self.ending = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, name in enumerate(names):
            self.ending.add_word(raw(name).decode("latin-1"), token)
        self.ending.make_automaton()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(name) for name, i in model["vocab"].items()} | {i: t.encode() for t, i in self.added.items()}
        self.may_follow: dict[int, bool] = {}

    def _apart(self, left: int, right: int) -> bool:
        """Whether merges leave a boundary between two tokens that stand side by side.

        Takes the tokens' merges back, the youngest first.  The two pieces at the
        boundary stood side by side until the merge taken back last; had they a
        merge of their own before it, they would have been joined.  Equal merges
        happen from left to right.
        """
        until = len(self.parts)
        while self.joined.get((left, right), until) >= until:
            if max(left, right) < 256:
                return True
            if right >= left:
                until, right = right + 1, self.parts[right][0]
            else:
                until, left = left, self.parts[left][1]
        return False

    def encode_word(self, word: bytes) -> list[int]:
        if found := self.whole.get(word):  # the longest token at the end, with nothing before it
            return found
        sizes, follows = self.sizes, self.may_follow
        last = [NONE] * len(word) + [START]  # the last place stands for what is before the word, too
        for end, token in self.ending.iter(word.decode("latin-1")):
            if last[end] != NONE:
                continue
            before = last[end - sizes[token]]
            if before >= 0:
                pair = before << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    if len(follows) >= REMEMBERED:
                        follows.clear()
                    fits = follows[pair] = self._apart(before, token)
                if fits:
                    last[end] = token
            elif before == START:
                last[end] = token
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(self.ids[last[end]])
            end -= sizes[last[end]]
        return found[::-1]


@lru_cache(1)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Numbers of the words met so far; a new one is encoded when it is first looked up.

    An added token is looked up as a tuple, as it isn't a word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.ids, self.ends = vocabulary, array("i"), array("q", [0])

    def __missing__(self, word: str | tuple[str]) -> int:
        self.ids.extend(self.vocabulary.encode_word(word.encode()) if isinstance(word, str) else [self.vocabulary.added[word[0]]])
        self.ends.append(len(self.ids))
        number = self[word] = len(self)
        return number


def _encoded(spec: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(spec)
    words_of = regex.compile(PATTERN).findall
    added = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None
    words = _Words(vocabulary)
    for batch, texts in slices(batches, "text"):
        if len(words) > REMEMBERED:
            words = _Words(vocabulary)
        codes, offsets = array("i"), array("q", [0])
        for text in texts:
            text = text.decode("utf-8", "replace")
            for i, part in enumerate(added.split(text) if added and added.search(text) else [text]):
                codes.extend(map(words.__getitem__, [(part,)] if i % 2 else words_of(part)))
            offsets.append(len(codes))
        values, bounds = np.array(words.ids, np.int32), np.array(words.ends)
        sizes = np.diff(bounds)
        for a in range(0, len(texts), ROWS):
            ends = np.array(offsets[a : a + ROWS + 1])
            own = np.array(codes[ends[0] : ends[-1]], np.int64)
            upto = np.concatenate([[0], np.cumsum(sizes[own])])
            at = np.repeat(bounds[own] - upto[:-1], sizes[own]) + np.arange(upto[-1])
            ids = pa.ListArray.from_arrays(pa.array(upto[ends - ends[0]], pa.int32()), pa.array(values[at]))
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, ROWS), ids], ["id", "ids"])


def _decoded(spec: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = _vocabulary(spec).bytes_of.__getitem__
    for batch in batches:
        for a in range(0, batch.num_rows, ROWS):
            part = batch.slice(a, ROWS)
            lists = part.column("ids").fill_null(pa.scalar([], part.column("ids").type))
            flat, ends = lists.flatten().to_numpy(), np.cumsum(pa.compute.list_value_length(lists).to_numpy())
            texts = [b"".join(map(piece, ids.tolist())).decode("utf-8", "replace") for ids in np.split(flat, ends[:-1])]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("ids"), pa.array(texts, pa.string())], ["id", "ids", "decoded"])


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, ids)`` of every row: the token ids of its whole text.

    Special tokens are not put around texts, but their strings inside a text become
    their ids.  Null and empty texts have no ids; repeated rows and null ids keep a
    row each; an empty table gives an empty result; other columns are ignored.
    """
    spec = _read(tokenizer_path)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _encoded(spec, batches), f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, tokenizer_path: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``(id, ids, decoded)``: the text that the ids stand for, special tokens included.

    Bytes that aren't UTF-8 become replacement characters.  No or null ids give an
    empty text; an id that the file doesn't have fails.
    """
    spec = _read(tokenizer_path)
    kind = tokens.schema[id_column].dataType.simpleString()
    rows = tokens.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(lambda batches: _decoded(spec, batches), f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def text_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return decode(encode(docs, tokenizer_path), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
