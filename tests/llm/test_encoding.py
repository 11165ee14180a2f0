import os
import zlib

import numpy as np
import pytest
import tiktoken
from rows import documents, odd_documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenurekit.llm import byte_bpe, id_files, prefix_bpe
from tenurekit.llm.common import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, byte_bpe.RANK_FILE)


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = odd_documents(spark).union(documents(spark, [(8, "it's  two\n\n spaces 123 <|endoftext|>  x", "a"), (9, "q" * 199 + " " + "xyz" * 400, "a")]))
    texts = sorted(((r.doc_id or -1, r.text or "") for r in rows.collect()))
    found = byte_bpe.decode(byte_bpe.encode(rows, RANKS), RANKS).collect()
    got = sorted((r.doc_id or -1, bytes(r.decoded).decode(), r.ids) for r in found)
    assert [(i, t) for i, t, _ in got] == texts
    assert all(ids == library.encode_ordinary(t) for _, t, ids in got)


def test_blocks_of_a_task_share_words(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 1)
    monkeypatch.setattr(byte_bpe, "DICTIONARY_WORDS", 12)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rng = np.random.default_rng(7)
    words = ["one", " two", " threeish", " qzx", " " + "long" * 60, "\n", " 12"]
    rows = documents(spark, [(i, "".join(rng.choice(words, rng.integers(0, 4))) + f" n{i // 3}", "a") for i in range(40)]).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        found = {r.doc_id: r.ids for r in byte_bpe.encode(rows, RANKS).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {r.doc_id: library.encode_ordinary(r.text) for r in rows.collect()}


def test_encoding_an_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(odd_documents(spark).limit(0), RANKS), RANKS).count() == 0


@pytest.mark.parametrize("numbers", [[], [0] * 200, [1], [2**64 - 1, 5, 2**60, 2**60 - 1] * 700, list(range(5000)), [0, 2**31] * 1500])
def test_packed_numbers_come_back(numbers):
    numbers = np.array(numbers, np.uint64)
    words, firsts = id_files.pack(numbers)
    assert (id_files.unpack(words, firsts) == numbers).all()
    assert len(firsts) == -(-len(numbers) // id_files.BLOCK)
    middle = len(firsts) // 2
    if middle:  # blocks can be read on their own
        assert (id_files.unpack(words[firsts[middle] :], firsts[middle:] - firsts[middle]) == numbers[middle * id_files.BLOCK :]).all()


def test_small_ids_share_words():
    assert len(id_files.pack(np.ones(600, np.uint64))[0]) == 10


def test_id_files_are_packed_and_read_in_steps(monkeypatch):
    monkeypatch.setattr(id_files, "STEP_NUMBERS", 3 * id_files.BLOCK)
    rng = np.random.default_rng(6)
    docs = [(None if i == 7 else i, rng.integers(0, 50_000, n).astype("<u4")) for i, n in enumerate([0, 1, 1023, 1, 9000, 0, 2999, *rng.integers(0, 900, 40), 0])]
    file = id_files.IdFile()
    for doc, ids in docs:
        file.add(doc, ids.tobytes())
    steps = list(id_files.read_file(b"".join(file.parts())))
    assert len(steps) > 5 and [i for ids, _, _ in steps for i in ids] == [d for d, _ in docs]
    assert [n for _, counts, _ in steps for n in counts] == [len(ids) for _, ids in docs]
    assert np.concatenate([numbers for _, _, numbers in steps]).tolist() == np.concatenate([ids for _, ids in docs]).tolist()


def test_id_files_hold_documents_in_order(spark):
    rows = odd_documents(spark)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, id_files.TOKENIZER_FILE))
    folder = new_folder(spark, "test-ids")
    tokens = id_files.tokenized(rows, os.path.join(FOLDER, id_files.TOKENIZER_FILE))
    manifest = id_files.write_id_files(tokens, folder, file_ids=50)
    assert manifest.count() > 3
    found = sorted((r.start, r.doc_id, r.ids) for r in id_files.read_id_files(manifest, folder).collect())
    assert [i for _, i, _ in found] == [1, 1, 1, 2, 3, 4, 5, 6, 7, None, None]
    assert [s for s, _, _ in found] == np.cumsum([0, *(len(ids) for _, _, ids in found)])[:-1].tolist()
    wanted = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows.collect())
    assert sorted(ids for _, _, ids in found) == wanted


@pytest.mark.parametrize("most_words", [1 << 18, 30])
def test_texts_encoded_by_words_equal_whole_ones(spark, monkeypatch, most_words):
    monkeypatch.setattr(id_files, "DICTIONARY_WORDS", most_words)
    monkeypatch.setattr(id_files, "SLICE_BYTES", 500)
    path = os.path.join(FOLDER, id_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    parts = ["", " ", "  ", "\n", " \n ", "\t", "\u00a0", "\u3000", "'s", "it's", "a", "12", "é", "\u0301", "<|endoftext|>", "...", "word"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(300)] + [" ".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(300)]
    found = id_files.tokenized(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), path).collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]


def test_id_file_digests(spark):
    found = id_files.id_file_digests(documents(spark, [(3, None, "a"), (1, "", "a")]), FOLDER).orderBy("doc_id").collect()
    crc = zlib.crc32(np.array([2], "<u4").tobytes())
    assert [tuple(r) for r in found] == [(1, 0, 1, crc), (3, 1, 1, crc)]
    assert id_files.id_file_digests(odd_documents(spark).where(F.lit(False)), FOLDER).count() == 0


def test_prefix_encoding_equals_the_library(spark):
    path = os.path.join(FOLDER, prefix_bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    parts = ["", " ", "  ", "\n", "\t", "　", "'s", "it's", "a", "aaaa", "12", "é", "́", "<|endoftext|>", "...", "word", "🙂", "-" * 70, "xyz" * 300]
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(400)] + [None, "<|endoftext|>", "q" * 50_000]
    rows = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    found = prefix_bpe.decode(prefix_bpe.encode(rows, path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_prefix_encoding_of_odd_tables(spark):
    path = os.path.join(FOLDER, prefix_bpe.TOKENIZER_FILE)
    assert prefix_bpe.text_digests(odd_documents(spark), path).count() == odd_documents(spark).count()
    assert prefix_bpe.text_digests(odd_documents(spark).where(F.lit(False)), path).count() == 0
    broken = spark.createDataFrame([(1, [163]), (2, None), (3, [])], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.decoded for r in prefix_bpe.decode(broken, path).collect()}
    assert texts == {1: Tokenizer.from_file(path).decode([163]), 2: "", 3: ""}
