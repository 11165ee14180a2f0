"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression fitted by FTRL-proximal: every weight has its
own learning rate, and the L1 term leaves most weights at exactly zero, so what
is left is small enough to hand to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tenurekit.llm.common import crc_of, hash_words, mix, word_codes

#: Bits of a feature's number.
FEATURE_BITS = 22
#: The model is fitted on at most so many labelled documents, those first by a hash of their id.
FIT_ROWS = 10_000
#: FTRL: learning rate and its offset, L1 and L2 strength, passes over the rows.
ALPHA, BETA, L1, L2, PASSES = 2.0, 1.0, 5.0, 0.001, 3
#: Texts are scored in slices of about so many bytes, whose features take some twenty times as much memory.
SLICE_BYTES = 1 << 20
#: Weights that are worked out at a time.
STEP_WEIGHTS = 1 << 18


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each text's words, word pairs and pairs that skip one word, and each text's offset.

    Punctuation around a word doesn't count.
    """
    words, codes, offsets = word_codes(texts)
    if not len(codes):
        return np.empty(0, np.int64), offsets
    h = hash_words([w.strip(b".,;:!?\"'()[]*#$%&|") for w in words])[codes]
    n = len(h)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    none = np.uint64(0)
    pair, skip = np.full(n, none), np.full(n, none)
    pair[: n - 1] = np.where(text[:-1] == text[1:], mix(h[:-1], h[1:]), none)
    if n > 2:
        skip[: n - 2] = np.where(text[:-2] == text[2:], mix(h[:-2], h[2:], h[2:]), none)
    found = np.stack([mix(h), pair, skip], axis=1).ravel()
    return (found >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), offsets * 3


def fit(texts: list[bytes], labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, feature numbers (ascending) and their weights, none of them zero."""
    size = (1 << FEATURE_BITS) + 1  # the last one is the bias
    z, squares = np.zeros(size), np.zeros(size)
    rows = []
    for at in range(0, len(texts), 500):
        numbers, offsets = features(texts[at : at + 500])
        rows += [np.append(np.unique(numbers[a:b]), size - 1).astype(np.int32) for a, b in zip(offsets, offsets[1:])]
    penalty = lambda x: np.where(x == size - 1, 0.0, L1)
    weight = lambda x: np.where(np.abs(z[x]) <= penalty(x), 0.0, -(z[x] - np.sign(z[x]) * penalty(x)) / ((BETA + np.sqrt(squares[x])) / ALPHA + L2))
    for _ in range(PASSES):
        for x, y in zip(rows, labels):
            w = weight(x)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            before = np.sqrt(squares[x])
            squares[x] += gradient * gradient
            z[x] += gradient - (np.sqrt(squares[x]) - before) / ALPHA * w
    w = np.concatenate([weight(np.arange(a, min(a + STEP_WEIGHTS, size))) for a in range(0, size, STEP_WEIGHTS)])
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), kept, w[kept]


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit on the labelled documents whose id's crc32 is not a multiple of 5.

    ``labels``: ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).  An id
    with several labels counts as toxic if one of them does.  Without labelled
    documents every score is 0.5.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")).where(crc_of("doc_id") % 5 != 0)
    chosen = known.select("doc_id", "label", F.xxhash64("doc_id").alias("place")).orderBy("place", "doc_id").limit(FIT_ROWS)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")  # FIT_ROWS rows of 20 bytes

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        bias, numbers, weights = fit([(t or "").encode() for t in table.column("text").to_pylist()], table.column("label").to_numpy()) if table.num_rows else (0.0, np.empty(0, np.int64), np.empty(0))
        yield pa.RecordBatch.from_arrays([pa.array([-1, *numbers], pa.int64()), pa.array([bias, *weights], pa.float64())], ["number", "weight"])

    model = rows.repartition(1).sortWithinPartitions("place", "text").select("text", "label").mapInArrow(learn, "number long, weight double").toPandas()
    model = model.groupby("number", as_index=False).first()
    bias = model.loc[model.number == -1, "weight"]
    rest = model[model.number >= 0]
    return (float(bias.iloc[0]) if len(bias) else 0.0), rest["number"].to_numpy(np.int64), rest["weight"].to_numpy(float)


def toxicity_score(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray]):
    """Column function: the score, 0 to 1, of a text.  Null and empty texts get that of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        bias, numbers, weights = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[numbers] = weights
        texts = texts.to_numpy()
        out, end = np.full(len(texts), bias), 0
        while end < len(texts):
            start, raw, size = end, [], 0
            while end < len(texts) and size < SLICE_BYTES:
                raw.append((texts[end] or "").encode())
                size += len(raw[-1])
                end += 1
            found, offsets = features(raw)
            hits = np.flatnonzero(table[found])  # few, as most weights are zero
            text = np.searchsorted(offsets, hits, side="right") - 1
            once = np.unique(np.stack([text, found[hits]], axis=1), axis=0)
            out[start:end] += np.bincount(once[:, 0], weights=table[once[:, 1]], minlength=end - start)
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return score


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every whole text, and whether its id was held out from fitting."""
    score = toxicity_score(docs, toxicity_model(docs, labels))
    scored = docs.select("doc_id", (crc_of("doc_id") % 5 == 0).alias("held_out"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below 0.5, with all their columns.

    All documents stay if the model has learned nothing, as without labelled ones.
    """
    model = toxicity_model(docs, labels)
    if model[0] == 0 and not len(model[1]):
        return docs
    score = toxicity_score(docs, model)
    return docs.where(score(F.col("text").cast("string")) < 0.5)
