"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts a few Gaussian projections into slots; vectors in the same slots
share a cell.  A query visits its own cell and the cells next to it in the order
in which they are most likely to hold near vectors.  Cells return their best
vectors by exact inner product, and the best of all cells are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import stored
from tenurekit.llm.vectors import groups, matrix, usable

#: Hash tables, projections in each, and cells that a query visits in each.
TABLES, PROJECTIONS, PROBES = 5, 4, 12
#: Width of a slot in standard deviations of the projections.
WIDTH = 2.0
#: Vectors, first by a hash of their id, from which the spread of the projections is taken.
SPREAD_ROWS = 10_000
#: A cell with more rows is searched in parts of about this size.
PART_ROWS = 20_000


def _cell(slots: np.ndarray) -> np.ndarray:
    """One number for each row of slots."""
    out = np.zeros(slots.shape[:-1], np.int64)
    for k in range(slots.shape[-1]):
        out = out * 1_000_003 + slots[..., k].astype(np.int64)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, never the query's own id.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product in double precision; ties
    go to the smaller id.  Vectors that are null, zero, of another length than
    most, or hold null or non-finite parts take no part; neither do null ids.
    Repeated rows count once.  A query whose cells hold fewer than ``k`` vectors
    is compared with all.  Empty tables give an empty result.

    A query's length doesn't change which products are largest, so queries are
    brought to the vectors' usual length, where most cells are occupied.
    """
    spark = vectors.sparkSession
    data = stored(usable(vectors).select("id", "x").dropDuplicates(["id", "x"]), "vectors")
    asked = usable(queries).select("id", "x").dropDuplicates(["id", "x"])
    norm = F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)
    size, usual = data.select(F.size("x").alias("n"), norm.alias("norm")).agg(F.max("n"), F.avg("norm")).first()
    size, usual = size or 1, usual or 1.0
    random = np.random.default_rng(seed)
    axes = random.standard_normal((size, TABLES * PROJECTIONS))
    axes /= np.linalg.norm(axes, axis=0)
    near = data.select("x", F.xxhash64("id").alias("place")).orderBy("place").limit(SPREAD_ROWS).select("x").toArrow()
    seen = matrix(near.column("x").combine_chunks()) @ axes if near.num_rows else np.ones((1, TABLES * PROJECTIONS))
    widths = np.maximum(seen.std(0), 1e-9) * WIDTH
    shifts = random.random(TABLES * PROJECTIONS) * widths
    around = np.array(list(product((-2, -1, 0, 1, 2), repeat=PROJECTIONS)))
    around = around[np.abs(around).sum(1) <= 3]

    def cells(asking: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    part = batch.slice(start, 1000)
                    x = matrix(part.column("x"))
                    if asking:
                        x = x * np.sqrt(usual / (x * x).sum(1, keepdims=True))
                    at = ((x @ axes + shifts) / widths).reshape(len(x), TABLES, PROJECTIONS)
                    for table in range(TABLES):
                        own, inside = np.floor(at[:, table]), at[:, table] % 1
                        if asking:
                            # The farther a slot is from where the query projects, the less likely it holds near vectors.
                            step = around[None]
                            away = np.where(step > 0, step - inside[:, None], np.where(step < 0, inside[:, None] - step - 1, 0))
                            best = np.argsort((away**2).sum(2), axis=1, kind="stable")[:, :PROBES]
                            cell = _cell(own[:, None] + around[best]).ravel()
                            rows = part.take(pa.array(np.repeat(np.arange(len(x)), PROBES)))
                        else:
                            cell, rows = _cell(own), part
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), table, np.int32)), pa.array(cell), rows.column("id"), rows.column("x")], ["table", "cell", "id", "x"])

        return place

    layout = "table int, cell long, id long, x array<double>"
    index = data.mapInArrow(cells(False), layout)
    parts = index.groupBy("table", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = stored(parts, "cells")
    index = index.join(parts, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    probes = asked.mapInArrow(cells(True), layout).join(parts, ["table", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    found = stored(ranked(_searched(index, probes, k)), "found")

    # Queries with too few vectors in their cells are compared with every cell of the first table.
    short = found.groupBy("query_id").count().where(F.col("count") < min(k, max(data.count() - 1, 0))).select(F.col("query_id").alias("id"))
    missed = asked.join(found.select(F.col("query_id").alias("id")).distinct(), "id", "left_anti").unionByName(asked.join(short, "id"))
    if not missed.isEmpty():
        every = parts.where("table = 0").withColumn("all", F.lit(1))
        probes = missed.withColumn("all", F.lit(1)).join(every, "all").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        found = found.join(missed.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(ranked(_searched(index.where("table = 0"), probes, k)))
    return found.select("query_id", "rank", "vec_id", "score")


def _searched(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each part of a cell for each query that visits it."""
    columns = ["table", "cell", "part", "id", "x"]
    rows = index.select(*columns, F.lit(0).alias("asks")).union(probes.select(*columns, F.lit(1)))
    keys = ["table", "cell", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            asks = group.column("asks").to_numpy() == 1
            ids, x = group.column("id").to_numpy(), matrix(group.column("x").combine_chunks())
            known, own = x[~asks], ids[~asks]
            order = np.argsort(own)
            known, own = known[order], own[order]
            for a in range(0, int(asks.sum()) if len(own) else 0, 500):
                query, q = ids[asks][a : a + 500], x[asks][a : a + 500]
                scores = np.einsum("ij,kj->ik", q, known)
                scores[query[:, None] == own[None]] = -np.inf
                bound = np.partition(scores, -min(k, len(own)), axis=1)[:, -min(k, len(own))]
                row, column = np.nonzero((scores >= bound[:, None]) & np.isfinite(scores))
                order = np.lexsort((own[column], -scores[row, column], row))
                row, column = row[order], column[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < k
                row, column = row[first], column[first]
                yield pa.RecordBatch.from_arrays([pa.array(query[row]), pa.array(own[column]), pa.array(scores[row, column])], ["query_id", "vec_id", "score"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_of_twentieth(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20."""
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"), 20)
