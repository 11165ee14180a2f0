"""Near-duplicate embeddings, found by spherical caps around structured random directions.

A direction puts one random code word in each part of a vector's space.  Since its
inner product with a vector is the sum of the parts' products, all directions
that exceed a bound are listed from a few sorted products instead of testing
each.  Vectors that share a direction are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurekit.llm.common import connected_components, stored
from tenurekit.llm.vectors import groups, matrix, usable

#: A vector lists the directions whose product with it comes close to its best one: within so
#: many times what a product usually changes between vectors that are just similar enough.
MARGIN = 3.0
#: Directions: enough that about so many vectors share one.
SHARED = 64
#: Groups with more rows are compared in blocks of about this size.
BLOCK_ROWS = 2_000


def _codes(size: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    parts = []
    for n in (size - size // 2, size // 2):
        code = random.standard_normal((words, max(n, 1)))
        parts.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(2))
    return parts[0], parts[1]


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it reaches."""
    labels = np.arange(len(linked))
    while True:
        least = np.minimum(labels, np.where(linked, labels[None], len(labels)).min(1, initial=len(labels)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, seed: int = 5) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``similarity``.

    ``vectors``: ``vec_id``, ``embedding``, ``label``.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (whether that is
    its own).  Null labels, and vectors that are null, zero, of another length than
    most, or hold null or non-finite parts link with nothing.  Equal vectors of a
    label are one node that counts its rows.  An empty table gives an empty result.
    """
    rows = usable(vectors.select("vec_id", "embedding", "label")).where("label is not null").select("id", F.col("label").cast("long").alias("label"), "x")
    nodes = rows.groupBy("label", "x").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    nodes = stored(nodes.withColumn("node", F.xxhash64("label", "x")), "nodes")
    count, size = nodes.agg(F.count("*"), F.max(F.size("x"))).first()
    words = int(np.clip(np.sqrt(max(count, 1) * 12 / SHARED), 4, 4096))
    codes = _codes(size or 2, words, seed)
    margin = MARGIN * np.sqrt(max(0.0, 1 - similarity**2) / (size or 2))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x = matrix(part.column("x"))
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                left, right = x[:, : codes[0].shape[1]] @ codes[0].T, (x[:, codes[0].shape[1] :] if x.shape[1] > 1 else x * 0) @ codes[1].T
                bound = left.max(1) + right.max(1) - margin
                found = []
                for a, b, least in zip(left, right, bound):
                    first = np.flatnonzero(a >= least - b.max())
                    i, j = np.nonzero(a[first, None] + b[None] >= least)
                    found.append(np.sort(first[i] * words + j).astype(np.int64))
                n = np.array([len(f) for f in found])
                take = pa.array(np.repeat(np.arange(len(x)), n))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n]).astype(np.int32)), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(c).take(take) for c in ("label", "node", "rows", "x")] + [pa.array(np.concatenate(found)), lists.take(take)], ["label", "node", "rows", "x", "direction", "directions"])

    caps = stored(nodes.mapInArrow(listed, "label long, node long, rows long, x array<double>, direction long, directions array<long>"), "caps")
    blocks = caps.groupBy("label", "direction").agg(F.count("*").alias("n")).where("n > 1").select("label", "direction", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a group meet once: a row goes to each pair that its own block is in.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(F.col("own"), other).alias("i"), F.greatest(F.col("own"), other).alias("j")))
    dealt = caps.join(blocks, ["label", "direction"]).withColumn("own", mine).withColumn("pair", F.explode(pairs))
    keys = ["label", "direction", "i", "j"]
    dealt = dealt.select("label", "direction", "pair.i", "pair.j", "own", "node", "rows", "x", "directions").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            i, j, direction = (group.column(c)[0].as_py() for c in ("i", "j", "direction"))
            x = matrix(group.column("x").combine_chunks())
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            linked = x @ x.T >= similarity
            np.fill_diagonal(linked, False)
            if i != j:
                own = group.column("own").to_numpy()
                linked &= own[:, None] != own[None]
            if not linked.any():
                continue
            # A pair counts where it meets first: at the smallest direction that both have.
            lists = group.column("directions").combine_chunks()
            flat = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(x)), np.diff(lists.offsets.to_numpy()))
            before = flat < direction
            names, at = np.unique(flat[before], return_inverse=True)
            has = np.zeros((len(x), len(names)), np.float32)
            has[row[before], at] = 1
            first = linked & ~(has @ has.T > 0) if len(names) else linked
            nodes, n = group.column("node").to_numpy(), group.column("rows").to_numpy()
            if first.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[_components(first)]), pa.array(first @ n)], ["a", "b", "links"])

    met = stored(dealt.mapInArrow(compare, "a long, b long, links long"), "links")
    links = met.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    roots = connected_components(met.select("a", "b"))
    known = nodes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("id").alias("component_id"))
    known = known.join(least, "root").select("label", "x", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"), "component_id")
    known = known.withColumnsRenamed({"label": "l", "x": "y"})
    found = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("x")).join(known, (F.col("label") == F.col("l")) & (F.col("x") == F.col("y")), "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
