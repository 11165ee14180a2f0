import collections
import math
import os
import tracemalloc
import zlib

import numpy as np
from rows import documents, odd_documents, prose

from tenurekit.llm import lattice_lm, mixing, nearest, toxicity

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], lattice_lm.PIECE_FILE)


def test_lattice_sums_over_all_segmentations():
    pieces, logs = [b"", b"a", b"b", b"ab", b"ba", b"aba"], np.log([0.3, 0.2, 0.1, 0.2, 0.1, 0.1])
    lattice, p = lattice_lm.Lattice(pieces, logs), dict(zip(pieces, np.exp(logs)))

    def every(word):
        return 1.0 if not word else sum(p[word[:k]] * every(word[k:]) for k in range(1, len(word) + 1) if word[:k] in p)

    words = [b"a", b"ab", b"abab", b"babaab", b"", b"a" * 30]
    assert np.allclose(lattice.log_probability(words), [math.log(every(w) * p[b""]) for w in words])
    counts = lattice.expected_counts([b"ab"])
    whole, apart = p[b"ab"], p[b"a"] * p[b"b"]
    assert np.allclose(counts, [1, apart / (whole + apart), apart / (whole + apart), whole / (whole + apart), 0, 0])


def peak_bytes(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sums_of_many_texts_take_little_memory():
    rng = np.random.default_rng(3)
    offsets = np.arange(0, 2_000_001, 500)
    codes, values = rng.integers(0, 1000, offsets[-1]).astype(np.int32), rng.random(1000)
    found = list(lattice_lm.text_sums(codes, offsets, values, np.ones(1000, np.int64)))
    assert np.allclose(np.concatenate([s[0] for _, _, s in found]), values[codes].reshape(-1, 500).sum(1))
    assert all((n == 500).all() and (s[1] == 500).all() for _, n, s in found) and [a for a, _, _ in found] == list(range(0, 4000, lattice_lm.ROWS))
    assert peak_bytes(lambda: list(lattice_lm.text_sums(codes, offsets, values))) < 8_000_000  # a number for each word takes 16 MB


def test_fitting_takes_little_more_memory_than_the_model():
    size = 8 << toxicity.FEATURE_BITS
    assert peak_bytes(lambda: toxicity.fit([b"calm words", b"other words"], np.array([0, 1]))) < 5 * size


def test_document_scores(spark):
    rows = odd_documents(spark).union(documents(spark, [(i, prose(i), "a") for i in range(10, 60)]))
    found = lattice_lm.lattice_scores(rows, PIECES).collect()
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1
    tokens = lambda t: [w for w in (t or "").lower().encode().split()] + [b""]
    counts = collections.Counter(w for r in rows.collect() if not held(r.doc_id) for w in tokens(r.text))
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens(t))
    assert sorted(round(base(r.text), 4) for r in rows.collect()) == sorted(round(r.base_score, 4) for r in found)
    assert all(r.held_out == held(r.doc_id) and r.train_tokens == total and math.isfinite(r.score) and r.score < 0 for r in found)
    assert lattice_lm.lattice_scores(rows.limit(0), PIECES).count() == 0


def test_toxicity_of_held_out_documents(spark):
    # The insults are made up for the test.
    rows = [(i, prose(i) + (" you absolute grobnik" if i % 4 == 0 else ""), "a") for i in range(1, 400)]
    labels = spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i, _, _ in rows] + [(None, None, None), (2, 0, None)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows)
    found = toxicity.toxicity(docs.union(odd_documents(spark).where("doc_id is null or text is null or text = ''")), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id]
    assert len(held) > 50 and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 399 + 4
    assert toxicity.without_toxic(docs, labels).columns == docs.columns
    assert toxicity.without_toxic(docs, labels).count() < toxicity.without_toxic(docs, labels.limit(0)).count() == 399
    assert {r.score for r in toxicity.toxicity(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0


def test_sources_reach_their_targets(spark):
    pick = np.random.default_rng(1)
    rows = [(i, "w " * int(pick.integers(1, 60)), "abcd"[min(3, int(pick.exponential(0.8)))]) for i in range(4000)]
    docs = documents(spark, rows + [(-1, None, None), (-2, "one word", None), (None, "", "a")])
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 4003
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3 and r.source_size >= r.size
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    assert all(target[s] <= 3 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) <= 180 for s in target)
    free = [target[s] / w for s, w in zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2)) if target[s] < 3 * sizes[s] - 1e-6]
    assert np.allclose(free, free[0])
    assert sorted(map(str, mixing.mix_sources(docs).collect())) == sorted(map(str, found))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_mixing_odd_rows(spark):
    rows = odd_documents(spark)
    assert mixing.mix_sources(rows).count() == 11
    assert mixing.mixed(rows).count() == mixing.mix_sources(rows).groupBy().sum("copies").first()[0]
    assert mixing.mixed(rows.limit(0)).count() == 0


def test_nearest_against_brute_force(spark):
    random = np.random.default_rng(2)
    x = random.standard_normal((1500, 24)) * random.uniform(0.5, 2, (1500, 1))
    x[7] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("inf")] * 24), (None, x[0].tolist()), (5003, [1.0]), (3, x[3].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), 10).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, got in found.items():
        products = x @ x[q]
        products[q] = -np.inf
        assert [r for r, _, _ in sorted(got)] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got], [products[v] for _, v, _ in got])
        hits += len(set(np.argsort(-products)[:10]) & {v for _, v, _ in got})
    assert hits / 750 >= 0.9


def test_nearest_among_few(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (40, [-1.0, 0.1]), (3, [0.0, -5.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(20, 3), (20, 40), (40, 3), (40, 20)]
    assert nearest.nearest(table.limit(0), table).count() == 0
