"""Importance draws and the comparison of sources, against plain computations."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F
from rows import documents, odd_documents, prose

from tenurekit.llm import importance, source_audit


def lower(text):
    return (text or "").encode().lower().decode()


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected_draw(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], target))
    big_s, big_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))
    rows = {}
    for i, text in docs:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        words, found = features(text)
        weight = sum(map(gain, found))
        rows[i] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    usable = sorted((-r[3], i) for i, r in rows.items() if r[0] >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(usable[: 5 * len(usable) // 100])}
    return {(i, *r[1:], ranks.get(i)) for i, r in rows.items()}


def test_draws_equal_a_plain_computation(spark):
    texts = [prose(i, 5 + i % 40) for i in range(150)] + [None, "", " \n", "one", "One  TWO", "É é 你好 12", "...", "x" * 5000, "far " * 9000]
    rows = list(enumerate(texts))
    target = [prose(3, 90), None, "river stone"]
    frame = documents(spark, [(i, t, "a") for i, t in rows]).repartition(5)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.drawn(frame, bench)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in found.collect()} == expected_draw(rows, target)


def test_draws_from_odd_and_empty_tables(spark):
    bench = spark.createDataFrame([], "text string")
    assert importance.drawn(odd_documents(spark), bench).count() == odd_documents(spark).count()
    assert importance.drawn(odd_documents(spark).where(F.lit(False)), bench).count() == 0


def expected_divergence(docs, least_docs=3):
    counts, within = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    out = set()
    for lang, having in within.items():
        kept = [t for t, n in having.items() if n >= least_docs]
        sources = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        distance = lambda a, b, t: (a[t] - b[t]) ** 2 // b[t]
        for s in sources:
            pairs = [(-sum(distance(p[s], p[o], t) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-distance(p[s], whole, t), t.encode()) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, s, part, i.decode(), -v, k + 1) for k, (v, i) in enumerate(items)}
    return out


def test_divergence_equals_a_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 10)  # several blocks
    rows = [("en" if i % 3 else "de", f"s{i % 4}", prose(i, 10 + i)) for i in range(60)]
    rows += [(None, None, "Él él ÉL a a"), (None, None, "a É"), (None, "", "a"), ("fr", "x", "once"), ("fr", "y", None), ("en", "blank", " 12 "), ("en", "s1", "river " * 4000), ("en", "s1", "river " * 4000)]
    frame = spark.createDataFrame([(*r, "n", 1) for r in rows], "lang string, source string, text string, n string, total int").repartition(4)
    found = source_audit.divergence(frame)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == expected_divergence(rows)
    assert source_audit.divergence(frame.where(F.lit(False))).count() == 0


def test_shares_of_very_large_counts_are_exact():
    import numpy as np

    counts, total = np.array([0, 5, 10**12, 3 * 10**15]), 4 * 10**15 + 7
    assert source_audit.billionths(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
