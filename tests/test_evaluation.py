"""Scoring and evaluation operators against brute-force counts on small built inputs."""

import random

import pytest

from tenurekit.operators import evaluation


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label boolean")


def _brute_roc(rows):
    scores = sorted({s for s, _ in rows if s is not None}, reverse=True)
    pos = sum(1 for s, y in rows if y and s is not None)
    neg = sum(1 for s, y in rows if not y and s is not None)
    out = {}
    for t in scores:
        tp = sum(1 for s, y in rows if s is not None and s >= t and y)
        fp = sum(1 for s, y in rows if s is not None and s >= t and not y)
        out[t] = (tp / pos, fp / neg)
    return out


def _brute_auc(rows):
    p = [s for s, y in rows if y and s is not None]
    n = [s for s, y in rows if not y and s is not None]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in p for b in n)
    return wins / (len(p) * len(n))


def _rows(seed, n=300):
    rng = random.Random(seed)
    rows = [(round(rng.random(), 2), rng.random() < 0.3) for _ in range(n)]
    rows += [(0.5, True), (0.5, False), (0.5, False), (None, True)]  # ties and a missing score
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_running_counts_match_brute_force(spark, buckets):
    rows = _rows(7)
    counts = evaluation.score_counts(_scored(spark, rows))
    got = {r.threshold: (r.tp, r.fp, r.P, r.N) for r in evaluation.descending_running_counts(counts, buckets).collect()}
    for t in {s for s, _ in rows if s is not None}:
        tp = sum(1 for s, y in rows if s is not None and s >= t and y)
        fp = sum(1 for s, y in rows if s is not None and s >= t and not y)
        assert got[t][:2] == (tp, fp)
    assert len(got) == len({s for s, _ in rows if s is not None})


def test_roc_curve_matches_brute_force(spark):
    rows = _rows(11)
    curve = evaluation.roc_curve(_scored(spark, rows)).collect()
    expected = _brute_roc(rows)
    origin = [r for r in curve if r.threshold is None]
    assert len(origin) == 1 and origin[0].tpr == 0.0 and origin[0].fpr == 0.0
    got = {r.threshold: (r.tpr, r.fpr) for r in curve if r.threshold is not None}
    assert set(got) == set(expected)
    for t, (tpr, fpr) in expected.items():
        assert got[t] == pytest.approx((tpr, fpr))


def test_auc_matches_pairwise_count(spark):
    rows = _rows(5)
    r = evaluation.auc(_scored(spark, rows)).collect()[0]
    assert r.positives == sum(1 for s, y in rows if y and s is not None)
    assert r.auc == pytest.approx(_brute_auc(rows))


def test_auc_of_one_class_is_null(spark):
    r = evaluation.auc(_scored(spark, [(0.2, True), (0.9, True)])).collect()[0]
    assert r.negatives == 0 and r.auc is None


def test_threshold_is_strict_and_confusion_counts(spark):
    rows = [(0.5, True), (0.51, True), (0.2, False), (0.9, False), (None, True)]
    pred = evaluation.score_with_threshold(_scored(spark, rows), 0.5)
    flags = sorted((r.score if r.score is not None else -1.0, r.predicted) for r in pred.collect())
    assert flags == [(-1.0, False), (0.2, False), (0.5, False), (0.51, True), (0.9, True)]
    m = evaluation.confusion_metrics(pred).collect()[0]
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 1, 1, 2)
    assert m.accuracy == pytest.approx(2 / 5)
    assert m.sensitivity == pytest.approx(1 / 3)
    assert m.precision == pytest.approx(1 / 2)


def test_area_with_many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.range(20_000).selectExpr("id / 20000D as score", "pmod(hash(id), 20000) < id as label")
    pairs = sorted((r.score, r.label) for r in rows.collect())
    seen = won = 0
    for _, label in pairs:
        won += (not label and 0) or (label and seen)
        seen += not label
    counts = evaluation.score_counts(rows)
    try:
        found = evaluation.descending_running_counts(counts, 5000).orderBy("threshold").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        area = evaluation.auc(rows).first().auc
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert abs(area - won / (seen * (len(pairs) - seen))) < 1e-9
    left = sum(label for _, label in pairs)
    for row, (score, label) in zip(found, pairs, strict=True):
        assert (row.threshold, row.tp) == (score, left)
        left -= label


@pytest.mark.parametrize("buckets", [2, 7])
def test_metrics_of_many_models_at_once(spark, buckets):
    models = {name: [(s, y) for s, y in _rows(seed) if s is not None] for seed, name in enumerate("abc")}
    models["one class"] = [(0.2, False), (0.7, False)]
    frame = spark.createDataFrame([(m, s, y) for m, rows in models.items() for s, y in rows], "model string, score double, label boolean")
    found = {r.model: r for r in evaluation.metrics_by(frame, ["model"], buckets=buckets).collect()}
    for name, rows in models.items():
        row = found[name]
        assert (row.tp, row.fp, row.tn, row.fn) == tuple(sum(1 for s, y in rows if (s > 0.5) is up and y is is_pos) for up, is_pos in ((True, True), (True, False), (False, False), (False, True)))
        assert row.accuracy == pytest.approx((row.tp + row.tn) / len(rows))
        assert row.auc is None if name == "one class" else row.auc == pytest.approx(_brute_auc(rows))
