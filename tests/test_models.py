"""Model preparation and fitting against NumPy and hashlib on small made-up data."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurekit.operators import evaluation, models, prep


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = 0.8 * x1 + 0.6 * rng.normal(size=n)
    x3 = rng.exponential(size=n)
    logit = -0.4 + 1.3 * x1 - 0.7 * x3
    y = rng.random(n) < 1 / (1 + np.exp(-logit))
    rows = [(f"m{i}", float(a), float(b), float(c), bool(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, x3, y))]
    rows[0] = ("m0", None, rows[0][2], rows[0][3], rows[0][4])  # a missing value
    return spark.createDataFrame(rows, "msno string, x1 double, x2 double, x3 double, y boolean"), rows


def test_correlation_pairs_match_numpy(spark):
    df, rows = _frame(spark)
    got = {(r.col_a, r.col_b): r.r for r in prep.correlation_pairs(df, ["x1", "x2", "x3"]).collect()}
    arr = np.array([[np.nan if v is None else v for v in r[1:4]] for r in rows])
    names = ["x1", "x2", "x3"]
    for i in range(3):
        for j in range(i + 1, 3):
            both = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
            expected = np.corrcoef(arr[both, i], arr[both, j])[0, 1]
            assert got[(names[i], names[j])] == pytest.approx(expected, rel=1e-9)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(10)], "a double, b double")
    (row,) = prep.correlation_pairs(df, ["a", "b"]).collect()
    assert row.r is None


def _newton(x, y, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        info = x.T @ (x * w[:, None])
        beta = beta + np.linalg.solve(info, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    info = x.T @ (x * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_logistic_coefficients_match_newton(spark):
    df, rows = _frame(spark)
    train = df.where(F.col("x1").isNotNull())
    model = models.fit_logistic(train, ["x1", "x3"], "y")
    table = {r.term: r for r in models.coefficient_table(spark, model, ["x1", "x3"]).collect()}
    kept = [r for r in rows if r[1] is not None]
    x = np.array([[1.0, r[1], r[3]] for r in kept])
    y = np.array([1.0 if r[4] else 0.0 for r in kept])
    beta, se = _newton(x, y)
    for k, term in enumerate(["intercept", "x1", "x3"]):
        assert table[term].coefficient == pytest.approx(beta[k], rel=1e-5, abs=1e-7)
        assert table[term].std_error == pytest.approx(se[k], rel=1e-4)
        z = beta[k] / se[k]
        assert table[term].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-3, abs=1e-10)


def test_hash_split_follows_md5_rule(spark):
    ids = [f"id{i}+/x=" for i in range(300)] + ["MiXeD=", "mixed="]
    df = spark.createDataFrame([(m, i % 2 == 0) for i, m in enumerate(ids)], "msno string, my_is_churn boolean")
    got = {r.msno: r.split for r in prep.hash_split(df.repartition(3), 101207, 0.8).collect()}
    for m in ids:
        h = int(hashlib.md5(("101207" + m).encode()).hexdigest()[:8], 16)
        assert got[m] == ("train" if h / 2**32 < 0.8 else "test")
    share = sum(v == "train" for v in got.values()) / len(got)
    assert 0.7 < share < 0.9


def test_logistic_beats_majority_on_held_out_rows(spark):
    df, _ = _frame(spark, n=1200, seed=8)
    df = prep.hash_split(df.where(F.col("x1").isNotNull()), 5, 0.7)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    model = models.fit_logistic(train, ["x1", "x3"], "y")
    scored = models.logistic_scores(model, test, ["x1", "x3"], "y")
    pred = evaluation.score_with_threshold(scored.withColumn("label", F.col("y")), 0.5)
    m = evaluation.confusion_metrics(pred).collect()[0]
    majority = max(m.tp + m.fn, m.fp + m.tn) / (m.tp + m.fp + m.tn + m.fn)
    assert m.accuracy > majority
    area = evaluation.auc(scored.withColumn("label", F.col("y"))).collect()[0].auc
    assert area > 0.7


def test_one_hot_levels_mark_each_members_own_level(spark):
    rows = spark.createDataFrame([("a", "train", "x", 1), ("b", "train", None, 1), ("c", "test", "new", 2), ("d", "test", "x", 1)], "msno string, split string, kind string, n int")
    found = {(r.msno, r.column_name, r.level): r.indicator for r in prep.one_hot_levels(rows, ["kind", "n"], "split = 'train'").collect()}
    own = {("a", "kind", "x"), ("b", "kind", "null"), ("d", "kind", "x"), ("a", "n", "1"), ("b", "n", "1"), ("d", "n", "1")}
    assert found == {(m, c, v): int((m, c, v) in own) for m in "abcd" for c, v in [("kind", "x"), ("kind", "null"), ("n", "1")]}


@pytest.mark.parametrize("kind", ["part", "one class", "none complete", "empty"])
def test_no_coefficients_without_a_finite_estimate(spark, kind):
    # In "part", the second feature's high value always means churn.
    rows = [(float(i % 7) - 3, float(i % 5 == 0) * 2 - 0.4, i % 5 == 0 or i % 3 == 0) for i in range(300)]
    if kind == "one class":
        rows = [(a, b, False) for a, b, _ in rows]
    if kind == "none complete":
        rows = [(a, None, y) for a, _, y in rows]
    frame = spark.createDataFrame(rows if kind != "empty" else [], "a double, b double, y boolean")
    assert models.coefficient_table(spark, models.fit_logistic(frame, ["a", "b"], "y"), ["a", "b"]).count() == 0
    mixed = spark.createDataFrame([(float(i % 7) - 3, float(i % 5) - 2, i * 7 % 11 < 4) for i in range(300)], "a double, b double, y boolean")
    assert models.coefficient_table(spark, models.fit_logistic(mixed, ["a", "b"], "y"), ["a", "b"]).count() == 3
