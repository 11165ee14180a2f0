"""Churn classifiers on Spark MLlib, and their evaluation on training and test rows.

Fitting is distributed by MLlib (trees, forests, GLM, linear SVM).  The
significance tree is built level by level: one grouped count per level gives
every node's per-feature, per-bin class counts, and the split decision runs on
those small tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tenurekit.operators import evaluation
from tenurekit.sources import workspace

KEY = "msno"
#: A standard error from which a logistic coefficient counts as not estimated.
LARGEST_ERROR = 1000.0


def assemble(df: DataFrame, cols: list[str], label: str, out: str = "features") -> DataFrame:
    """Feature vector and a 0/1 ``label_num`` column; rows with a null feature or label are left out."""
    complete = df.dropna(subset=list(cols) + [label])
    vec = VectorAssembler(inputCols=list(cols), outputCol=out)
    return vec.transform(complete.withColumn("label_num", F.col(label).cast("double")))


def positive_probability(pred: DataFrame, col: str = "probability") -> DataFrame:
    # A model that saw a single class has a one-element vector: the positive
    # class then has probability 0.
    return pred.withColumn("score", F.coalesce(F.get(vector_to_array(col), 1), F.lit(0.0)))


def evaluate(scored: DataFrame, model: str, dataset: str, label: str, threshold: float = 0.5) -> DataFrame:
    """Confusion metrics and AUC of ``score`` against ``label`` as one row.

    The (score, label) pairs are stored once in the checkpoint folder, so the
    model is applied once however many passes the metrics take.
    """
    workspace.checkpoint_root(scored.sparkSession)
    s = scored.select(F.col("score"), F.col(label).cast("boolean").alias("label")).checkpoint()
    metrics = evaluation.confusion_metrics(evaluation.score_with_threshold(s, threshold))
    area = evaluation.auc(s).select(F.lit(1).alias("_k"), "auc")
    return metrics.withColumn("_k", F.lit(1)).join(area, "_k", "inner").select(
        F.lit(model).alias("model"), F.lit(dataset).alias("dataset"), *metrics.columns, "auc"
    )


def fit_tree(train: DataFrame, cols: list[str], label: str, min_info_gain: float, min_instances: int = 10, max_depth: int = 10):
    data = assemble(train, cols, label)
    tree = DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label_num",
        minInstancesPerNode=min_instances,
        minInfoGain=min_info_gain,
        maxDepth=max_depth,
        seed=7,
    )
    return tree.fit(data)


def fit_forest(train: DataFrame, cols: list[str], label: str, trees: int = 100, seed: int = 7):
    data = assemble(train, cols, label)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_num", numTrees=trees, featureSubsetStrategy="sqrt", seed=seed
    )
    return forest.fit(data)


def score_model(model, rows: DataFrame, cols: list[str], label: str) -> DataFrame:
    return positive_probability(model.transform(assemble(rows, cols, label)))


def importance_table(spark, model, cols: list[str], top: int | None = None) -> DataFrame:
    """Features ranked by the model's importance (a table as long as the feature list)."""
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(cols, imp), key=lambda t: (-t[1], t[0]))
    if top is not None:
        ranked = ranked[:top]
    rows = [(i + 1, c, float(v)) for i, (c, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def fit_logistic(train: DataFrame, cols: list[str], label: str):
    """Unpenalised binomial GLM by iteratively reweighted least squares; None without complete rows."""
    data = assemble(train, cols, label)
    if data.isEmpty():
        return None
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="features", labelCol="label_num", maxIter=50, regParam=0.0
    )
    return glm.fit(data)


def coefficient_table(spark, model, cols: list[str]) -> DataFrame:
    """``(term, coefficient, std_error, p_value)`` with the intercept first, for features of unit variance.

    Empty when there is no finite estimate: without rows, with one class only, or when
    some combination of features tells a class apart.  Coefficients then grow until the
    fit stops, and the rows say next to nothing on them: standard errors explode.
    """
    schema = "term string, coefficient double, std_error double, p_value double"
    if model is None:
        return spark.createDataFrame([], schema)
    summary = model.summary
    coefs = [float(model.intercept)] + [float(v) for v in model.coefficients]
    try:
        ses = list(summary.coefficientStandardErrors)
        pvs = list(summary.pValues)
    except Exception:
        ses, pvs = [None] * len(coefs), [None] * len(coefs)
    # MLlib lists the intercept last in these arrays.
    ses = [ses[-1]] + ses[:-1]
    pvs = [pvs[-1]] + pvs[:-1]
    terms = ["intercept"] + list(cols)
    rows = [(t, c, float(s) if s is not None else None, float(p) if p is not None else None) for t, c, s, p in zip(terms, coefs, ses, pvs)]
    separated = not summary.nullDeviance > 1e-9 or summary.deviance <= 1e-6 * summary.nullDeviance
    if separated or not all(math.isfinite(c) for c in coefs) or any(s is not None and not s < LARGEST_ERROR for _, _, s, _ in rows):
        rows = []
    return spark.createDataFrame(rows, schema)


def logistic_scores(model, rows: DataFrame, cols: list[str], label: str) -> DataFrame:
    return model.transform(assemble(rows, cols, label)).withColumnRenamed("prediction", "score")


# ---------------------------------------------------------------- kernel SVM


def random_fourier_features(df: DataFrame, cols: list[str], dims: int = 100, gamma: float | None = None, seed: int = 11):
    """Map standardised features through random Fourier features of the radial
    kernel ``exp(-gamma |x - y|^2)`` (Rahimi and Recht, 2007):
    ``sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)`` and ``b ~ U(0, 2 pi)``.

    The projection is a vectorised pandas UDF: each Arrow batch becomes one NumPy
    matrix product.  Returns the frame with a ``rff`` vector column and its name.
    """
    d = len(cols)
    gamma = 1.0 / d if gamma is None else gamma
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(dims, d))
    b = rng.uniform(0.0, 2 * math.pi, size=dims)
    scale = math.sqrt(2.0 / dims)

    @pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        mat = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, d))
        z = scale * np.cos(mat @ w.T + b)
        return pd.Series(list(z))

    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return df.withColumn("rff", array_to_vector(project(arr))), "rff"


def _vector_input(df: DataFrame, col: str, label: str) -> DataFrame:
    return df.dropna(subset=[label]).withColumn("features", F.col(col)).withColumn("label_num", F.col(label).cast("double"))


def fit_svm(train: DataFrame, col: str, label: str, reg: float = 0.01):
    """Linear SVM on a vector column (such as random Fourier features)."""
    data = _vector_input(train, col, label)
    return LinearSVC(featuresCol="features", labelCol="label_num", regParam=reg, maxIter=100).fit(data)


def svm_scores(model, rows: DataFrame, col: str, label: str) -> DataFrame:
    """Margins squashed to (0, 1) with the logistic function (not calibrated probabilities)."""
    out = model.transform(_vector_input(rows, col, label))
    margin = F.coalesce(F.get(vector_to_array("rawPrediction"), 1), F.lit(-50.0))
    return out.withColumn("score", 1.0 / (1.0 + F.exp(-margin)))


# ---------------------------------------------------------------- significance tree


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper gamma)."""
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(500):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    b = z + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 500):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(-z + a * math.log(z) - gln) * h)


def _chi2(table: np.ndarray) -> tuple[float, int]:
    table = table[table.sum(axis=1) > 0]
    table = table[:, table.sum(axis=0) > 0]
    if table.shape[0] < 2 or table.shape[1] < 2:
        return 0.0, 0
    n = table.sum()
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / n
    return float(((table - expected) ** 2 / expected).sum()), (table.shape[0] - 1) * (table.shape[1] - 1)


def fit_significance_tree(
    train: DataFrame,
    cols: list[str],
    label: str,
    alpha: float = 0.05,
    bins: int = 16,
    max_depth: int = 5,
    min_split: int = 20,
) -> list[dict]:
    """A conditional inference tree on binned features.

    At each node, every feature is tested for independence from the label with a
    chi-square test on its bins, Bonferroni-adjusted over the features; the node
    splits only when the smallest adjusted p-value is below ``alpha``, at the bin
    boundary with the largest 2x2 chi-square.  Each level costs one distributed
    grouped count over (node, feature, bin, label).
    """
    # The rows are read once per tree level: store them once in the session's
    # checkpoint folder.  Dropping incomplete rows after the store keeps the many
    # not-null conditions out of the upstream plan, where constraint inference
    # over filled columns and joins grows very large.
    workspace.checkpoint_root(train.sparkSession)
    data = train.select(*cols, F.col(label).cast("int").alias("_y")).checkpoint().dropna()
    probs = [i / bins for i in range(1, bins)]
    cuts = data.approxQuantile(list(cols), probs, 0.001)
    cuts = [sorted(set(c)) for c in cuts]

    def bin_expr(j):
        expr = F.lit(0)
        for edge in cuts[j]:
            expr = expr + F.when(F.col(cols[j]) > F.lit(edge), 1).otherwise(0)
        return expr

    binned = data.select(*[bin_expr(j).alias(f"b{j}") for j in range(len(cols))], "_y", F.lit(1).alias("_node"))
    nodes = []
    frontier = {1: 0}
    for depth in range(max_depth + 1):
        long = binned.select(
            "_node",
            "_y",
            F.explode(F.array(*[F.struct(F.lit(j).alias("f"), F.col(f"b{j}").alias("bin")) for j in range(len(cols))])).alias("fb"),
        )
        counts = long.groupBy("_node", "fb.f", "fb.bin", "_y").count().collect()
        tables = {}
        for r in counts:
            t = tables.setdefault((r["_node"], r["f"]), np.zeros((bins + 1, 2)))
            t[r["bin"], r["_y"]] += r["count"]
        splits = {}
        for node in sorted(frontier):
            if (node, 0) not in tables:
                continue
            base = tables[(node, 0)]
            n = int(base.sum())
            rate = float(base[:, 1].sum() / n) if n else None
            best = None
            for j in range(len(cols)):
                stat, dof = _chi2(tables[(node, j)])
                if dof == 0:
                    continue
                p = min(1.0, chi2_sf(stat, dof) * len(cols))
                if best is None or p < best[0]:
                    best = (p, j)
            record = {"node": node, "depth": depth, "rows": n, "churn_rate": rate, "feature": None, "threshold": None, "p_value": best[0] if best else None}
            if best and best[0] < alpha and n >= min_split and depth < max_depth:
                j = best[1]
                t = tables[(node, j)]
                cum = np.cumsum(t, axis=0)
                total = t.sum(axis=0)
                best_cut, best_stat = None, -1.0
                for k in range(len(cuts[j])):
                    left = cum[k]
                    right = total - left
                    stat, dof = _chi2(np.vstack([left, right]))
                    if dof and stat > best_stat:
                        best_cut, best_stat = k, stat
                if best_cut is not None:
                    record["feature"] = cols[j]
                    record["threshold"] = float(cuts[j][best_cut])
                    splits[node] = (j, best_cut)
            nodes.append(record)
        if not splits:
            break
        route = F.col("_node")
        for node, (j, k) in splits.items():
            route = F.when(F.col("_node") == node, F.when(F.col(f"b{j}") <= k, 2 * node).otherwise(2 * node + 1)).otherwise(route)
        binned = binned.withColumn("_node", route)
        frontier = {2 * n_: 0 for n_ in splits} | {2 * n_ + 1: 0 for n_ in splits}
    return nodes
