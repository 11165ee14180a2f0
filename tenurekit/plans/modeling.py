"""Jobs from the wide table to selected, transformed features and evaluated models.

All statistics are fitted on the training rows of the stored split and applied
unchanged to the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators import evaluation, models, prep
from tenurekit.plans import common as C
from tenurekit.plans import features as FP

LABEL = "my_is_churn"
CATEGORICAL = ["city", "gender", "registered_via", "last_pay_method", "pay_method_mode"]
LOGISTIC_FEATURES = ["days_since_init_regist", "gaps_count", "total_gap_len", "actual_paid_sum", "w4_mtotal", "last4WeekOnLine"]
TREE_SWEEP = (0.01, 0.005, 0.002)
TOP_FEATURES = 15
METRICS_SCHEMA = (
    "model string, dataset string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, sensitivity double, precision double, auc double"
)


def _numeric(wide: DataFrame) -> list[str]:
    return prep.numeric_columns(wide.drop("split"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    wide, train, _ = FP.split_tables(spark, folder)
    return prep.correlation_pairs(train, _numeric(wide))


def correlated_groups(spark: SparkSession, folder: str) -> DataFrame:
    wide, train, _ = FP.split_tables(spark, folder)
    cols = _numeric(wide)
    return prep.correlated_groups(prep.correlation_pairs(train, cols), cols)


def select_uncorrelated(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows restricted to the columns chosen on training rows."""
    wide, train, _ = FP.split_tables(spark, folder)
    chosen = prep.select_uncorrelated(train, _numeric(wide))
    return wide.select("msno", "split", LABEL, *chosen)


def screen_columns(spark: SparkSession, folder: str) -> DataFrame:
    wide, train, _ = FP.split_tables(spark, folder)
    cols = [c for c in wide.columns if c not in ("msno", "my_is_churn", "is_churn", "split")]
    return prep.screen_columns(train, cols)


def categorical_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    _, train, _ = FP.split_tables(spark, folder)
    return prep.cramers_v(train, CATEGORICAL)


def model_categories(spark: SparkSession, folder: str) -> DataFrame:
    return prep.model_categories(FP.wide_table_job(spark, folder))


def skew_transforms(spark: SparkSession, folder: str) -> DataFrame:
    return prep.skew_transforms(FP.wide_table_job(spark, folder))


def log_shift(spark: SparkSession, folder: str) -> DataFrame:
    return prep.log_shift(FP.wide_table_job(spark, folder))


def _moments(spark: SparkSession, folder: str):
    wide, train, _ = FP.split_tables(spark, folder)
    cols = _numeric(wide)
    return wide, prep.training_moments(train, cols)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    wide, moments = _moments(spark, folder)
    return prep.standardize(wide, moments)


def _encoded(spark: SparkSession, folder: str) -> DataFrame:
    wide, _, _ = FP.split_tables(spark, folder)
    cats = prep.model_categories(wide)
    return wide.select("msno", "split", "gender", F.col("registered_via").cast("string").alias("registered_via")).join(cats, "msno")


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    rows = _encoded(spark, folder)
    return prep.one_hot_levels(rows, ["city", "last_pay_method", "pay_method_mode", "gender", "registered_via"], F.col("split") == "train")


def _pca(spark: SparkSession, folder: str):
    wide, train, _ = FP.split_tables(spark, folder)
    cols = prep.usable_pca_columns(train, _numeric(wide))
    assembler, scaler, pca = prep.fit_pca(train, cols) if cols else (None, None, None)
    return wide, cols, assembler, scaler, pca


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    _, cols, _, _, pca = _pca(spark, folder)
    if not cols:
        return spark.createDataFrame([], "component int, variance_share double, cumulative double, kept boolean")
    return prep.pca_variance_table(spark, pca)


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows on the components kept for 95% of the variance."""
    wide, cols, assembler, scaler, pca = _pca(spark, folder)
    if not cols:
        return wide.select("msno", "split", LABEL)
    k = prep.kept_components(pca)
    return prep.project(wide, assembler, scaler, pca, k, keep=("msno", "split", LABEL))


def _components(spark: SparkSession, folder: str):
    proj = pca_projection(spark, folder)
    pcs = [c for c in proj.columns if c.startswith("pc")]
    return proj, pcs


def _evaluate_both(scorer, name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    return models.evaluate(scorer(train), name, "train", LABEL).unionByName(models.evaluate(scorer(test), name, "test", LABEL))


def decision_tree_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Trees for three minimum information gains, on selected features and on
    principal components, each evaluated on training and test rows."""
    wide, train, test = FP.split_tables(spark, folder)
    if train.isEmpty():
        return spark.createDataFrame([], METRICS_SCHEMA)
    chosen = prep.select_uncorrelated(train, _numeric(wide))
    proj, pcs = _components(spark, folder)
    results = []
    # Trees read a missing share (no listening) as 0.
    for inputs, rows, cols in (("selected", wide.fillna(0, subset=chosen), chosen), ("components", proj, pcs)):
        tr, te = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
        for gain in TREE_SWEEP:
            model = models.fit_tree(tr, cols, LABEL, gain)
            name = f"tree_{inputs}_gain{gain}"
            results.append(_evaluate_both(lambda d: models.score_model(model, d, cols, LABEL), name, tr, te))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top features by importance in a tree fitted on all numeric features."""
    wide, train, _ = FP.split_tables(spark, folder)
    if train.isEmpty():
        return spark.createDataFrame([], "rank int, feature string, importance double")
    cols = _numeric(wide)
    filled = train.fillna(0, subset=cols)
    model = models.fit_tree(filled, cols, LABEL, TREE_SWEEP[-1])
    return models.importance_table(spark, model, cols, top=TOP_FEATURES)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree forest on the kept components: held-out metrics and importance."""
    proj, pcs = _components(spark, folder)
    if not pcs:
        return spark.createDataFrame([], f"{METRICS_SCHEMA}, importance string")
    tr, te = proj.where(F.col("split") == "train"), proj.where(F.col("split") == "test")
    model = models.fit_forest(tr, pcs, LABEL, trees=100)
    metrics = _evaluate_both(lambda d: models.score_model(model, d, pcs, LABEL), "forest_components", tr, te)
    imp = models.importance_table(spark, model, pcs)
    joined = metrics.withColumn("_k", F.lit(1)).join(
        imp.groupBy().agg(F.to_json(F.collect_list(F.struct("feature", "importance"))).alias("importance")).withColumn("_k", F.lit(1)),
        "_k",
    )
    return joined.drop("_k")


def _logistic_inputs(spark: SparkSession, folder: str, cols: list[str]):
    wide, moments = _moments(spark, folder)
    z = prep.standardize_wide(wide.select("msno", "split", LABEL, *cols), {c: moments[c] for c in cols})
    return z.where(F.col("split") == "train"), z.where(F.col("split") == "test")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _logistic_inputs(spark, folder, LOGISTIC_FEATURES)
    model = models.fit_logistic(train, LOGISTIC_FEATURES, LABEL)
    return models.coefficient_table(spark, model, LOGISTIC_FEATURES)


def logistic_refit(spark: SparkSession, folder: str, drop=None, p_cut: float = 0.05) -> DataFrame:
    """Refit without the weak terms: the given ``drop`` list, or by default the
    terms whose p-value in the first fit is at least ``p_cut``."""
    train, test = _logistic_inputs(spark, folder, LOGISTIC_FEATURES)
    first = models.coefficient_table(spark, models.fit_logistic(train, LOGISTIC_FEATURES, LABEL), LOGISTIC_FEATURES)
    if drop is None:
        drop = [r.term for r in first.where((F.col("term") != "intercept") & (F.col("p_value") >= p_cut)).collect()]
    keep = [c for c in LOGISTIC_FEATURES if c not in set(drop)] or LOGISTIC_FEATURES[:1]
    model = models.fit_logistic(train, keep, LABEL)
    return models.coefficient_table(spark, model, keep)


def svm_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Radial-kernel SVM via random Fourier features on the standardised selected
    features, evaluated on training and test rows."""
    wide, train, _ = FP.split_tables(spark, folder)
    if train.isEmpty():
        return spark.createDataFrame([], METRICS_SCHEMA)
    chosen = prep.select_uncorrelated(train, _numeric(wide))
    moments = prep.training_moments(train, chosen)
    usable = [c for c in chosen if moments[c][1] not in (None, 0.0)]
    z = prep.standardize_wide(wide.select("msno", "split", LABEL, *usable), {c: moments[c] for c in usable}).fillna(0.0, subset=usable)
    mapped, feats = models.random_fourier_features(z, usable)
    tr, te = mapped.where(F.col("split") == "train"), mapped.where(F.col("split") == "test")
    model = models.fit_svm(tr, feats, LABEL)
    return _evaluate_both(lambda d: models.svm_scores(model, d, feats, LABEL), "svm_rbf_selected", tr, te)


def significance_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes of a conditional inference tree on the selected features."""
    wide, train, _ = FP.split_tables(spark, folder)
    chosen = prep.select_uncorrelated(train, _numeric(wide))
    nodes = models.fit_significance_tree(train.fillna(0, subset=chosen), chosen, LABEL)
    return spark.createDataFrame(
        [(n["node"], n["depth"], n["rows"], n["churn_rate"], n["feature"], n["threshold"], n["p_value"]) for n in nodes],
        "node long, depth int, rows long, churn_rate double, feature string, threshold double, p_value double",
    )


def churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Select features on training rows, fit tree, forest, logistic regression and
    SVM, and report each model's metrics on training and test rows."""
    wide, train, _ = FP.split_tables(spark, folder)
    chosen = prep.select_uncorrelated(train, _numeric(wide))
    moments = prep.training_moments(train, chosen)
    usable = [c for c in chosen if moments[c][1] not in (None, 0.0)]
    z = prep.standardize_wide(wide.select("msno", "split", LABEL, *usable), {c: moments[c] for c in usable}).fillna(0.0, subset=usable)
    tr, te = z.where(F.col("split") == "train"), z.where(F.col("split") == "test")
    tree = models.fit_tree(tr, usable, LABEL, TREE_SWEEP[1])
    forest = models.fit_forest(tr, usable, LABEL)
    logit = models.fit_logistic(tr, usable, LABEL)
    parts = [
        _evaluate_both(lambda d: models.score_model(tree, d, usable, LABEL), "tree", tr, te),
        _evaluate_both(lambda d: models.score_model(forest, d, usable, LABEL), "forest", tr, te),
        _evaluate_both(lambda d: models.logistic_scores(logit, d, usable, LABEL), "logistic", tr, te),
    ]
    mapped, feats = models.random_fourier_features(z, usable)
    mtr, mte = mapped.where(F.col("split") == "train"), mapped.where(F.col("split") == "test")
    svm = models.fit_svm(mtr, feats, LABEL)
    parts.append(_evaluate_both(lambda d: models.svm_scores(svm, d, feats, LABEL), "svm", mtr, mte))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- stand-in scores


def stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A fixed score per labelled member with transactions: (cancellations + 1) /
    (rows + 2) over both releases; label from the supplied labels."""
    tx = C.transactions(spark, folder)
    per = tx.groupBy("msno").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_cancel")).alias("c"))
    labels = C.train_labels(spark, folder)
    return per.join(labels, "msno", "inner").select(
        "msno", ((F.col("c") + 1) / (F.col("n") + 2)).alias("score"), F.col("is_churn").alias("label")
    )


def score_with_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.score_with_threshold(stand_in_scores(spark, folder), 0.5)


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_metrics(score_with_threshold(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(stand_in_scores(spark, folder))


def auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.auc(stand_in_scores(spark, folder))
