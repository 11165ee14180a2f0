"""Classifiers side by side: on both churn labels and on two sets of features."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators import evaluation, models, prep
from tenurekit.plans import features, modeling
from tenurekit.sources import workspace

LABELS = {"derived": "my_is_churn", "supplied": "is_churn"}
CLASSIFIERS = ("tree", "logistic", "svm")
MODEL_KEYS = ["label", "features", "classifier", "split"]
SVM_DIMENSIONS = 100


def _fitted(classifier: str, rows: DataFrame, cols: list[str], label: str) -> DataFrame:
    """``rows`` with ``score``, by a classifier fitted on its training rows.

    If these hold one class only, it is what every row is taken for.
    """
    train = rows.where("split = 'train'")
    classes = [r[0] for r in train.select(label).distinct().collect()]
    if len(classes) < 2 or not cols:
        return rows.withColumn("score", F.lit(float(classes == [True])))
    if classifier == "tree":
        return models.score_model(models.fit_tree(train, cols, label, modeling.TREE_SWEEP[1]), rows, cols, label)
    if classifier == "logistic":
        model = LogisticRegression(labelCol="label_num", regParam=0.0).fit(models.assemble(train, cols, label))
        return models.score_model(model, rows, cols, label)
    moments = {c: m for c, m in prep.training_moments(train, cols).items() if m[1]}
    mapped, vector = models.random_fourier_features(prep.standardize_wide(rows, moments), list(moments), SVM_DIMENSIONS)
    return models.svm_scores(models.fit_svm(mapped.where("split = 'train'"), vector, label), mapped, vector, label)


def compare(inputs: dict[str, tuple[DataFrame, list[str]]], path: str) -> DataFrame:
    """Fit every classifier on every feature set and label, store all scores in ``path``, and evaluate them in one job.

    ``inputs`` has, by name, rows with ``split`` and both labels, and the columns to
    learn from.  Rows without a label or one of the columns are left out.  A row comes
    back for every combination, also where no member is left.
    """
    spark = next(iter(inputs.values()))[0].sparkSession

    def scores() -> DataFrame:
        parts = []
        for (features_name, (rows, cols)), (label_name, label), classifier in product(inputs.items(), LABELS.items(), CLASSIFIERS):
            complete = rows.select("split", F.col(label).alias("label"), *cols).dropna()
            found = _fitted(classifier, complete, cols, "label")
            parts.append(found.select(F.lit(label_name).alias("label_name"), F.lit(features_name).alias("features_name"), F.lit(classifier).alias("classifier"), "split", "score", "label"))
        return reduce(DataFrame.union, parts)

    scored = workspace.stage(spark, path, scores)
    found = evaluation.metrics_by(scored, ["label_name", "features_name", "classifier", "split"])
    found = found.withColumnsRenamed({"label_name": "label", "features_name": "features"})
    frame = spark.createDataFrame(list(product(LABELS, inputs, CLASSIFIERS, ("train", "test"))), ", ".join(f"{k} string" for k in MODEL_KEYS))
    return frame.join(found, MODEL_KEYS, "left").fillna(0, subset=["tp", "fp", "tn", "fn"])


def classifier_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tree, logistic regression and radial SVM on the derived and the supplied label,
    with the 15 most important features and with the principal components."""
    root = workspace.job_dir(spark, "classifier_comparison_job", folder)
    wide, _, _ = features.split_tables(spark, folder)
    ranked = workspace.stage(spark, f"{root}/top_features", lambda: modeling.feature_importance(spark, folder))
    top = [r.feature for r in ranked.orderBy("rank").collect()]
    components = workspace.stage(spark, f"{root}/components", lambda: modeling.pca_projection(spark, folder))
    pcs = [c for c in components.columns if c.startswith("pc")]
    labelled = components.select("msno", *pcs).join(wide.select("msno", "split", *LABELS.values()), "msno")
    inputs = workspace.stage(spark, f"{root}/labelled_components", lambda: labelled)
    return compare({"top15": (wide, top), "components": (inputs, pcs)}, f"{root}/scores")
