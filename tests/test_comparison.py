"""The comparison of classifiers on small made-up features."""

import random
import uuid

from tenurekit.plans import comparison, modeling
from tenurekit.sources import workspace
from tenurekit.sources.schemas import RAW_SCHEMAS


def test_every_combination_is_evaluated(spark):
    pick = random.Random(2)
    rows = []
    for i in range(400):
        a, b = pick.gauss(0, 1), pick.gauss(0, 1)
        rows.append(("train" if i % 5 else "test", a * a + b * b > 2, False if i % 9 else None, a, b if i % 50 else None, 1.0))
    frame = spark.createDataFrame(rows, "split string, my_is_churn boolean, is_churn boolean, a double, b double, same double")
    path = f"{workspace.checkpoint_root(spark)}/compared-{uuid.uuid4().hex}"
    found = {tuple(r)[:4]: r for r in comparison.compare({"top15": (frame, ["a", "b", "same"]), "components": (frame, ["a"])}, path).collect()}
    assert len(found) == 24
    for key, row in found.items():
        complete = [r for r in rows if r[0] == key[3] and (r[4] is not None or key[1] == "components") and (r[2] is not None or key[0] == "derived")]
        assert row.tp + row.fp + row.tn + row.fn == len(complete)
        if key[0] == "supplied":  # one class: it is always predicted
            assert (row.tn, row.auc) == (len(complete), None)
    # Churn lies outside a circle, which no straight line tells apart.
    auc = lambda classifier: found["derived", "top15", classifier, "test"].auc
    assert auc("tree") > 0.85 and auc("svm") > 0.85 and auc("logistic") < 0.75


def test_models_without_any_rows(spark):
    path = f"{workspace.checkpoint_root(spark)}/empty-{uuid.uuid4().hex}"
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    for job in (modeling.pca_components, modeling.pca_projection, modeling.decision_tree_sweep, modeling.feature_importance, modeling.random_forest, modeling.svm_classifier):
        assert job(spark, path).count() == 0
    rows = comparison.classifier_comparison_job(spark, path).collect()
    assert len(rows) == 24 and all(r.tp + r.fp + r.tn + r.fn == 0 and r.auc is None for r in rows)
