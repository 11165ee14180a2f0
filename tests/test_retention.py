"""Churn by month and by feature value, on small rows and on the wide table."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tables import folder
from tenurekit.functions.dates import lit_date
from tenurekit.operators import labels
from tenurekit.plans import features, retention


def test_february_labels_are_those_of_the_single_month(spark):
    rows = [
        ("renews", "2017-01-20", "2017-02-19", False),
        ("renews", "2017-03-10", "2017-04-09", False),
        ("leaves", "2017-01-20", "2017-02-19", False),
        ("unclear", "2017-01-20", "2017-02-19", False),
        ("unclear", "2017-03-05", "2017-03-06", True),
        ("long", "2015-01-01", "2090-01-01", False),
    ]
    periods = spark.createDataFrame([(m, dt.date.fromisoformat(s), dt.date.fromisoformat(e), i) for m, s, e, i in rows], "msno string, start_date date, end_date date, is_indeterminate boolean")
    found = labels.monthly_churn_labels(periods, lit_date("2017-03-31"))
    february = {(r.msno, r.is_churn) for r in found.where("month = '2017-02-01'").collect()}
    assert february == {("renews", False), ("leaves", True), ("long", False)}
    assert february == {tuple(r) for r in labels.churn_by_gap(periods).collect()}
    assert found.agg(F.max("month")).first()[0] == dt.date(2017, 2, 1)
    assert labels.monthly_churn_labels(periods, F.lit(None).cast("date")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_each_feature_covers_the_wide_table(spark, sf):
    wide = features.wide_table_job(spark, folder(sf)).collect()
    expected = Counter()
    for row in wide:
        for name in retention.CATEGORICAL_FEATURES:
            value = row[name]
            text = None if value is None else str(value).lower() if isinstance(value, bool) else str(value)
            expected.update({(name, text, "members"): 1, (name, text, "derived"): int(bool(row.my_is_churn)), (name, text, "supplied"): int(bool(row.is_churn))})
    found = Counter()
    for r in retention.churn_by_category(spark, folder(sf)).collect():
        found.update({(r.feature, r.value, "members"): r.members, (r.feature, r.value, "derived"): r.derived_churned, (r.feature, r.value, "supplied"): r.supplied_churned})
        assert r.supplied_rate == r.supplied_churned / r.members
        assert r.value is None or "." not in r.value
    assert found == expected
