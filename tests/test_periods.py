"""Effective periods: spans against their SQL statement, row ids, reruns and derived tables."""

import pytest
from pyspark.sql import functions as F

from tables import folder
from helpers import assert_same_rows, duck, rows_of
from tenurekit.operators import periods
from tenurekit.plans import billing
from tenurekit.plans import sql as oracle
from tenurekit.sources import readers, schemas


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spans_match_sql(spark, sf):
    per = billing.effective_periods(spark, folder(sf))
    _, expected = duck(sf, oracle.load("_effective_period_spans"))
    assert_same_rows(rows_of(per.select("msno", "start_date", "end_date", "is_indeterminate")), expected)


@pytest.mark.parametrize("sf", ["odd"])
def test_ids_are_distinct_and_null_only_on_indeterminate_rows(spark, sf):
    per = billing.effective_periods(spark, folder(sf))
    bad = per.where(F.col("tid").isNull() != F.col("is_indeterminate")).count()
    assert bad == 0
    ids = per.where(F.col("tid").isNotNull())
    assert ids.count() == ids.select("tid").distinct().count()


def test_rerun_returns_the_same_table(spark):
    first = sorted(rows_of(billing.effective_periods(spark, folder("odd"))), key=repr)
    again = sorted(rows_of(billing.effective_periods(spark, folder("odd"))), key=repr)
    assert first == again


def test_stored_rows_lie_in_order_of_members(spark, tmp_path):
    for table in readers.RELEASES:
        rows = [(f"m{i * 37 % 100:02}", 41, 30, 149, 149, 1, 20170101, 20170131, 0) for i in range(100)]
        spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(str(tmp_path / f"{table}.parquet"))
    typed, corrected, _ = billing.period_stages(spark, str(tmp_path))
    for file in typed.inputFiles() + corrected.inputFiles():
        ids = [r.msno for r in spark.read.parquet(file).select("msno").collect()]
        assert ids == sorted(ids)


def test_only_members_who_cancelled_are_cut(spark):
    """A purchase on a cancelling day, one before it, and a member who never cancelled."""
    rows = [
        ("a", 1, False, "2017-01-01", "2017-01-01", "2017-03-31", 7),
        ("a", 2, False, "2017-02-01", "2017-02-01", "2017-02-28", 8),
        ("a", 3, True, "2017-02-01", None, "2017-02-10", 9),
        ("b", 4, False, "2017-01-01", "2017-01-01", "2017-03-31", 7),
    ]
    corrected = spark.createDataFrame(rows, "msno string, tid long, is_cancel boolean, trans_date string, corr_start_date string, corr_exp_date string, paid int")
    corrected = corrected.withColumns({c: F.col(c).cast("date") for c in corrected.columns if c.endswith("date")})
    found = periods.effective_periods(corrected, carry=("paid",))
    assert {tuple(str(v) for v in r) for r in found.collect()} == {
        ("a", "1", "2017-01-01", "2017-02-10", "False", "7"),
        ("a", "None", "2017-02-11", "2017-02-28", "True", "None"),
        ("b", "4", "2017-01-01", "2017-03-31", "False", "7"),
    }


def test_period_lengths_and_lists_agree_with_periods(spark):
    per = billing.effective_periods_plan(spark, folder("odd"))
    normal = per.where(~F.col("is_indeterminate")).count()
    lengths = billing.period_lengths(spark, folder("odd"))
    assert lengths.count() == normal
    assert lengths.where(F.col("period_days") != F.datediff("end_date", "start_date") + 1).count() == 0
    lists = billing.member_period_lists(spark, folder("odd"))
    assert lists.agg(F.sum("periods_count")).first()[0] == per.count()
    assert lists.count() == per.select("msno").distinct().count()
    for row in lists.collect():
        keys = [(p.start_date, p.end_date, p.is_indeterminate) for p in row.periods]
        assert keys == sorted(keys) and len(keys) == row.periods_count
