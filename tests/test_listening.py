"""Listening by day, month and period: few shuffles, and the sums of a plain computation. All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import shuffles
from tables import folder
from tenurekit.operators import features, panel
from tenurekit.plans import common, profiles, reports
from tenurekit.sources.schemas import TYPED_SCHEMAS

DAY0 = dt.date(2017, 1, 1)
DAYS = "msno string, log_date date, plays long, secs double"


def day(i):
    return DAY0 + dt.timedelta(i)


def test_days_and_months_share_a_shuffle(spark):
    days = features.daily_listening(common.user_logs(spark, folder("sf0.001")))
    assert shuffles(days) == 1
    assert shuffles(days.groupBy("msno", "month").agg(F.sum("plays"))) == 1


def test_panel_shuffles_its_facts_together(spark):
    tx = spark.createDataFrame([], TYPED_SCHEMAS["transactions"])
    days = features.daily_listening(common.user_logs(spark, folder("sf0.001")))
    wanted = spark.createDataFrame([("a", DAY0, True)], "msno string, month date, is_churn boolean")
    assert shuffles(panel.known_before(wanted, tx, days)) == 2


def test_listening_within_periods(spark):
    rng = random.Random(5)
    days = [(m, day(i), rng.randint(0, 9), 1.0) for m in "abc" for i in range(60) if rng.random() < 0.5]
    periods = [(m, day(s := rng.randint(0, 50)), day(s + rng.randint(0, 20)), rng.choice([None, 7])) for m in "abd" for _ in range(12)]
    rows = spark.createDataFrame([*periods, *periods[:5]], "msno string, start_date date, end_date date, price int")
    found = reports.periods_with_listening(rows, spark.createDataFrame(days, DAYS))
    assert shuffles(found) == 1
    expected = []
    for p in set(periods):
        plays = [n for m, d, n, _ in days if m == p[0] and p[1] <= d <= p[2]]
        expected.append((*p, len(plays), sum(plays)))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_gaps_meet_days_rather_than_raw_rows(spark):
    plan = profiles.activity_in_gaps(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan
