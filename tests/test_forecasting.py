"""The churn panel, its back test and the coming month's scores, on small made-up rows."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tables import folder
from tenurekit.operators import panel, scorecard
from tenurekit.plans import forecasting, reports
from tenurekit.sources import workspace
from tenurekit.sources.schemas import RAW_MEMBERS, RAW_TRANSACTIONS, RAW_USER_LOGS

D = dt.date


def brute_auc(rows):
    churned, others = ([s for c, s in rows if c is want] for want in (True, False))
    pairs = [(a > b) + 0.5 * (a == b) for a in churned for b in others]
    return sum(pairs) / len(pairs) if pairs else None


def written(spark, tx, logs):
    """A folder of raw tables with the given payments and listening rows."""
    path = f"{workspace.checkpoint_root(spark)}/made-{uuid.uuid4().hex}"
    spark.createDataFrame(tx, RAW_TRANSACTIONS).write.parquet(f"{path}/transactions.parquet")
    spark.createDataFrame([], RAW_TRANSACTIONS).write.parquet(f"{path}/transactions_v2.parquet")
    spark.createDataFrame(logs, RAW_USER_LOGS).write.parquet(f"{path}/user_logs.parquet")
    return path


def raw(day):
    return int(day.strftime("%Y%m%d"))


def payments(member, first, months):
    """A purchase of 30 days every 30 days."""
    days = [first + dt.timedelta(30 * i) for i in range(months)]
    return [(member, 41, 30, 149, 149, 1, raw(d), raw(d + dt.timedelta(29)), 0) for d in days]


@pytest.fixture(scope="module")
def small(spark):
    tx = [r for i in range(40) for r in payments(f"m{i:02}", D(2016, 1, 1) + dt.timedelta(i), 3 + i % 14)]
    logs = [(f"m{i:02}", raw(D(2016, 1, 5) + dt.timedelta(11 * k)), 1, 0, 0, 0, i, 3, 10.5) for i in range(0, 40, 2) for k in range(30)]
    return tx + tx[:5], logs + logs[:7]


def test_later_rows_change_labels_only(spark, small):
    tx, logs = small
    month = D(2016, 8, 1)
    whole = forecasting.churn_panel_job(spark, written(spark, tx, logs))
    # A member's last payment before the cut decides who is in the table, so the rows that exist in both are compared.
    early = forecasting.churn_panel_job(spark, written(spark, [r for r in tx if r[6] < raw(D(2016, 10, 1))], [r for r in logs if r[1] < raw(month)]))
    rows = lambda df: {(r.msno, r.month): tuple(r)[3:] for r in df.where(F.col("month") <= month).collect()}
    a, b = rows(whole), rows(early)
    assert len(a.keys() & b.keys()) > 100
    assert all(a[k] == b[k] for k in a.keys() & b.keys())


def test_window_edges_and_ties(spark):
    wanted = spark.createDataFrame([("a", D(2017, 2, 1)), ("a", D(2017, 3, 1)), ("b", D(2017, 3, 1))], "msno string, month date")
    event = lambda day, exp, days, paid, renews, cancel=False: ("a", 41, days, 149, paid, renews, day, exp, cancel, 1)
    tx = [
        event(D(2016, 11, 3), D(2016, 12, 2), 30, 1, False),  # 90 days before February
        event(D(2016, 11, 2), D(2016, 12, 1), 30, 2, False),  # 91 days
        event(D(2017, 1, 31), D(2017, 3, 1), 30, 4, False),
        event(D(2017, 1, 31), D(2017, 3, 1), 30, 4, True),  # a tie that auto-renewal wins
        event(D(2017, 1, 31), D(2017, 3, 1), 30, 4, True),  # repeated
        event(D(2017, 2, 1), D(2017, 3, 1), 7, 8, False),  # not before February
        event(D(2017, 1, 30), D(2017, 3, 1), 30, 16, True, True),
    ]
    schema = "msno string, pay_method int, plan_days int, list_price int, actual_paid int, auto_renew boolean, trans_date date, exp_date date, is_cancel boolean, release int"
    days = [("a", D(2017, 1, 4), 5, 1.0), ("a", D(2017, 1, 3), 50, 1.0), ("a", D(2017, 2, 1), 7, 2.0), ("a", D(2017, 2, 28), 9, 3.0)]
    found = panel.known_before(wanted, spark.createDataFrame(tx, schema), spark.createDataFrame(days, "msno string, log_date date, plays long, secs double"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", D(2017, 2, 1), 3, 1, 9, 30, 4, True, 1, 1, 5, 1.0),
        ("a", D(2017, 3, 1), 3, 1, 16, 7, 8, False, 28, 2, 16, 5.0),
        ("b", D(2017, 3, 1), 0, 0, 0, None, None, None, None, 0, 0, 0.0),
    }


def test_backtest_learns_from_known_months_only(spark):
    path = folder("sf0.01")
    rows = {r.month: r for r in forecasting.churn_backtest_job(spark, path).collect()}
    members = forecasting.churn_panel_job(spark, path).groupBy("month").count().collect()
    sizes = {r.month: r["count"] for r in members}
    assert rows.keys() == sizes.keys()
    for month, row in rows.items():
        known = [m for m in sizes if (m.replace(day=28) + dt.timedelta(4)).replace(day=1) + dt.timedelta(30) < month]
        assert row.train_rows == sum(sizes[m] for m in known)
    latest = [r.auc for m, r in rows.items() if m >= D(2016, 7, 1)]
    assert sum(latest) / len(latest) > 0.6


def test_scores_and_their_auc(spark):
    facts = "purchases long, cancellations long, last_plan_days int, last_actual_paid int, last_auto_renew boolean, days_since_purchase int, active_days int, plays long"
    make = lambda i, m, churn, renews: (f"m{i}", m, churn, 1, 0, 30, 149, renews, i % 30, i % 9, i)
    may, july, august = D(2016, 5, 1), D(2016, 7, 1), D(2016, 8, 1)
    rows = [make(i, may, i % 5 == 0 or i % 3 == 0 and i % 2 == 1, i % 2 == 0) for i in range(200)] + [make(i, july, i % 4 == 1, i % 2 == 0) for i in range(60)]
    rows += [make(1, august, False, None)]
    frame = spark.createDataFrame(rows, f"msno string, month date, is_churn boolean, {facts}")
    model = scorecard.fit(frame, spark.createDataFrame([(may, july)], "trained date, month date"))
    found = scorecard.score(frame, model)
    scores = {(r.msno, r.month): r.score for r in found.collect()}
    assert all((s is None) == (m != july) for (_, m), s in scores.items())
    pairs = [(r[2], scores[r[0], july]) for r in rows if r[1] == july]
    assert all(0 < s < 1 for _, s in pairs)
    auc = {r.month: r.auc for r in scorecard.auc_by(found, "month").collect()}
    assert auc[july] == pytest.approx(brute_auc(pairs))
    stayed = scorecard.fit(frame.withColumn("is_churn", F.lit(False)), spark.createDataFrame([(may, july)], "trained date, month date"))
    assert {r.score for r in scorecard.score(frame.where(F.col("month") == july), stayed).collect()} == {0.0}


def test_coming_month_is_scored_alike_in_every_run(spark, small):
    tx, logs = small
    first = forecasting.next_month_scores_job(spark, written(spark, tx, logs)).collect()
    again = forecasting.next_month_scores_job(spark, written(spark, tx[::-1], logs[::-1])).collect()
    assert sorted(first) == sorted(again)
    last = max(r[6] for r in tx)
    assert {(r.month.year, r.month.month) for r in first} == {(last // 10000 + last // 100 % 100 // 12, last // 100 % 100 % 12 + 1)}
    assert all(0 <= r.churn_score <= 1 for r in first)


@pytest.mark.parametrize("job", [forecasting.churn_panel_job, forecasting.churn_backtest_job, forecasting.next_month_scores_job, reports.monthly_business_report_job])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, written(spark, [], [])).count() == 0


def test_report_balances(spark, small):
    tx, logs = small
    rows = sorted(reports.monthly_business_report_job(spark, written(spark, tx, logs)).collect())
    before = 0
    for row in rows:
        assert row.subscribers == before + row.joined + row.returned - row.left_service
        before = row.subscribers
    assert sum(r.paid for r in rows) == 149 * len(set(tx))


def test_drift_equals_a_plain_computation(spark):
    rows = forecasting.churn_panel_job(spark, folder("sf0.001")).collect()
    months = sorted({r.month for r in rows})
    found = {(r.month, r.feature): r for r in forecasting.feature_drift_job(spark, folder("sf0.001")).collect()}
    names = [n for n in rows[0].__fields__ if n not in ("msno", "month", "is_churn")]
    assert found.keys() == {(m, n) for m in months[1:] for n in names}
    for month, name in found:
        whole = lambda v: v if v is None else int(v + 0.5)
        now, before = ([whole(r[name]) for r in rows if test(r.month)] for test in (lambda m: m == month, lambda m: m < month))
        a, b = ([v for v in side if v is not None] for side in (now, before))
        share = lambda side, v: sum(x <= v for x in side) / len(side)
        row = found[month, name]
        assert (row.members, row.earlier_members, row.nulls, row.earlier_nulls) == (len(now), len(before), len(now) - len(a), len(before) - len(b))
        assert row.drift is None if not a or not b else row.drift == pytest.approx(max(abs(share(a, v) - share(b, v)) for v in {*a, *b}))


def test_changed_cover_by_days(spark):
    day = lambda n: D(2017, 2, 1) + dt.timedelta(n)
    sides = [{"same": [(0, 5)], "more": [(0, 5), (9, 12)], "gone": [(3, 4)], "late": [(20, 27)]}, {"same": [(0, 5)], "more": [(0, 10)], "new": [(27, 40)], "late": [(20, 90)]}]
    frames = [spark.createDataFrame([(m, day(a), day(b)) for m, spans in side.items() for a, b in spans], "msno string, start_date date, end_date date") for side in sides]
    found = {tuple(r) for r in reports.cover_changes(*frames, "2017-02-28").collect()}
    assert found == {("more", 10, 11, 3, 2, day(6)), ("gone", 2, 0, 0, 2, day(3)), ("new", 0, 1, 1, 0, day(27))}


def test_refresh_reports_members_changed_by_release_two(spark):
    path = folder("sf0.01")
    rows = reports.periods_refresh_job(spark, path).collect()
    assert rows and all(r.days_after == r.days_before + r.days_added - r.days_removed and r.days_added + r.days_removed > 0 for r in rows)
    assert all(r.first_changed <= D(2017, 2, 28) for r in rows)


@pytest.mark.parametrize("job", [reports.channel_value, reports.stay_survival, reports.plan_usage_job, reports.periods_refresh_job, forecasting.feature_drift_job])
def test_reports_on_empty_tables(spark, job):
    path = written(spark, [], [])
    spark.createDataFrame([], RAW_MEMBERS).write.parquet(f"{path}/members.parquet")
    assert job(spark, path).count() == 0
