"""Reports for the business: subscribers, money and listening by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date
from tenurekit.operators import features as G
from tenurekit.operators import intervals
from tenurekit.plans import billing
from tenurekit.plans import common as C
from tenurekit.sources import workspace
from tenurekit.sources.schemas import EVENT_COLUMNS

#: A member who is back after fewer days never left.
SHORTEST_ABSENCE = 5
#: Days between two points at which a channel's value is told.
VALUE_STEP = 30


def _month(day) -> Column:
    return F.trunc(day, "month").alias("month")


def _movements(stays: DataFrame) -> DataFrame:
    """``(month, joined, returned, left_service)`` of months in which stays begin or have ended."""
    first = F.col("start_date") == F.min("start_date").over(Window.partitionBy("msno"))
    event = lambda day, joined, returned, left: F.struct(_month(day), joined.cast("long").alias("joined"), returned.cast("long").alias("returned"), F.lit(left).cast("long").alias("left_service"))
    events = stays.withColumn("first", first).select(
        F.explode(F.array(event("start_date", F.col("first"), ~F.col("first"), 0), event(F.date_add("end_date", 1), F.lit(0), F.lit(0), 1))).alias("e")
    )
    return events.groupBy("e.month").agg(*[F.sum(f"e.{c}").alias(c) for c in ("joined", "returned", "left_service")])


def _earned(periods: DataFrame, corrected: DataFrame, until: Column) -> DataFrame:
    """``(month, earned)``: what was paid for each period, spread evenly over its plan's days.

    A period has a row for each month that it touches, up to ``until``.
    """
    bought = periods.where(~F.col("is_indeterminate") & (F.col("start_date") <= F.col("end_date"))).select("tid", "start_date", "end_date")
    distinct = bought.join(corrected.select("tid", *EVENT_COLUMNS, "imputed"), "tid").drop("tid").distinct()
    last = F.least("end_date", until)
    months = distinct.where(F.col("start_date") <= until).withColumn("month", F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc(last, "month"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("end_date", F.last_day("month")), F.greatest("start_date", "month")) + 1
    return months.groupBy("month").agg(F.sum(F.try_divide(F.col("actual_paid") * days, F.col("plan_days"))).alias("earned"))


def stored_stays(spark: SparkSession, folder: str) -> DataFrame:
    """``(msno, start_date, end_date)``: members' cover, short absences included, stored."""
    periods = billing.stored_periods(spark, folder).where(~F.col("is_indeterminate"))
    root = workspace.job_dir(spark, "stays", folder)
    return workspace.stage(spark, f"{root}/stays", lambda: intervals.merge_intervals(periods, max_gap=SHORTEST_ABSENCE - 1))


def monthly_business_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, how they moved, money paid and earned, and listening, for every month.

    Subscribers are the running sum of those who joined and returned less those who
    left, so no member is counted day by day."""
    typed, corrected, periods = billing.period_stages(spark, folder)
    stays = stored_stays(spark, folder)

    first = stays.agg(F.trunc(F.min("start_date"), "month").alias("first"))
    last = typed.agg(F.trunc(F.max("trans_date"), "month").alias("last")).first()[0]
    last = F.lit(last).cast("date")
    months = first.where(F.col("first") <= last).select(F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))

    paid = typed.where(~F.col("is_cancel")).select(*EVENT_COLUMNS).distinct().groupBy(_month("trans_date")).agg(F.sum("actual_paid").alias("paid"))
    heard = G.daily_listening(C.user_logs(spark, folder)).groupBy("month", "msno").agg(F.sum("plays").alias("plays"))
    heard = heard.groupBy("month").agg(F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"))

    report = months
    for part in (_movements(stays), paid, _earned(periods, corrected, F.last_day(last)), heard):
        report = report.join(part, "month", "left")
    filled = report.fillna(0)
    change = F.col("joined") + F.col("returned") - F.col("left_service")
    return filled.select(
        "month",
        F.sum(change).over(Window.orderBy("month")).alias("subscribers"),  # a row per month
        "joined", "returned", "left_service", "paid", "earned", "listeners", "plays",
    )


def channel_value(spark: SparkSession, folder: str) -> DataFrame:
    """What members have paid 0, 30, 60, ... days after their first purchase, by registration channel.

    A purchase counts from the first point after it to the last one that the data
    reach for its member; runs of points are added up before they are told apart.
    """
    typed = billing.period_stages(spark, folder)[0]
    latest = F.lit(typed.agg(F.max("trans_date")).first()[0]).cast("date")
    purchases = typed.where(~F.col("is_cancel")).select(*EVENT_COLUMNS).distinct()
    days = purchases.groupBy("msno", "trans_date").agg(F.sum("actual_paid").alias("paid"))
    starts = days.groupBy("msno").agg(F.min("trans_date").alias("day0"))
    channels = C.members(spark, folder).select("msno", "registered_via")
    members = starts.join(channels, "msno", "left").select("msno", "day0", "registered_via", F.floor(F.datediff(latest, "day0") / VALUE_STEP).cast("int").alias("last"))
    point = F.ceil(F.datediff("trans_date", "day0") / VALUE_STEP).cast("int")
    paid = days.join(members, "msno").select("registered_via", point.alias("first"), "last", F.lit(0).alias("members"), "paid")
    runs = members.select("registered_via", F.lit(0).alias("first"), "last", F.lit(1).alias("members"), F.lit(0).alias("paid")).unionByName(paid)
    runs = runs.where("first <= last").groupBy("registered_via", "first", "last").agg(F.sum("members").alias("members"), F.sum("paid").alias("paid"))
    points = runs.select("registered_via", F.explode(F.sequence("first", "last")).alias("point"), "members", "paid")
    return (
        points.groupBy("registered_via", (F.col("point") * VALUE_STEP).alias("days_later"))
        .agg(F.sum("members").alias("members"), F.sum("paid").alias("paid"))
        .withColumn("paid_per_member", F.col("paid") / F.col("members"))
    )


def stay_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of stays that last longer than each length at which some ended, by first plan.

    The Kaplan-Meier estimate: members who are still subscribed count as at risk up to
    now, not as having left.
    """
    typed, corrected, periods = billing.period_stages(spark, folder)
    latest = F.lit(typed.agg(F.max("trans_date")).first()[0]).cast("date")
    bought = periods.where(~F.col("is_indeterminate") & (F.col("start_date") <= F.col("end_date"))).join(corrected.select("tid", "plan_days"), "tid")
    plans = bought.groupBy("msno", "start_date").agg(F.min(F.struct("end_date", "plan_days"))["plan_days"].alias("plan_days"))
    stays = stored_stays(spark, folder).where(F.col("start_date") <= latest).join(plans, ["msno", "start_date"])
    ended = F.date_add("end_date", SHORTEST_ABSENCE) <= latest
    lengths = stays.groupBy("plan_days", (F.datediff(F.least("end_date", latest), "start_date") + 1).alias("days")).agg(F.count(F.lit(1)).alias("stays"), F.count_if(ended).alias("ended"))
    # A plan has a row per length, so at most as many as the calendar has days.
    by_length = Window.partitionBy("plan_days").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(by_length.rowsBetween(0, Window.unboundedFollowing))).where("ended > 0")
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("plan_days", "days", "at_risk", "ended", staying.alias("staying"))


def periods_with_listening(periods: DataFrame, days: DataFrame) -> DataFrame:
    """The distinct ``periods`` with ``active_days`` and ``plays`` of their member from ``start_date`` to ``end_date``.

    Each member's listening is added up along its days once; a period's share is what
    the sums grow by between its ends, so no period is paired with days.  Days and ends
    are shuffled together, once.
    """
    period = F.struct(*[c for c in periods.columns if c != "msno"]).alias("period")
    end = lambda day, last: F.struct(day.alias("day"), F.lit(last).alias("last"))
    ends = periods.select("msno", period, F.explode(F.array(end(F.date_sub("start_date", 1), False), end(F.col("end_date"), True))).alias("e"))
    heard = days.select("msno", F.col("log_date").alias("day"), F.lit(1).alias("active"), "plays")
    steps = heard.unionByName(ends.select("msno", "period", "e.*"), allowMissingColumns=True)
    upto = Window.partitionBy("msno").orderBy("day")
    sums = steps.select("msno", "period", "last", F.coalesce(F.sum("active").over(upto), F.lit(0)).alias("active"), F.coalesce(F.sum("plays").over(upto), F.lit(0)).alias("plays"))
    growth = lambda c: (F.max(F.when(F.col("last"), F.col(c))) - F.max(F.when(~F.col("last"), F.col(c))))
    found = sums.where("period is not null").groupBy("msno", "period").agg(growth("active").alias("active_days"), growth("plays").alias("plays"))
    return found.select(*[c if c == "msno" else f"period.{c}" for c in periods.columns], "active_days", "plays")


def plan_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much members listen in the periods that they paid for, by plan length and price.

    Each period with its own listening is stored."""
    _, corrected, periods = billing.period_stages(spark, folder)
    root = workspace.job_dir(spark, "plan_usage_job", folder)
    days = workspace.stage(spark, f"{root}/days", lambda: G.daily_listening(C.user_logs(spark, folder)).select("msno", "log_date", "plays").sortWithinPartitions("msno"))
    known = days.agg(F.min("log_date"), F.max("log_date")).first()
    terms = ["plan_days", "list_price", "actual_paid"]
    inside = (F.col("start_date") >= F.lit(known[0]).cast("date")) & (F.col("end_date") <= F.lit(known[1]).cast("date")) & (F.col("start_date") <= F.col("end_date"))
    bought = periods.where(~F.col("is_indeterminate") & inside).join(corrected.select("tid", *terms), "tid").select("msno", "start_date", "end_date", *terms)
    used = workspace.stage(spark, f"{root}/periods", lambda: periods_with_listening(bought, days))
    return (
        used.groupBy("plan_days", "list_price")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.count_if(F.col("active_days") == 0).alias("unused"),
            F.sum(F.datediff("end_date", "start_date") + 1).alias("days"),
            F.sum("active_days").alias("active_days"),
            F.sum("plays").alias("plays"),
            F.sum("actual_paid").alias("paid"),
        )
        .withColumn("paid_per_play", F.try_divide("paid", "plays"))
    )


def cover_changes(before: DataFrame, after: DataFrame, until: str) -> DataFrame:
    """How members' covered days differ between two sets of merged intervals, up to ``until``.

    Members whose cover is the same have no row.
    """
    edge = lambda day, old, new: F.struct(day.alias("d"), F.lit(old).alias("old"), F.lit(new).alias("new"))

    def edges(cover: DataFrame, old: int, new: int) -> DataFrame:
        clipped = cover.where(F.col("start_date") <= lit_date(until))
        end = F.date_add(F.least("end_date", lit_date(until)), 1)
        return clipped.select("msno", F.explode(F.array(edge(F.col("start_date"), old, new), edge(end, -old, -new))).alias("e")).select("msno", "e.*")

    steps = edges(before, 1, 0).unionByName(edges(after, 0, 1)).groupBy("msno", "d").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    w = Window.partitionBy("msno").orderBy("d")
    spans = steps.select("msno", "d", (F.sum("old").over(w) > 0).alias("old"), (F.sum("new").over(w) > 0).alias("new"), F.datediff(F.lead("d").over(w), "d").alias("n"))
    old, new = F.col("old"), F.col("new")
    days = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0)).cast("int")
    found = spans.groupBy("msno").agg(
        days(old).alias("days_before"), days(new).alias("days_after"), days(new & ~old).alias("days_added"), days(old & ~new).alias("days_removed"), F.min(F.when(old != new, F.col("d"))).alias("first_changed")
    )
    return found.where("first_changed is not null")


def periods_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored periods of release 1 up to date with release 2, and tell whose known history that changes.

    Later rows can also change older periods: a plan length learnt anew, a member found
    inconsistent. So the periods are worked out from all rows, and then compared."""
    typed, _, periods = billing.period_stages(spark, folder)
    root = workspace.job_dir(spark, "periods_refresh_job", folder)
    first = workspace.stage(spark, f"{root}/periods/release=1", lambda: C.label_periods(spark, folder, typed.where("release = 1")))
    current = workspace.stage(spark, f"{root}/periods/release=2", lambda: periods)
    cover = lambda rows: intervals.merge_intervals(rows.where(~F.col("is_indeterminate")))
    return workspace.stage(spark, f"{root}/report", lambda: cover_changes(cover(first), cover(current), C.MONTH_END))
