"""Jobs on how long members stay: churn by month and group, retention, plan moves."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date
from tenurekit.operators import features as G
from tenurekit.operators import labels
from tenurekit.plans import billing, features
from tenurekit.plans import common as C
from tenurekit.sources import workspace

#: Days between two points of the retention curve.
CURVE_STEP = 30

CATEGORICAL_FEATURES = [
    "city", "gender", "registered_via", "gaps_count", "has_long_gap", "has_expired", "auto_renew_mode",
    "last_pay_method", "last_plan_days", "last_discount", "discount_mode", "discount_sum", "list_price_cnt_uniq",
    "pay_method_cnt_uniq", "pay_method_mode", "last1WeekOnLine", "last4WeekOnLine",
]


def _latest_transaction(tx: DataFrame) -> Column:
    """The last transaction day as a constant; null for an empty table."""
    return F.lit(tx.agg(F.max("trans_date")).first()[0]).cast("date")


def monthly_labels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(msno, month, is_churn)`` of every eligible member, stored as Parquet, and the months.

    The months are those in which periods end and whose outcome is known."""
    typed, _, per = billing.period_stages(spark, folder)
    known_until = F.last_day(_latest_transaction(typed))
    ends = per.where(~F.col("is_indeterminate")).select(F.trunc("end_date", "month").alias("month")).distinct()
    ends = ends.where(F.date_add(F.last_day("month"), 31) <= known_until)
    root = workspace.job_dir(spark, "monthly_churn_rates", folder)
    labelled = workspace.stage(
        spark, f"{root}/labels", lambda: labels.monthly_churn_labels(per, known_until).join(F.broadcast(ends), "month", "left_semi").select("msno", "month", "is_churn")
    )
    return labelled, ends


def monthly_churn_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate of every month in which periods end and whose outcome is known."""
    labelled, ends = monthly_labels(spark, folder)
    counts = labelled.groupBy("month").agg(F.count(F.lit(1)).alias("members"), F.count_if("is_churn").alias("churned"))
    return ends.join(counts, "month", "left").select(
        "month",
        F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("churned", F.lit(0)).alias("churned"),
        (F.col("churned") / F.col("members")).alias("churn_rate"),
    )


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase month's members covered 0, 30, 60, ... days after their first start.

    A merged interval covers a run of the curve's points, so each interval is
    counted from its first point to its last, and members by the last point that
    the data reach; members are never paired with days.
    """
    typed, corrected, _ = billing.period_stages(spark, folder)
    latest = _latest_transaction(typed)
    members = (
        corrected.where(~F.col("is_cancel"))
        .groupBy("msno")
        .agg(F.trunc(F.min("trans_date"), "month").alias("cohort_month"), F.min("corr_start_date").alias("day0"))
        .where(F.col("day0") <= latest)
    )

    def point(day) -> Column:
        return F.floor(F.datediff(day, "day0") / CURVE_STEP).cast("int")

    def spread(counts: DataFrame, name: str) -> DataFrame:
        """Counts of runs ``first..last`` as counts of the points in them."""
        points = counts.select("cohort_month", "n", F.explode(F.sequence("first", "last")).alias("point"))
        return points.groupBy("cohort_month", "point").agg(F.sum("n").alias(name))

    reach = members.groupBy("cohort_month", F.lit(0).alias("first"), point(latest).alias("last")).agg(F.count(F.lit(1)).alias("n"))
    spans = billing.merge_intervals(spark, folder).join(members, "msno").select(
        "cohort_month",
        F.greatest(point(F.date_sub("start_date", 1)) + 1, F.lit(0)).alias("first"),
        point(F.least("end_date", latest)).alias("last"),
    )
    covered = spans.where(F.col("first") <= F.col("last")).groupBy("cohort_month", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    return spread(reach, "members").join(spread(covered, "covered"), ["cohort_month", "point"], "left").select(
        "cohort_month",
        (F.col("point") * CURVE_STEP).alias("days_later"),
        "members",
        F.coalesce("covered", F.lit(0)).alias("covered"),
        (F.coalesce("covered", F.lit(0)) / F.col("members")).alias("share"),
    )


def plan_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between plan lengths and list prices from one period to the member's next."""
    _, corrected, per = billing.period_stages(spark, folder)
    terms = ["plan_days", "list_price"]
    order = ["start_date", "end_date", *terms]
    bought = per.where(~F.col("is_indeterminate")).select("tid", "msno", "start_date", "end_date").join(corrected.select("tid", *terms), "tid")
    w = Window.partitionBy("msno").orderBy(*order)
    pairs = bought.select("msno", *order).distinct().select(
        "msno",
        *[F.col(c).alias(f"from_{c}") for c in terms],
        F.lead(F.struct(*terms)).over(w).alias("next"),
    )
    moves = pairs.where(F.col("next").isNotNull()).select("msno", "from_plan_days", "from_list_price", *[F.col(f"next.{c}").alias(f"to_{c}") for c in terms])
    kinds = [c for c in moves.columns if c != "msno"]
    per_member = moves.groupBy("msno", *kinds).agg(F.count(F.lit(1)).alias("n"))
    return per_member.groupBy(*kinds).agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("members"))


def listening_before_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily listening of churned and renewing members in the weeks before their expiry.

    Each member's days are moved so that its expiry falls on the month's last
    day; the trailing horizons then are those of the usage features.
    """
    end = F.col("end_date")
    expiry = (
        billing.stored_periods(spark, folder)
        .where(~F.col("is_indeterminate") & end.between(lit_date(C.MONTH_START), lit_date(C.MONTH_END)))
        .groupBy("msno")
        .agg(F.datediff(lit_date(C.MONTH_END), F.max(end)).alias("shift"))
    )
    members = billing.churn_label_job(spark, folder).join(expiry, "msno")
    longest = 7 * max(G.HORIZON_WEEKS)
    first = date.fromisoformat(C.MONTH_START) - timedelta(days=longest - 1)
    days = G.daily_listening(features.recent_user_logs(spark, folder, first.isoformat(), C.MONTH_END))
    aligned = days.join(members.select("msno", "shift"), "msno").withColumn("log_date", F.date_add("log_date", F.col("shift")))
    usage = G.usage_features(aligned, C.MONTH_END).select("msno", "weeks", "active_days", "mtotal", "msecs")
    weeks = F.explode(F.array(*map(F.lit, G.HORIZON_WEEKS))).alias("weeks")
    rows = members.select("msno", "is_churn", weeks).join(usage, ["msno", "weeks"], "left")
    return rows.groupBy("is_churn", "weeks").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("active_days") > 0).alias("listeners"),
        F.avg(F.coalesce("active_days", F.lit(0))).alias("active_days"),
        F.avg("mtotal").alias("plays_per_day"),
        F.avg("msecs").alias("secs_per_day"),
    )


def churn_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Members and churn, derived and supplied, for each value of each categorical feature."""
    wide = features.wide_table_job(spark, folder)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL_FEATURES]))
    rows = wide.select("my_is_churn", "is_churn", values.alias("v")).select("v.*", "my_is_churn", "is_churn")
    return rows.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if("my_is_churn").alias("derived_churned"),
        F.count_if("is_churn").alias("supplied_churned"),
        (F.count_if("is_churn") / F.count(F.lit(1))).alias("supplied_rate"),
    )
