"""What was known about members before the months they are asked about.

Listening is first added up for the months that may use it, and payments by day; no
member's days are paired with its months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.sources.schemas import EVENT_COLUMNS

PAYMENT_DAYS = 90
LISTENING_DAYS = 28
KEYS = ["msno", "month"]
PANEL_SCHEMA = (
    "msno string, month date, is_churn boolean, purchases bigint, cancellations bigint, paid bigint, last_plan_days int, "
    "last_actual_paid int, last_auto_renew boolean, days_since_purchase int, active_days int, plays bigint, secs double"
)


def _months_within(day: str, days: int) -> Column:
    """The months that begin 1 to ``days`` days after ``day``, as their first days."""
    first, last = F.add_months(F.trunc(day, "month"), 1), F.trunc(F.date_add(day, days), "month")
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def known_before(wanted: DataFrame, tx: DataFrame, days: DataFrame) -> DataFrame:
    """``wanted`` with payment and listening features, from what is dated before its ``month``.

    ``wanted`` has a row per ``(msno, month)``, ``month`` being a first day; ``tx``
    holds typed transactions and ``days`` a row per member and listening day.
    Repeated transactions count once.

    Payments, listening and the months asked about are shuffled together, once.  They
    become a row per member and day, over which running windows look back.
    """
    if "month" not in days.columns:
        days = days.withColumn("month", F.trunc("log_date", "month"))
    listening = (
        days.select("msno", "month", "plays", "secs", F.explode(_months_within("log_date", LISTENING_DAYS)).alias("day"))
        .groupBy("msno", "month", "day")
        .agg(F.count(F.lit(1)).alias("active_days"), F.sum("plays").alias("plays"), F.sum("secs").alias("secs"))
    )
    facts = [c for c in wanted.columns if c not in KEYS]
    parts = [
        tx.where("msno is not null").select("msno", F.col("trans_date").alias("day"), F.struct(*EVENT_COLUMNS[1:]).alias("event")),
        listening.where("msno is not null").select("msno", "day", F.struct("month", "active_days", "plays", "secs").alias("heard")),
        wanted.select("msno", F.col("month").alias("day"), F.struct(F.lit(True).alias("asked"), *facts).alias("wanted")),
    ]
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition("msno").distinct()

    purchase = ~F.col("event.is_cancel")
    terms = [F.col(f"event.{c}") for c in ("trans_date", "exp_date", "plan_days", "actual_paid", "auto_renew")]
    by_day = steps.groupBy("msno", "day").agg(
        F.count_if(purchase).alias("purchases"),
        F.count_if("event.is_cancel").alias("cancellations"),
        F.sum(F.when(purchase, F.col("event.actual_paid"))).alias("paid"),
        F.max(F.when(purchase, F.struct(*terms))).alias("last"),
        *[F.sum(f"heard.{c}").alias(c) for c in ("active_days", "plays", "secs")],
        F.max("wanted").alias("wanted"),
    )
    before = Window.partitionBy("msno").orderBy(F.unix_date("day"))
    recent = before.rangeBetween(-PAYMENT_DAYS, -1)
    known = by_day.withColumns(
        {c: F.sum(c).over(recent) for c in ("purchases", "cancellations", "paid")} | {"last": F.max("last").over(before.rangeBetween(Window.unboundedPreceding, -1))}
    ).where("wanted is not null")

    count = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return known.select(
        *[F.col("day").alias(c) if c == "month" else F.col(c if c == "msno" else f"wanted.{c}") for c in wanted.columns],
        *[count(c, "bigint") for c in ("purchases", "cancellations", "paid")],
        F.col("last.plan_days").alias("last_plan_days"),
        F.col("last.actual_paid").alias("last_actual_paid"),
        F.col("last.auto_renew").alias("last_auto_renew"),
        F.datediff("day", "last.trans_date").alias("days_since_purchase"),
        count("active_days", "int"),
        count("plays", "bigint"),
        count("secs", "double"),
    )
