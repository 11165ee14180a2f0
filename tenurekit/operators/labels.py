"""Churn labels and their comparison with supplied labels.

Both labelling rules reduce to one aggregate per member (with partial
aggregation before the shuffle), so no member's rows ever need to meet in one
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date


def _overlaps(lo: str, hi: str):
    return (F.col("start_date") <= lit_date(hi)) & (F.col("end_date") >= lit_date(lo))


def label_population(
    periods: DataFrame,
    month_start: str = "2017-02-01",
    month_end: str = "2017-02-28",
    window_end: str = "2017-03-31",
    key: str = "msno",
) -> DataFrame:
    """Which members can be labelled: covered in the month and free of undecidable
    spans in the label window."""
    indet = F.col("is_indeterminate")
    return (
        periods.groupBy(key)
        .agg(
            F.coalesce(F.bool_or(~indet & _overlaps(month_start, month_end)), F.lit(False)).alias("in_month"),
            F.coalesce(F.bool_or(indet & _overlaps(month_start, window_end)), F.lit(False)).alias("has_indeterminate"),
        )
        .withColumn("eligible", F.col("in_month") & ~F.col("has_indeterminate"))
    )


def churn_by_gap(
    periods: DataFrame,
    month_start: str = "2017-02-01",
    month_end: str = "2017-02-28",
    window_end: str = "2017-03-31",
    min_gap: int = 30,
    key: str = "msno",
) -> DataFrame:
    """Churn label of each eligible member: a gap of ``min_gap`` days or more in the
    label window that starts in the month and ends after it.

    Such a gap contains both the month's last day ``m`` and the next day ``m+1``.
    Its first day is one after the latest end before ``m`` (or the window
    start) and its last day one before the earliest start after ``m+1`` (or the
    window end), so one aggregate per member decides the label.
    """
    return _gap_labels(periods, [key], lit_date(month_start), lit_date(month_end), lit_date(window_end), min_gap)


def monthly_churn_labels(periods: DataFrame, known_until: Column, min_gap: int = 30, key: str = "msno") -> DataFrame:
    """The labels of :func:`churn_by_gap` for every month: ``(key, month, is_churn)``.

    A month's label window ends 31 days after the month.  Months whose window
    ends after ``known_until`` have no label yet.  Each period is repeated for
    the few months whose window it touches, and one aggregate labels them all.
    The periods are shuffled by member before they are repeated.
    """
    first = F.add_months(F.trunc("start_date", "month"), -2)
    last = F.greatest(first, F.least(F.trunc("end_date", "month"), known_until))
    periods = periods.select(key, "start_date", "end_date", "is_indeterminate").repartition(key)
    months = periods.select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    month_end = F.last_day("month")
    window_end = F.date_add(month_end, 31)
    touched = months.where((window_end <= known_until) & (window_end >= F.col("start_date")) & (F.col("month") <= F.col("end_date")))
    return _gap_labels(touched, [key, "month"], F.col("month"), month_end, window_end, min_gap)


def _gap_labels(periods: DataFrame, keys: list[str], lo: Column, m: Column, hi: Column, min_gap: int) -> DataFrame:
    """Labels per ``keys`` for the month ``[lo, m]`` and the label window ``[lo, hi]``,
    which are constants or derive from ``keys``."""
    m1 = F.date_add(m, 1)
    indet = F.col("is_indeterminate")
    s, e = F.col("start_date"), F.col("end_date")
    cover = ~indet & (s <= e)
    per_member = periods.groupBy(*keys).agg(
        F.coalesce(F.bool_or(~indet & (s <= m) & (e >= lo)), F.lit(False)).alias("_in_month"),
        F.coalesce(F.bool_or(indet & (s <= hi) & (e >= lo)), F.lit(False)).alias("_indet"),
        F.coalesce(F.bool_or(cover & (s <= m) & (e >= m)), F.lit(False)).alias("_cov_m"),
        F.coalesce(F.bool_or(cover & (s <= m1) & (e >= m1)), F.lit(False)).alias("_cov_m1"),
        F.max(F.when(cover & (e < m), e)).alias("_before"),
        F.min(F.when(cover & (s > m1), s)).alias("_after"),
    )
    gap_start = F.greatest(F.coalesce(F.date_add(F.col("_before"), 1), lo), lo)
    gap_end = F.least(F.coalesce(F.date_sub(F.col("_after"), 1), hi), hi)
    churn = ~F.col("_cov_m") & ~F.col("_cov_m1") & (F.datediff(gap_end, gap_start) + 1 >= min_gap)
    return per_member.where(F.col("_in_month") & ~F.col("_indet")).select(*keys, churn.alias("is_churn"))


def churn_by_renewal(
    tx: DataFrame,
    month_start: str = "2017-02-01",
    month_end: str = "2017-02-28",
    grace: int = 30,
    key: str = "msno",
) -> DataFrame:
    """The publisher's rule: no new purchase within ``grace`` days after the expiry
    current at the month's end.

    The current expiry ``E`` is that of the last row up to the month end (greatest
    transaction day; cancellations after purchases on the same day; then the
    greatest expiry).  Members with ``E`` inside the month are in scope; they
    renew when a purchase after the month end falls at most ``grace - 1`` days
    after ``E``.
    """
    m = lit_date(month_end)
    upto = F.col("trans_date") <= m
    last = F.max(F.when(upto, F.struct("trans_date", "is_cancel", "exp_date")))
    first_after = F.min(F.when(~F.col("is_cancel") & (F.col("trans_date") > m), F.col("trans_date")))
    per_member = tx.groupBy(key).agg(last.alias("_last"), first_after.alias("_next"))
    expire = F.col("_last.exp_date")
    in_scope = (expire >= lit_date(month_start)) & (expire <= m)
    renewed = F.coalesce(F.datediff(F.col("_next"), expire) <= grace - 1, F.lit(False))
    return per_member.where(in_scope).select(key, expire.alias("expire_date"), (~renewed).alias("is_churn"))


def parse_label_text(col):
    """Boolean from labeller text: trimmed, case-insensitive 'true'/'false'; else null."""
    t = F.lower(F.trim(F.col(col)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def label_agreement(derived: DataFrame, supplied: dict, key: str = "msno") -> DataFrame:
    """Two-by-two counts of derived against each supplied label source.

    ``derived`` has ``(key, is_churn)``; ``supplied`` maps a source name to a
    DataFrame ``(key, supplied)`` with null meaning "no label".  Every source gets
    all four (derived, supplied) cells, zero-filled.
    """
    d = derived.select(key, F.col("is_churn").alias("derived"))
    parts = []
    for name, frame in supplied.items():
        s = frame.where(F.col("supplied").isNotNull()).select(key, "supplied")
        parts.append(d.join(s, key, "inner").select(F.lit(name).alias("source"), "derived", "supplied"))
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.unionByName(p)
    counts = joined.groupBy("source", "derived", "supplied").agg(F.count(F.lit(1)).alias("members"))
    spark = derived.sparkSession
    # The frame of every (source, derived, supplied) cell: sources times the four boolean pairs.
    cells = spark.createDataFrame(
        [(n, a, b) for n in supplied for a in (False, True) for b in (False, True)],
        "source string, derived boolean, supplied boolean",
    )
    return cells.join(counts, ["source", "derived", "supplied"], "left").select(
        "source", "derived", "supplied", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members")
    )
