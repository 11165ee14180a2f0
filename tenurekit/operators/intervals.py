"""Interval algebra over closed date intervals ``[start_date, end_date]`` per member.

Every per-member window here first reduces the input to one row per (member,
start day) or (member, event day).  Days of a calendar bound that grain, so a
member with a huge number of rows never becomes a huge window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    return lit_date(value)


def _starts(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """One row per (member, start day) with the longest end: nested and repeated
    periods starting the same day add nothing to cover."""
    return periods.groupBy(key, F.col(start).alias("s")).agg(F.max(end).alias("e"))


def merge_intervals(periods: DataFrame, key: str = "msno", start: str = "start_date", end: str = "end_date", max_gap: int = 0) -> DataFrame:
    """Maximal covered intervals per member; overlapping or adjacent intervals join.

    So do intervals with at most ``max_gap`` days between them.
    """
    starts = _starts(periods.where(F.col(start) <= F.col(end)), key, start, end)
    w = Window.partitionBy(key).orderBy("s")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > F.date_add(prev_end, 1 + max_gap)), 1).otherwise(0))
    starts = starts.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(key, "_grp").agg(F.min("s").alias(start), F.max("e").alias(end)).drop("_grp")


def find_gaps(
    periods: DataFrame,
    lo=None,
    hi=None,
    min_len: int = 1,
    key: str = "msno",
    members: DataFrame | None = None,
    bounds: DataFrame | None = None,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Uncovered day runs inside a window per member, clipped to the window.

    The window is either the literal ``[lo, hi]`` for every member of
    ``members`` (default: every member of ``periods``), or per member from
    ``bounds`` with columns ``(key, lo, hi)``.  A member with no period touching
    its window gets the whole window as one gap.  Gaps shorter than ``min_len``
    days are left out.  Returns ``(key, gap_start, gap_end, gap_days)``.

    Set-based form: order the clipped periods by start with a closing row at
    ``hi + 1``; each row opens a gap from the running maximum end of the rows
    before it (or ``lo``) to its own start minus one.
    """
    if bounds is None:
        if members is None:
            members = periods.select(key).distinct()
        bounds = members.select(key).distinct().select(key, _as_date(lo).alias("lo"), _as_date(hi).alias("hi"))
    clipped = (
        periods.join(bounds, key, "inner")
        .select(
            key,
            "lo",
            "hi",
            F.greatest(F.col(start), F.col("lo")).alias("s"),
            F.least(F.col(end), F.col("hi")).alias("e"),
        )
        .where(F.col("s") <= F.col("e"))
        .groupBy(key, "lo", "hi", "s")
        .agg(F.max("e").alias("e"))
    )
    closing = bounds.select(key, "lo", "hi", F.date_add(F.col("hi"), 1).alias("s"), F.date_add(F.col("hi"), 1).alias("e"))
    rows = clipped.unionByName(closing)
    w = Window.partitionBy(key).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(F.date_add(F.max("e").over(w), 1), F.col("lo"))
    gaps = rows.select(key, gap_start.alias("gap_start"), F.date_sub(F.col("s"), 1).alias("gap_end"))
    gaps = gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
    return gaps.where(F.col("gap_days") >= F.lit(max(min_len, 1)))


def coverage_depth(periods: DataFrame, key: str = "msno", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Largest number of periods open on one day, and days covered at least twice.

    Each period adds +1 on its start and -1 the day after its end; the deltas are
    summed per (member, day) before the running sum, so repeated periods count
    separately but cost nothing extra in the window.
    """
    valid = periods.where(F.col(start) <= F.col(end))
    events = valid.select(key, F.col(start).alias("d"), F.lit(1).alias("delta")).unionByName(
        valid.select(key, F.date_add(F.col(end), 1).alias("d"), F.lit(-1).alias("delta"))
    )
    per_day = events.groupBy(key, "d").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(key).orderBy("d")
    stepped = per_day.select(
        key,
        "d",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("depth"),
        F.lead("d").over(w).alias("next_d"),
    )
    return stepped.groupBy(key).agg(
        F.max("depth").cast("int").alias("max_depth"),
        F.coalesce(
            F.sum(F.when(F.col("depth") >= 2, F.datediff("next_d", "d"))), F.lit(0)
        ).cast("int").alias("overlap_days"),
    )


def interval_transitions(merged: DataFrame, key: str = "msno", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Each merged interval with the member's next one and the gap between them."""
    w = Window.partitionBy(key).orderBy(start)
    nxt = F.lead(start).over(w)
    return merged.select(
        key,
        start,
        end,
        nxt.alias("next_start"),
        (F.datediff(nxt, F.col(end)) - 1).alias("gap_days"),
    )


def lifetime_summary(merged: DataFrame, key: str = "msno", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """First start, last end, and number and total days of inner gaps between merged spans.

    Merged spans never touch, so the inner gap days are the days between first
    start and last end minus the covered days.
    """
    return merged.groupBy(key).agg(
        F.min(start).alias("first_start_date"),
        F.max(end).alias("last_expire_date"),
        (F.count(F.lit(1)) - 1).cast("int").alias("gaps_count"),
        (
            F.datediff(F.max(end), F.min(start)) + 1 - F.sum(F.datediff(F.col(end), F.col(start)) + 1)
        ).cast("int").alias("gap_days"),
    )


def inactive_periods(merged: DataFrame, as_of: str, origin: str, key: str = "msno", start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Inner gaps between merged spans plus the trailing gap up to ``as_of``,
    with day offsets from ``origin`` (that day is 0)."""
    trans = interval_transitions(merged, key, start, end)
    inner = trans.where(F.col("next_start").isNotNull()).select(
        key, F.date_add(F.col(end), 1).alias("gap_start"), F.date_sub(F.col("next_start"), 1).alias("gap_end")
    )
    last = merged.groupBy(key).agg(F.max(end).alias("_last"))
    trailing = last.where(F.col("_last") < lit_date(as_of)).select(
        key, F.date_add(F.col("_last"), 1).alias("gap_start"), lit_date(as_of).alias("gap_end")
    )
    spans = inner.unionByName(trailing)
    o = lit_date(origin)
    return spans.select(
        key,
        "gap_start",
        "gap_end",
        F.datediff("gap_start", o).alias("start_offset"),
        F.datediff("gap_end", o).alias("end_offset"),
    )
