"""Effective subscription periods: purchases cut or removed by cancellations.

A member's history splits into segments that each end on a cancellation day:
every row belongs to the first cancellation day on or after its own day.  The
cut a cancellation day imposes depends only on that day's rows.  Purchases of members
who never cancelled keep their dates and skip all of it; for the others the work is

1. one aggregate per (member, day) with the day's cancellation expiry and, on a
   day that also has a purchase, that purchase's dates;
2. a window over each member's *days* (not rows) that finds every day's segment
   day and its cut;
3. an equi-join of the purchases to their day's segment on (member, day).

The window runs on the (member, day) grain, whose size per member is bounded by
the calendar, so even a member with a huge share of all rows never lands whole
in one task.  The join on (member, day) spreads such a member over many tasks.

Run :func:`tenurekit.operators.cleaning.drop_ambiguous_members` first: it
guarantees that a day mixing purchases and cancellations holds exactly one of
each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def effective_periods(corrected: DataFrame, key: str = "msno", carry=()) -> DataFrame:
    """Periods ``(key, tid, start_date, end_date, is_indeterminate, *carry)``.

    ``corrected`` holds corrected rows with ``tid``, ``is_cancel``,
    ``trans_date``, ``corr_start_date`` and ``corr_exp_date``.

    * A purchase with no cancellation on or after its day keeps its dates.
    * On a segment day with only cancellations the cut is their smallest
      corrected expiry.
    * On a segment day with a purchase ``[s, e]`` and a cancellation expiring
      ``c``: if ``c >= e`` nothing is cut and the purchase gives no row;
      otherwise it gives the indeterminate row ``[max(c + 1, s), e]`` (tid null)
      and the cut is ``max(c + 1, s)``.
    * Earlier purchases of the segment are dropped when they start on or after
      the cut, else end at ``min(end, cut - 1)``.

    Periods are not merged and may overlap.  ``carry`` names purchase columns
    passed through to normal rows (null on indeterminate rows).
    """
    cancel = F.col("is_cancel")
    cancelled = corrected.where(cancel).select(key).distinct()
    untouched = corrected.where(~cancel & F.col(key).isNotNull()).join(cancelled, key, "left_anti")
    corrected = corrected.join(cancelled, key, "left_semi")
    days = corrected.groupBy(key, "trans_date").agg(
        F.bool_or(cancel).alias("has_cancel"),
        F.min(F.when(cancel, F.col("corr_exp_date"))).alias("cancel_exp"),
        F.count_if(~cancel).alias("purchases"),
        F.max(F.when(~cancel, F.col("corr_start_date"))).alias("p_start"),
        F.max(F.when(~cancel, F.col("corr_exp_date"))).alias("p_end"),
    )
    c, s, e = F.col("cancel_exp"), F.col("p_start"), F.col("p_end")
    cut = (
        F.when(F.col("purchases") == 0, c)
        .when(c >= e, F.lit(None).cast("date"))
        .otherwise(F.greatest(F.date_add(c, 1), s))
    )
    following = Window.partitionBy(key).orderBy("trans_date").rowsBetween(0, Window.unboundedFollowing)
    segment = F.min(F.when(F.col("has_cancel"), F.struct(F.col("trans_date").alias("day"), cut.alias("cut")))).over(following)
    days = days.withColumn("_seg", segment)

    seg = days.select(key, "trans_date", F.col("_seg.day").alias("_seg_day"), F.col("_seg.cut").alias("_cut"))
    purchases = corrected.where(~cancel).join(seg, [key, "trans_date"], "inner")
    seg_day, cutc = F.col("_seg_day"), F.col("_cut")
    start, end = F.col("corr_start_date"), F.col("corr_exp_date")
    unchanged = seg_day.isNull() | ((F.col("trans_date") < seg_day) & cutc.isNull())
    # The only purchase of a day that also cancels: what the cancellation leaves of it is undecidable.
    undecided = F.coalesce((F.col("trans_date") == seg_day) & cutc.isNotNull(), F.lit(False))
    kept = purchases.where(unchanged | undecided | ((F.col("trans_date") < seg_day) & (start < cutc)))
    decided = lambda c: F.when(~undecided, c)
    cut_rows = kept.select(
        key,
        decided(F.col("tid").cast("long")).alias("tid"),
        F.when(undecided, cutc).otherwise(start).alias("start_date"),
        F.when(unchanged | undecided, end).otherwise(F.least(end, F.date_sub(cutc, 1))).alias("end_date"),
        undecided.alias("is_indeterminate"),
        *[decided(F.col(c)).alias(c) for c in carry],
    )
    whole = untouched.select(
        key, F.col("tid").cast("long").alias("tid"), start.alias("start_date"), end.alias("end_date"), F.lit(False).alias("is_indeterminate"), *carry
    )
    return whole.unionByName(cut_rows)
