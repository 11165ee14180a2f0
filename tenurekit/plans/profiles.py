"""Profiling jobs over the inputs, the periods and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date
from tenurekit.operators import cleaning, intervals, profiling
from tenurekit.operators import features as G
from tenurekit.plans import billing
from tenurekit.plans import common as C
from tenurekit.plans import features as FP
from tenurekit.sources import readers, workspace
from tenurekit.sources.schemas import MEMBER_COLUMNS, PLAY_COLUMNS, TRANSACTION_COLUMNS


def member_quality_shares(spark: SparkSession, folder: str) -> DataFrame:
    m = C.members(spark, folder)
    bd, g = F.col("bd"), F.col("gender")
    return profiling.predicate_shares(
        m,
        {
            "bd_zero": bd == 0,
            "bd_negative": bd < 0,
            "bd_over_100": bd > 100,
            "gender_null": g.isNull(),
            "bd_zero_and_gender_null": (bd == 0) & g.isNull(),
        },
    )


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct member ids per source, all sources in one aggregate pass each."""
    sources = {
        "transactions": readers.read_raw(spark, folder, "transactions").select("msno"),
        "transactions_v2": readers.read_raw(spark, folder, "transactions_v2").select("msno"),
        "members": readers.read_raw(spark, folder, "members").select("msno"),
        "user_logs": readers.read_raw(spark, folder, "user_logs").select("msno"),
        "train": readers.read_raw(spark, folder, "train").select("msno"),
        "ext_labels": readers.read_raw(spark, folder, "ext_labels").select("msno"),
    }
    tagged = None
    for name, frame in sources.items():
        part = frame.select(F.lit(name).alias("source"), "msno")
        tagged = part if tagged is None else tagged.unionByName(part)
    both = sources["transactions"].unionByName(sources["transactions_v2"]).select(F.lit("all_transactions").alias("source"), "msno")
    tagged = tagged.unionByName(both)
    counts = tagged.where(F.col("msno").isNotNull()).distinct().groupBy("source").agg(F.count(F.lit(1)).alias("members"))
    names = spark.createDataFrame([(name,) for name in (*sources, "all_transactions")], "source string")
    return names.join(counts, "source", "left").select("source", F.coalesce("members", F.lit(0)).alias("members"))


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    return profiling.value_counts(tx, ["pay_method", "plan_days", "list_price", "actual_paid", "auto_renew", "is_cancel"])


def column_extrema(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    return tx.agg(
        F.min("trans_date").alias("min_trans_date"),
        F.max("trans_date").alias("max_trans_date"),
        F.min("exp_date").alias("min_exp_date"),
        F.max("exp_date").alias("max_exp_date"),
        F.max(F.struct("trans_date", "exp_date")).alias("_pair"),
    ).select(
        "min_trans_date",
        "max_trans_date",
        "min_exp_date",
        "max_exp_date",
        F.col("_pair.trans_date").alias("pair_trans_date"),
        F.col("_pair.exp_date").alias("pair_exp_date"),
    )


def member_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    return tx.groupBy("msno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_cancel")).alias("cancellations"),
        F.count_distinct("trans_date").alias("pay_days"),
        F.coalesce(F.sum(F.when(~F.col("is_cancel"), F.col("actual_paid"))), F.lit(0)).cast("long").alias("total_paid"),
        F.min("trans_date").alias("first_trans_date"),
        F.max("exp_date").alias("last_exp_date"),
    )


def members_per_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.group_size_distribution(C.transactions(spark, folder), "msno")


def age_gender_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    m = C.members(spark, folder).where(F.col("bd").between(10, 99))
    banded = m.withColumn("age_band", (F.floor(F.col("bd") / 10) * 10).cast("int"))
    return profiling.crosstab_counts(banded, "age_band", "gender", ["female", "male"], ["female", "male"], other="unknown")


def city_channel_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.shares_within(C.members(spark, folder), "city", "registered_via", 100)


def describe_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    logs = readers.read_raw(spark, folder, "user_logs")
    return profiling.describe(logs, PLAY_COLUMNS + ["num_unq", "total_secs"])


def null_profile_members(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_profile(C.members(spark, folder).select(*MEMBER_COLUMNS))


def missingness_by_year(spark: SparkSession, folder: str) -> DataFrame:
    m = C.members(spark, folder)
    bd0, gnull = F.col("bd") == 0, F.col("gender").isNull()
    return m.groupBy(F.year("registration_date").alias("year")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(bd0).alias("bd_zero"),
        F.count_if(gnull).alias("gender_null"),
        F.count_if(bd0 & gnull).alias("both_missing"),
    )


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(C.members(spark, folder), "bd", 0.0, 100.0, 10)


def latest_expiry_by_month(spark: SparkSession, folder: str) -> DataFrame:
    latest = C.transactions(spark, folder).groupBy("msno").agg(F.max("exp_date").alias("latest"))
    return latest.groupBy(F.trunc("latest", "month").alias("month")).agg(F.count(F.lit(1)).alias("members"))


def period_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the rules the periods must keep, from one pass over the
    periods plus the member table's key check."""
    per = billing.stored_periods(spark, folder)
    row_rules = per.agg(
        F.count_if(F.col("start_date") > F.col("end_date")).alias("start_after_end"),
        F.count_if(F.col("is_indeterminate") & F.col("tid").isNotNull()).alias("indeterminate_with_tid"),
        F.count_if(F.length("msno") != 44).alias("msno_not_44"),
    )
    dup_tid = (
        per.where(F.col("tid").isNotNull()).groupBy("tid").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("violations"))
    )
    members = readers.read_raw(spark, folder, "members")
    dup_member = members.groupBy("msno").agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") > 1).alias("violations"))
    return profiling.rule_counts(
        spark,
        {
            "start_after_end": row_rules.select(F.col("start_after_end").alias("violations")),
            "indeterminate_with_tid": row_rules.select(F.col("indeterminate_with_tid").alias("violations")),
            "duplicate_tid": dup_tid,
            "msno_not_44": row_rules.select(F.col("msno_not_44").alias("violations")),
            "duplicate_member": dup_member,
        },
    )


def density_paid_vs_days(spark: SparkSession, folder: str) -> DataFrame:
    p = C.transactions(spark, folder).where(~F.col("is_cancel") & F.col("actual_paid").isNotNull())
    return profiling.density_2d(p, "plan_days", "actual_paid", 30, 50, "days_bin", "paid_bin")


def registration_vs_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    reg = (
        C.members(spark, folder)
        .where(F.col("registration_date").isNotNull())
        .groupBy(F.year("registration_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("registered"))
    )
    first = (
        C.transactions(spark, folder)
        .where(~F.col("is_cancel"))
        .groupBy("msno")
        .agg(F.min("trans_date").alias("first"))
        .groupBy(F.year("first").alias("year"))
        .agg(F.count(F.lit(1)).alias("first_purchases"))
    )
    return reg.join(first, "year", "full").select(
        "year",
        F.coalesce("registered", F.lit(0)).cast("long").alias("registered"),
        F.coalesce("first_purchases", F.lit(0)).cast("long").alias("first_purchases"),
    )


def class_histograms(spark: SparkSession, folder: str) -> DataFrame:
    _, train, _ = FP.split_tables(spark, folder)
    return profiling.class_histograms(train, "w4_mtotal", "my_is_churn", 20)


def usage_distribution_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quartiles_by_group(FP.wide_table_job(spark, folder), "w4_mtotal", "my_is_churn")


def latest_auto_renew(spark: SparkSession, folder: str) -> DataFrame:
    """Auto-renew flag and expiry on each member's latest record: greatest
    (trans_date, exp_date), cancellations after purchases; a tie with any
    auto-renewing row counts as auto-renewing."""
    tx = C.transactions(spark, folder)
    best = tx.groupBy("msno").agg(F.max(F.struct("trans_date", "exp_date", "is_cancel", "auto_renew")).alias("_b"))
    return best.select(
        "msno",
        F.col("_b.trans_date").alias("latest_trans_date"),
        F.col("_b.exp_date").alias("latest_exp_date"),
        F.col("_b.is_cancel").alias("latest_is_cancel"),
        F.col("_b.auto_renew").alias("latest_auto_renew"),
    )


def top_members_by_transactions(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` members with the most rows; a top-k report, so the limit is the feature.

    Spark plans ``orderBy().limit(n)`` as a per-partition top-k merged on one
    task, which holds only ``n`` rows per partition.
    """
    counts = C.transactions(spark, folder).groupBy("msno").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("msno").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("msno").asc())).cast("int").alias("rank"), "msno", "rows"
    )


def rows_at_latest_expiry(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    latest = tx.groupBy("msno").agg(F.max("exp_date").alias("_latest"))
    return tx.join(latest, "msno").where(F.col("exp_date") == F.col("_latest")).select(*TRANSACTION_COLUMNS)


def members_without_transactions(spark: SparkSession, folder: str) -> DataFrame:
    ids = C.transactions(spark, folder).select("msno")
    return C.members(spark, folder).join(ids, "msno", "left_anti")


def transactions_without_members(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    orphan = tx.join(readers.read_raw(spark, folder, "members").select("msno"), "msno", "left_anti")
    return orphan.groupBy("msno").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- auto-renew segments


def renewal_segment_members(tx: DataFrame) -> DataFrame:
    """``(msno, segment, rows)``: always, never or sometimes auto-renewing."""
    per = tx.groupBy("msno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("auto_renew"), F.lit(False))).alias("_on"),
    )
    seg = F.when(F.col("_on") == F.col("rows"), "always").when(F.col("_on") == 0, "never").otherwise("sometimes")
    return per.select("msno", seg.alias("segment"), "rows")


def renewal_segments(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import Window

    per = renewal_segment_members(C.transactions(spark, folder))
    counts = per.groupBy("segment").agg(F.count(F.lit(1)).alias("members"), F.sum("rows").alias("rows"))
    # All three segments are reported, empty ones with zeros.
    frame = spark.createDataFrame([("always",), ("never",), ("sometimes",)], "segment string")
    full = frame.join(counts, "segment", "left").select(
        "segment", F.coalesce("members", F.lit(0)).cast("long").alias("members"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    total = F.sum("members").over(Window.partitionBy())
    return full.select("segment", "members", "rows", F.when(total > 0, F.col("members") / total).alias("member_share"))


def renewal_ratio_bins(spark: SparkSession, folder: str) -> DataFrame:
    p = C.transactions(spark, folder).where(~F.col("is_cancel"))
    per = p.groupBy("msno").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("auto_renew")).alias("on"),
        F.count_if(~F.col("auto_renew")).alias("off"),
    )
    mixed = per.where((F.col("on") > 0) & (F.col("off") > 0))
    b = F.floor(F.lit(10) * F.col("on") / F.col("n")).cast("int")
    return mixed.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("members"))


def never_renew_members(tx: DataFrame) -> DataFrame:
    return renewal_segment_members(tx).where(F.col("segment") == "never").select("msno")


def active_periods_of(tx: DataFrame) -> DataFrame:
    """Active spans of never-auto-renewing members without a sentinel expiry."""
    never = never_renew_members(tx)
    sentinel = tx.where(F.col("exp_date") == lit_date(cleaning.SENTINEL_EXPIRY)).select("msno")
    cohort = never.join(sentinel, "msno", "left_anti")
    rows = tx.join(cohort, "msno", "left_semi").where(~F.col("is_cancel") & (F.col("plan_days") > 0))
    from tenurekit.functions.dates import start_months_first

    start = start_months_first("exp_date", "plan_days")
    return rows.select("msno", F.least(F.col("trans_date"), start).alias("active_start"), F.col("exp_date").alias("active_end"))


def active_periods(spark: SparkSession, folder: str) -> DataFrame:
    return active_periods_of(C.transactions(spark, folder))


def _merged_active(spark: SparkSession, folder: str) -> DataFrame:
    """Merged active spans of the cohort, stored once for the lifetime, inactive
    span and gap-activity jobs."""
    root = workspace.job_dir(spark, "active_periods", folder)
    return workspace.stage(
        spark,
        f"{root}/merged",
        lambda: intervals.merge_intervals(active_periods(spark, folder), start="active_start", end="active_end"),
    )


def lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.lifetime_summary(_merged_active(spark, folder), start="active_start", end="active_end")


INACTIVE_AS_OF = "2017-02-28"
INACTIVE_ORIGIN = "2015-11-01"


def inactive_periods(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.inactive_periods(
        _merged_active(spark, folder), INACTIVE_AS_OF, INACTIVE_ORIGIN, start="active_start", end="active_end"
    )


def activity_in_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Listening inside each inactive span.

    The logs are shrunk to the (member, day) grain before they meet the spans, so
    that a member with very many rows doesn't fill one task.  A
    member's spans are disjoint, so a day can only lie in the latest span that
    starts on or before it: a window over the member's span and day rows (a
    forward as-of match, bounded by the calendar) gives each day its span
    without pairing every span with every day.
    """
    spans = inactive_periods(spark, folder).select("msno", "gap_start", "gap_end")
    days = (
        G.distinct_listening(C.user_logs(spark, folder))
        .groupBy("msno", "month", "log_date")
        .agg(F.sum(sum(F.col(c).cast("long") for c in PLAY_COLUMNS)).alias("plays"))
    )
    marks = spans.select(
        "msno", F.col("gap_start").alias("d"), F.lit(0).alias("_kind"), F.struct("gap_start", "gap_end").alias("_span"),
        F.lit(None).cast("long").alias("plays"),
    )
    day_rows = days.select(
        "msno", F.col("log_date").alias("d"), F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<gap_start:date,gap_end:date>").alias("_span"), "plays",
    )
    w = Window.partitionBy("msno").orderBy("d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = marks.unionByName(day_rows).withColumn("_in", F.last("_span", ignorenulls=True).over(w))
    inside = matched.where((F.col("_kind") == 1) & (F.col("d") <= F.col("_in.gap_end")))
    per_span = inside.groupBy("msno", F.col("_in.gap_start").alias("gap_start")).agg(
        F.count_distinct("d").alias("_days"), F.sum("plays").alias("_plays")
    )
    return spans.join(per_span, ["msno", "gap_start"], "left").select(
        "msno",
        "gap_start",
        "gap_end",
        F.coalesce("_days", F.lit(0)).cast("int").alias("log_days"),
        F.coalesce("_plays", F.lit(0)).cast("long").alias("plays"),
    )


def cohort_user_logs(spark: SparkSession, folder: str) -> DataFrame:
    never = never_renew_members(C.transactions(spark, folder))
    return C.user_logs(spark, folder).join(never, "msno", "left_semi")


def member_history(spark: SparkSession, folder: str, fragment: str = "Zz", mode: str = "substring") -> DataFrame:
    """Transactions of members whose id equals, starts with or contains a literal
    fragment (case-sensitive), in date order."""
    col = F.col("msno")
    cond = {"exact": col == F.lit(fragment), "prefix": col.startswith(F.lit(fragment)), "substring": col.contains(F.lit(fragment))}
    if mode not in cond:
        raise ValueError(f"mode must be one of {sorted(cond)}")
    return C.transactions(spark, folder).where(cond[mode]).orderBy("msno", "trans_date", "exp_date", "is_cancel")


def release_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Release-2 events up to the study month end that repeat a release-1 event
    with the same member and both dates (repeated rows multiply)."""
    v1 = C.transactions(spark, folder, releases=(1,)).select("msno", "trans_date", "exp_date", F.col("is_cancel").alias("is_cancel_v1"))
    v2 = (
        C.transactions(spark, folder, releases=(2,))
        .where(F.col("trans_date") <= lit_date(C.MONTH_END))
        .select("msno", "trans_date", "exp_date", F.col("is_cancel").alias("is_cancel_v2"))
    )
    return v2.join(v1, ["msno", "trans_date", "exp_date"], "inner").select(
        "msno", "trans_date", "exp_date", "is_cancel_v2", "is_cancel_v1"
    )


# ---------------------------------------------------------------- approximate aggregates


def approx_listeners_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners per month by HyperLogLog++ with 1% relative standard
    error: a fixed-size sketch per month, merged across tasks."""
    logs = C.user_logs(spark, folder)
    return logs.groupBy(F.trunc("log_date", "month").alias("month")).agg(
        F.approx_count_distinct("msno", rsd=0.01).cast("double").alias("listeners")
    )


def approx_play_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of plays per raw log row from a mergeable quantile sketch
    (rank error at most n / 10000)."""
    logs = readers.read_raw(spark, folder, "user_logs")
    plays = sum(F.col(c) for c in PLAY_COLUMNS)
    qs = [0.5, 0.9, 0.99]
    row = logs.agg(F.percentile_approx(plays, qs, 10000).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


MEDIAN_FIRST = "2016-12-06"
MEDIAN_LAST = "2017-02-28"


def approx_member_median_secs(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the approximate median of daily listening seconds over the
    twelve weeks before March 2017; each member's sketch is bounded, so a member
    with many days costs no more memory than any other."""
    from tenurekit.operators.features import daily_listening
    from tenurekit.plans.features import recent_user_logs

    days = daily_listening(recent_user_logs(spark, folder, MEDIAN_FIRST, MEDIAN_LAST))
    return days.groupBy("msno").agg(
        F.count(F.lit(1)).alias("days"), F.percentile_approx("secs", 0.5, 10000).cast("double").alias("median_secs")
    )
