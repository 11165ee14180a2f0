"""Jobs over payment events: cleaning, effective periods, gaps and churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators import cleaning, intervals, labels, periods
from tenurekit.plans import common as C
from tenurekit.sources import readers, workspace
from tenurekit.sources.schemas import TRANSACTION_COLUMNS


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read both releases with the declared schema, type them, store the typed
    table and the quarantined raw rows as Parquet, and return the typed rows."""
    root = workspace.job_dir(spark, "ingest_transactions", folder)
    typed = readers.typed_transactions(spark, folder)
    workspace.stage(spark, f"{root}/quarantine", lambda: typed.quarantine)
    return workspace.stage(spark, f"{root}/typed", lambda: typed.rows).select(*TRANSACTION_COLUMNS)


def filter_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_valid_rows(C.transactions(spark, folder), since=C.FEATURE_SINCE)


def drop_inconsistent_members(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_inconsistent_members(C.transactions(spark, folder))


def sentinel_expiry_members(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sentinel_expiry_members(C.transactions(spark, folder))


def plan_lookup_by_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.plan_lookup_by_list_price(C.transactions(spark, folder), before=C.LOOKUP_BEFORE)


def plan_lookup_by_amount_paid(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.plan_lookup_by_amount_paid(C.transactions(spark, folder), before=C.LOOKUP_BEFORE)


def impute_plan_days(spark: SparkSession, folder: str) -> DataFrame:
    return C.imputed_transactions(spark, folder)


def plan_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    tx = C.transactions(spark, folder)
    lookup = cleaning.plan_lookup_by_list_price(tx, before=C.LOOKUP_BEFORE)
    return cleaning.plan_lookup_coverage(cleaning.drop_inconsistent_members(tx), lookup)


def start_date_methods(spark: SparkSession, folder: str) -> DataFrame:
    purchases = C.transactions(spark, folder).where(~F.col("is_cancel"))
    return cleaning.with_start_dates(purchases).select(
        "msno", "trans_date", "exp_date", "plan_days", "start_flat", "start_calendar", "start_months_first"
    )


def correct_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.correct_dates(C.imputed_transactions(spark, folder), method="calendar").drop("imputed")


def clamp_backdated_start(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clamp_backdated_start(C.transactions(spark, folder))


def date_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.date_lag_profile(C.transactions(spark, folder))


def far_expiries(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.far_expiries(C.transactions(spark, folder))


def ambiguous_members(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.ambiguous_days(C.transactions(spark, folder))


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.with_price_features(C.transactions(spark, folder))


def effective_periods_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Lazy effective periods of both releases (nothing stored)."""
    return C.label_periods(spark, folder)


def period_stages(spark: SparkSession, folder: str):
    """``(typed, corrected, periods)``: the stored stages behind every period job.

    The typed rows carry their ids, so periods keep pointing at the same rows;
    the corrected rows and the periods are stored once and read by every job
    that needs them, which keeps each job's plan to a few scans of stored
    tables.  A rerun after a stop reuses the finished stages.

    Rows are stored in order of members within each file: where later steps shuffle
    by member, equal ids then lie side by side and compress to little.
    """
    root = workspace.job_dir(spark, "periods", folder)
    typed = workspace.stage(spark, f"{root}/typed", lambda: readers.with_row_id(C.transactions(spark, folder)).sortWithinPartitions("msno"))
    corrected = workspace.stage(spark, f"{root}/corrected", lambda: C.label_periods_input(spark, folder, typed).sortWithinPartitions("msno"))
    per = workspace.stage(spark, f"{root}/periods", lambda: periods.effective_periods(corrected))
    return typed, corrected, per


def stored_periods(spark: SparkSession, folder: str) -> DataFrame:
    return period_stages(spark, folder)[2]


def effective_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Effective periods job: typed rows with their ids, corrected rows and the
    periods, stored as Parquet stages; a rerun reuses finished stages."""
    return stored_periods(spark, folder)


def label_population(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_population(stored_periods(spark, folder), C.MONTH_START, C.MONTH_END, C.LABEL_WINDOW_END)


def churn_labels_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Derived churn labels ``(msno, is_churn)`` from the stored periods."""
    return labels.churn_by_gap(stored_periods(spark, folder), C.MONTH_START, C.MONTH_END, C.LABEL_WINDOW_END)


def churn_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label churn with every stage stored: typed rows, corrected rows, periods and
    labels.  After a stop, a rerun resumes from the last finished stage."""
    root = workspace.job_dir(spark, "churn_label_job", folder)
    return workspace.stage(spark, f"{root}/labels", lambda: churn_labels_plan(spark, folder))


def find_gaps(spark: SparkSession, folder: str) -> DataFrame:
    per = stored_periods(spark, folder)
    cover = per.where(~F.col("is_indeterminate"))
    return intervals.find_gaps(
        cover, C.MONTH_START, C.LABEL_WINDOW_END, min_len=1, members=per.select("msno").distinct()
    )


def merge_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.merge_intervals(stored_periods(spark, folder).where(~F.col("is_indeterminate")))


def coverage_depth(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.coverage_depth(stored_periods(spark, folder).where(~F.col("is_indeterminate")))


def period_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return intervals.interval_transitions(merge_intervals(spark, folder))


def period_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each normal period joined to its source transaction by id, with its length."""
    tx, _, per = period_stages(spark, folder)
    per = per.where(~F.col("is_indeterminate"))
    joined = per.select("tid", "start_date", "end_date").join(tx, "tid", "inner")
    return joined.select(
        *TRANSACTION_COLUMNS,
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("period_days"),
    )


def member_period_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's periods as one sorted list (for inspection and export; a
    member's list is as long as its history)."""
    per = stored_periods(spark, folder)
    items = F.struct("start_date", "end_date", "is_indeterminate")
    return per.groupBy("msno").agg(F.sort_array(F.collect_list(items)).alias("periods")).select(
        "msno", "periods", F.size("periods").alias("periods_count")
    )


def churn_by_renewal(spark: SparkSession, folder: str) -> DataFrame:
    return labels.churn_by_renewal(C.transactions(spark, folder), C.MONTH_START, C.MONTH_END)


def label_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    derived = churn_label_job(spark, folder)
    train = C.train_labels(spark, folder).select("msno", F.col("is_churn").alias("supplied"))
    ext = readers.read_raw(spark, folder, "ext_labels").select(
        "msno", labels.parse_label_text("is_churn").alias("supplied")
    )
    return labels.label_agreement(derived, {"train": train, "ext": ext})
