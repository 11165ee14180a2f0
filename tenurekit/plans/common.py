"""Shared building blocks of the jobs: typed inputs and the period pipelines.

Every function takes the SparkSession and the folder holding the input tables,
and returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators import cleaning, periods
from tenurekit.sources import readers

# Dates of the February 2017 labelling study.
MONTH_START = "2017-02-01"
MONTH_END = "2017-02-28"
LABEL_WINDOW_END = "2017-03-31"
FEATURE_SINCE = "2015-11-01"
LOOKUP_BEFORE = "2016-01-01"

PURCHASE_CARRY = ("pay_method", "plan_days", "list_price", "actual_paid", "auto_renew")


def transactions(spark: SparkSession, folder: str, releases=(1, 2)) -> DataFrame:
    """Typed transactions of both releases (repeats kept, impossible dates set aside)."""
    return readers.typed_transactions(spark, folder, releases).rows


def members(spark: SparkSession, folder: str) -> DataFrame:
    return readers.typed_members(readers.read_raw(spark, folder, "members"))


def user_logs(spark: SparkSession, folder: str) -> DataFrame:
    return readers.type_user_logs(readers.read_raw(spark, folder, "user_logs")).rows


def train_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Supplied labels as ``(msno, is_churn boolean)``."""
    raw = readers.read_raw(spark, folder, "train")
    return raw.select("msno", (F.col("is_churn") == 1).alias("is_churn"))


def imputed_transactions(spark: SparkSession, folder: str, tx: DataFrame | None = None) -> DataFrame:
    """Both releases after dropping inconsistent members and imputing zero plan days."""
    tx = transactions(spark, folder) if tx is None else tx
    consistent = cleaning.drop_inconsistent_members(tx)
    lookup = cleaning.plan_lookup_by_list_price(tx, before=LOOKUP_BEFORE)
    return cleaning.impute_plan_days(consistent, lookup)


def label_periods_input(spark: SparkSession, folder: str, tx: DataFrame | None = None) -> DataFrame:
    """Corrected rows feeding the label periods: cleaned, imputed, calendar starts,
    ambiguous members removed, with row ids."""
    tx = readers.with_row_id(transactions(spark, folder)) if tx is None else tx
    corrected = cleaning.correct_dates(imputed_transactions(spark, folder, tx), method="calendar")
    return cleaning.drop_ambiguous_members(corrected)


def label_periods(spark: SparkSession, folder: str, tx: DataFrame | None = None) -> DataFrame:
    """Effective periods of both releases, as used for churn labels."""
    return periods.effective_periods(label_periods_input(spark, folder, tx))


def feature_periods_input(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected rows feeding the feature periods: release 1 from the feature start
    date, flat starts, ambiguous members removed."""
    tx = readers.with_row_id(transactions(spark, folder, releases=(1,)))
    recent = tx.where(F.col("trans_date") >= F.lit(FEATURE_SINCE).cast("date"))
    return cleaning.drop_ambiguous_members(cleaning.correct_dates(recent, method="flat"))


def feature_periods(spark: SparkSession, folder: str, corrected: DataFrame | None = None) -> DataFrame:
    """Effective periods behind the transaction features: start after end dropped;
    purchase values carried along."""
    corrected = feature_periods_input(spark, folder) if corrected is None else corrected
    out = periods.effective_periods(corrected, carry=PURCHASE_CARRY)
    return out.where(F.col("start_date") <= F.col("end_date"))
