"""Jobs that build the feature tables and the wide model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators import features as G
from tenurekit.operators import prep
from tenurekit.plans import billing
from tenurekit.plans import common as C
from tenurekit.sources import readers, workspace

AS_OF = "2017-02-28"
RECENT_FROM = "2016-10-01"
LATEST_FROM = "2017-01-01"
EXPIRED_BY = "2017-02-26"
SPLIT_SEED = 101207
TRAIN_FRACTION = 0.8


def _to_yyyymmdd(iso: str) -> int:
    return int(iso.replace("-", ""))


def recent_user_logs(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """Typed listening rows dated ``first``..``last``.

    The bound is also applied to the raw ``yyyyMMdd`` integers, so the Parquet
    scan skips row groups outside it.
    """
    raw = readers.read_raw(spark, folder, "user_logs").where(
        F.col("date").between(_to_yyyymmdd(first), _to_yyyymmdd(last))
    )
    return readers.type_user_logs(raw).rows


def _population(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled members' recent release-1 periods, stored once.

    Every transaction feature joins several views of this table; reading it
    from storage keeps those joins from each recomputing the period pipeline.
    """
    root = workspace.job_dir(spark, "transaction_features_job", folder)
    corrected = workspace.stage(spark, f"{root}/corrected", lambda: C.feature_periods_input(spark, folder).sortWithinPartitions("msno"))
    per = workspace.stage(spark, f"{root}/periods", lambda: C.feature_periods(spark, folder, corrected))
    return workspace.stage(
        spark,
        f"{root}/population",
        lambda: G.feature_population(per, C.train_labels(spark, folder), RECENT_FROM, LATEST_FROM),
    )


def feature_population(spark: SparkSession, folder: str) -> DataFrame:
    return _population(spark, folder).select(
        "msno", "tid", "start_date", "end_date", "pay_method", "plan_days", "list_price", "actual_paid", "auto_renew"
    )


def observation_window(spark: SparkSession, folder: str) -> DataFrame:
    return G.observation_window(_population(spark, folder), AS_OF)


def _overlap(spark: SparkSession, folder: str):
    pop = _population(spark, folder)
    win = G.observation_window(pop, AS_OF)
    return pop, win, G.window_overlap(pop, win)


def window_overlap(spark: SparkSession, folder: str) -> DataFrame:
    _, _, ov = _overlap(spark, folder)
    return ov.select("msno", "tid", "start_date", "end_date", "length", "is_latest")


def gap_features(spark: SparkSession, folder: str) -> DataFrame:
    pop = _population(spark, folder)
    return G.gap_features(pop, G.observation_window(pop, AS_OF), EXPIRED_BY)


def latest_features(spark: SparkSession, folder: str) -> DataFrame:
    _, _, ov = _overlap(spark, folder)
    return G.window_payment_features(ov.where(F.col("is_latest"))).select("msno", *G.LATEST_COLUMNS)


def categorical_features(spark: SparkSession, folder: str) -> DataFrame:
    _, _, ov = _overlap(spark, folder)
    return G.window_payment_features(ov).select("msno", *G.CATEGORICAL_COLUMNS)


def prorated_features(spark: SparkSession, folder: str) -> DataFrame:
    _, _, ov = _overlap(spark, folder)
    return G.window_payment_features(ov).select("msno", *G.PRORATED_COLUMNS)


def transaction_features_plan(spark: SparkSession, folder: str) -> DataFrame:
    pop, win, ov = _overlap(spark, folder)
    gaps = G.gap_features(pop, win, EXPIRED_BY)
    return G.transaction_features(win, gaps, G.window_payment_features(ov))


def transaction_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 transaction features per labelled member, stored as Parquet."""
    root = workspace.job_dir(spark, "transaction_features_job", folder)
    return workspace.stage(spark, f"{root}/features", lambda: transaction_features_plan(spark, folder))


def member_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Member profile features as of the study date, stored as Parquet."""
    root = workspace.job_dir(spark, "member_features_job", folder)
    return workspace.stage(spark, f"{root}/features", lambda: G.member_features(C.members(spark, folder), AS_OF))


def usage_features_plan(spark: SparkSession, folder: str) -> DataFrame:
    logs = recent_user_logs(spark, folder, _first_day(), AS_OF)
    return G.usage_features(G.daily_listening(logs), AS_OF)


def _first_day() -> str:
    import datetime as dt

    end = dt.date.fromisoformat(AS_OF)
    return (end - dt.timedelta(days=7 * max(G.HORIZON_WEEKS) - 1)).isoformat()


def usage_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-horizon usage features per member and horizon, stored as Parquet."""
    root = workspace.job_dir(spark, "usage_features_job", folder)
    return workspace.stage(spark, f"{root}/features", lambda: usage_features_plan(spark, folder))


def usage_trend_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return G.trend_ratios(usage_features_plan(spark, folder))


def wide_table_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Member, transaction and usage features with the derived and supplied
    labels, inner-joined on the member id; each part is read from its stored job."""
    member = member_features_job(spark, folder)
    trans = transaction_features_job(spark, folder)
    usage = G.usage_wide(usage_features_job(spark, folder))
    derived = billing.churn_label_job(spark, folder).select("msno", F.col("is_churn").alias("my_is_churn"))
    supplied = C.train_labels(spark, folder)
    return (
        member.join(trans, "msno", "inner")
        .join(usage, "msno", "inner")
        .join(derived, "msno", "inner")
        .join(supplied, "msno", "inner")
    )


def wide_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide model table, one row per member, stored as Parquet."""
    root = workspace.job_dir(spark, "wide_table_job", folder)
    return workspace.stage(spark, f"{root}/table", lambda: wide_table_plan(spark, folder))


def activity_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    wide = wide_table_job(spark, folder)
    return prep.activity_cohorts(wide)


def _split_sets(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The stored training and test rows of the wide table, each member dealt by its id alone."""
    root = workspace.job_dir(spark, "stratified_split_job", folder)
    dealt = prep.hash_split(wide_table_job(spark, folder), SPLIT_SEED, TRAIN_FRACTION)
    return [workspace.stage(spark, f"{root}/{name}", lambda: dealt.where(F.col("split") == name).drop("split")) for name in ("train", "test")]


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide table's members 80/20 by a seeded hash of the member id and
    store the training and test sets as Parquet."""
    root = workspace.job_dir(spark, "stratified_split_job", folder)
    wide = wide_table_job(spark, folder)
    split = prep.hash_split(wide.select("msno", "my_is_churn"), SPLIT_SEED, TRAIN_FRACTION)
    labelled = workspace.stage(spark, f"{root}/assignment", lambda: split)
    _split_sets(spark, folder)
    return labelled


def split_tables(spark: SparkSession, folder: str):
    """``(wide table with a split column, training rows, test rows)`` from the stored sets.

    Models read these rows many times, so no join stands between them and the stored files."""
    stratified_split_job(spark, folder)
    train, test = (rows.withColumn("split", F.lit(name)) for name, rows in zip(("train", "test"), _split_sets(spark, folder)))
    return train.unionByName(test), train, test
