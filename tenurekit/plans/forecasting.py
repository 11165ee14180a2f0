"""Churn month by month: a training table without look-ahead, a back test, and scores for the coming month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date
from tenurekit.operators import features as G
from tenurekit.operators import labels, panel, scorecard
from tenurekit.plans import billing, retention
from tenurekit.plans import common as C
from tenurekit.sources import workspace


def _known_before(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    typed = billing.period_stages(spark, folder)[0]
    return panel.known_before(wanted, typed, G.daily_listening(C.user_logs(spark, folder)))


def churn_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled member and month with what was known before the month, stored by month.

    For training models: nothing that happened in the month or later is in a feature."""
    root = workspace.job_dir(spark, "churn_panel_job", folder)

    def build() -> DataFrame:
        wanted = retention.monthly_labels(spark, folder)[0]
        return _known_before(spark, folder, wanted).hint("rebalance", "month")

    stored = workspace.stage(spark, f"{root}/panel", build, partition_by=["month"], schema=panel.PANEL_SCHEMA)
    return stored.select("msno", "month", *[c for c in stored.columns if c not in panel.KEYS])


def churn_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well each month's churn could have been told from the months whose outcome was known by then.

    One pass counts every training month; the models of all months are sums of these
    counts.  All members' scores are stored by month."""
    root = workspace.job_dir(spark, "churn_backtest_job", folder)
    rows = churn_panel_job(spark, folder)
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("members"), F.count_if("is_churn").alias("churned"))
    latest = F.lit(rows.agg(F.max("month")).first()[0]).cast("date")
    # A month's outcome is known 31 days after its end; it serves all months that begin later.
    first_use = F.add_months(F.trunc(F.date_add(F.last_day("trained"), 31), "month"), 1)
    trained = counts.select(F.col("month").alias("trained"))
    uses = trained.where(first_use <= latest).select("trained", F.explode(F.sequence(first_use, latest, F.expr("interval 1 month"))).alias("month"))
    model = workspace.stage(spark, f"{root}/models", lambda: scorecard.fit(rows, uses))
    scored = workspace.stage(
        spark, f"{root}/scores",
        lambda: scorecard.score(rows, model).select("msno", "month", "is_churn", "score").hint("rebalance", "month"),
        partition_by=["month"], schema="msno string, month date, is_churn boolean, score double",
    )
    learnt = model.where("factor = 'true'").select("month", (F.col("churned") + F.col("stayed")).alias("train_rows"), (F.least("churned", "stayed") > 0).alias("both"))
    found = counts.join(learnt, "month", "left").join(scorecard.auc_by(scored, "month"), "month", "left")
    return found.select("month", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "members", "churned", F.when(F.col("both"), F.col("auc")).alias("auc"))


def next_month_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The risk that a member subscribed in the coming month leaves then.

    The model is fitted on all months of the churn panel, stored, and read again for
    scoring; the scores are stored too."""
    root = workspace.job_dir(spark, "next_month_scores_job", folder)
    typed, _, periods = billing.period_stages(spark, folder)
    last = typed.agg(F.max("trans_date")).first()[0] or date(1970, 1, 1)  # without transactions nobody is subscribed
    month = date(last.year + last.month // 12, last.month % 12 + 1, 1)
    month_end = date(month.year + month.month // 12, month.month % 12 + 1, 1).toordinal() - 1
    bounds = month.isoformat(), date.fromordinal(month_end).isoformat()

    def fitted() -> DataFrame:
        rows = churn_panel_job(spark, folder)
        uses = rows.select(F.col("month").alias("trained")).distinct().withColumn("month", lit_date(bounds[0]))
        return scorecard.fit(rows, uses)

    model = workspace.stage(spark, f"{root}/model", fitted)

    def scores() -> DataFrame:
        subscribed = labels.label_population(periods, *bounds, bounds[1]).where("eligible").select("msno", lit_date(bounds[0]).alias("month"))
        found = scorecard.score(_known_before(spark, folder, subscribed), model)
        return found.select("msno", "month", F.coalesce("score", F.lit(0.0)).alias("churn_score"))

    return workspace.stage(spark, f"{root}/scores", scores)


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's features have moved from those of all earlier months (Kolmogorov-Smirnov distance).

    Rows are counted per feature, value and month first.  Running sums over a feature's
    values then serve every month, as each month has a column; a feature has far fewer
    values than the panel has rows."""
    rows = churn_panel_job(spark, folder)
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
    value = {c: F.col(c).cast("bigint") for c in rows.columns if c not in ("msno", "month", "is_churn")}
    value["secs"] = F.floor(F.col("secs") + 0.5)
    long = rows.select("month", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in value.items()])).alias("f")).select("month", "f.*")
    counts = long.groupBy("feature", "value").agg(F.array(*[F.count_if(F.col("month") == m) for m in months]).alias("n"))

    known = F.col("value").isNotNull()
    whole, upto = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")
    column = lambda i: F.when(known, F.col("n")[i]).otherwise(0)
    sums = counts.select("feature", "n", known.alias("known"), *[F.sum(column(i)).over(upto).alias(f"c{i}") for i in range(len(months))], *[F.sum(column(i)).over(whole).alias(f"t{i}") for i in range(len(months))])
    earlier = lambda prefix, i: sum((F.col(f"{prefix}{j}") for j in range(i)), F.lit(0))
    share = lambda i: F.abs(F.try_divide(F.col(f"c{i}"), F.col(f"t{i}")) - F.try_divide(earlier("c", i), earlier("t", i)))
    before = lambda i: F.aggregate(F.slice("n", 1, i), F.lit(0).cast("bigint"), lambda a, b: a + b)
    found = sums.groupBy("feature").agg(
        F.array(*[
            F.struct(
                F.lit(m).alias("month"),
                F.sum(F.col("n")[i]).alias("members"),
                F.sum(before(i)).alias("earlier_members"),
                F.coalesce(F.sum(F.when(~F.col("known"), F.col("n")[i])), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(~F.col("known"), before(i))), F.lit(0)).alias("earlier_nulls"),
                F.max(share(i)).alias("drift"),
            )
            for i, m in enumerate(months) if i
        ] or [F.lit(None).cast("struct<month: date, members: bigint, earlier_members: bigint, nulls: bigint, earlier_nulls: bigint, drift: double>")]).alias("m")
    )
    return found.select("feature", F.explode("m").alias("m")).where("m is not null").select("m.month", "feature", "m.members", "m.earlier_members", "m.nulls", "m.earlier_nulls", "m.drift")
