"""A churn scorecard: each factor's level adds the log odds of churn seen at it.

Fitting counts churned and staying members per training month, factor and level.
Counts of several months add up, so one pass over the training rows gives the model
of every month that is to be scored.  Counts are whole numbers and factors have fixed
levels: the same rows always give the same scores, however Spark deals them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels as SQL over the panel's columns, all of a bounded number of values.  The model
#: keeps these texts, so a stored model says itself how rows are prepared.
DAYS_LEFT = "greatest(-4, least(12, (last_plan_days - days_since_purchase) div 5))"
FACTORS = (
    f"concat_ws(' ', last_auto_renew, {DAYS_LEFT}, cancellations > 0)",
    "concat_ws(' ', last_auto_renew, least(purchases, 4), cast(log2(1 + greatest(0, last_actual_paid)) as int))",
    "concat_ws(' ', last_auto_renew, (active_days + 3) div 4, least(6, cast(log10(1 + plays) * 2 as int)))",
)
#: Rows that every level is taken to have had besides its own, spread as all rows are.
PRIOR_ROWS = 20.0


def fit(panel: DataFrame, uses: DataFrame, factors=FACTORS) -> DataFrame:
    """``(month, factor, level, churned, stayed)``: the model of each month that is to be scored.

    ``panel`` holds ``month``, ``is_churn`` and the features; ``uses(trained, month)``
    names the months that the model of ``month`` may learn from.  The factor ``'true'``
    has one level, which counts all rows.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.expr(f).cast("string").alias("level")) for f in ("true", *factors)]))
    counts = (
        panel.select(F.col("month").alias("trained"), "is_churn", levels.alias("l"))
        .groupBy("trained", "l.factor", "l.level")
        .agg(F.count_if("is_churn").alias("churned"), F.count_if(~F.col("is_churn")).alias("stayed"))
    )
    return counts.join(uses, "trained").groupBy("month", "factor", "level").agg(F.sum("churned").alias("churned"), F.sum("stayed").alias("stayed"))


def _log_odds(churned: Column, stayed: Column) -> Column:
    return F.log(churned / stayed)


def score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the estimated chance of churn by the model of their ``month``.

    Null where the model has no rows for the month; 0 or 1 where it has seen one
    outcome only.
    """
    factors = [r.factor for r in model.select("factor").distinct().orderBy("factor").collect() if r.factor != "true"]
    total = model.where("factor = 'true'").select("month", F.col("churned").alias("c"), F.col("stayed").alias("s"))
    share = F.col("c") / (F.col("c") + F.col("s"))
    odds = _log_odds(F.col("churned") + PRIOR_ROWS * share, F.col("stayed") + PRIOR_ROWS * (1 - share)) - _log_odds(F.col("c"), F.col("s"))
    # One row per month, with as many entries as the factors have levels.
    weights = (
        model.where("factor <> 'true'").join(total, "month").groupBy("month", "c", "s")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.concat("factor", F.lit("="), "level"), odds))).alias("odds"))
    )
    parts = [F.coalesce(F.try_element_at("odds", F.concat(F.lit(f"{f}="), F.expr(f).cast("string"))), F.lit(0.0)) for f in factors]
    chance = 1 / (1 + F.exp(-sum(parts, _log_odds(F.col("c"), F.col("s")))))
    known = F.when(F.col("c") == 0, 0.0).when(F.col("s") == 0, 1.0).when(F.col("c") > 0, chance)
    return rows.join(F.broadcast(weights), "month", "left").select(*[F.col(c) for c in rows.columns], known.alias("score"))


def auc_by(scored: DataFrame, key: str) -> DataFrame:
    """``(key, auc)``: the chance that a churned row scores above another one, ties counting one half; null without both.

    Rows are counted per score first; a scorecard has a bounded number of scores.
    """
    counts = scored.where("score is not null").groupBy(key, "score").agg(F.count_if("is_churn").alias("pos"), F.count_if(~F.col("is_churn")).alias("neg"))
    below = F.coalesce(F.sum("neg").over(Window.partitionBy(key).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = F.sum(F.col("pos") * (2 * F.col("below") + F.col("neg")))
    return counts.withColumn("below", below).groupBy(key).agg(F.try_divide(won / 2, F.sum("pos") * F.sum("neg")).alias("auc"))
