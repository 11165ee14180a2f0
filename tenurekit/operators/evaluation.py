"""Scoring and evaluation of binary classifiers: threshold, confusion, ROC, AUC."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.functions.numeric import safe_div


def score_with_threshold(scored: DataFrame, threshold: float = 0.5, score: str = "score") -> DataFrame:
    """Positive only when the score is strictly above the threshold."""
    return scored.withColumn("predicted", F.coalesce(F.col(score) > F.lit(threshold), F.lit(False)))


def confusion_metrics(pred: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: tp, fp, tn, fn, accuracy, sensitivity and precision."""
    y, p = F.col(label), F.col(predicted)
    counts = pred.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        safe_div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        safe_div(tp, tp + fn).alias("sensitivity"),
        safe_div(tp, tp + fp).alias("precision"),
    )


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score (partial aggregation first)."""
    return scored.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    )


def _with_score_buckets(counts: DataFrame, buckets: int) -> DataFrame:
    """Add ``_b``, the bucket of each distinct score: 0 holds the highest scores.

    Bucket edges are approximate quantiles of the distinct scores (a bounded
    list of at most ``buckets`` values), so every bucket holds about the same
    number of distinct scores however many there are.  Each score's bucket is
    found by binary search.
    """
    if buckets <= 1:
        return counts.withColumn("_b", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted({e for e in counts.approxQuantile("threshold", probs, 1.0 / (4 * buckets)) if e is not None})
    if not edges:
        return counts.withColumn("_b", F.lit(0))
    splits = [float("-inf"), *(float(e) for e in edges), float("inf")]
    search = Bucketizer(splits=splits, inputCol="_t", outputCol="_up", handleInvalid="keep")
    found = search.transform(counts.withColumn("_t", F.col("threshold").cast("double")))
    return found.withColumn("_b", (F.lit(len(edges)) - F.col("_up")).cast("int")).drop("_t", "_up")


def descending_running_counts(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per distinct score ``threshold``: ``tp``/``fp``, the positives and negatives
    scored at or above it, and the totals ``P``/``N``.

    A distributed prefix sum: running sums inside each score bucket, plus the
    totals of the buckets above it.  The per-bucket totals table has at most one
    row per bucket and is broadcast; no task ever holds more than one bucket.
    """
    if buckets is None:
        buckets = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    bucketed = _with_score_buckets(counts, buckets)
    per_bucket = bucketed.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
        F.sum("_bp").over(everything).alias("P"),
        F.sum("_bn").over(everything).alias("N"),
    )
    within = Window.partitionBy("_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.join(F.broadcast(offsets), "_b", "inner").select(
        "threshold",
        "pos",
        "neg",
        (F.col("_op") + F.sum("pos").over(within)).alias("tp"),
        (F.col("_on") + F.sum("neg").over(within)).alias("fp"),
        "P",
        "N",
    )


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """True and false positive rate at every distinct score ``t`` (rows with score
    ``>= t`` are positive), plus the origin row with a null threshold."""
    cum = descending_running_counts(score_counts(scored, score, label))
    totals = scored.agg(F.count_if(F.col(label)).alias("P"), F.count_if(~F.col(label)).alias("N"))
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    curve = cum.select(
        F.col("threshold").cast("double").alias("threshold"),
        F.when(ok, safe_div("tp", "P")).alias("tpr"),
        F.when(ok, safe_div("fp", "N")).alias("fpr"),
    )
    return curve.unionByName(origin)


def auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives, negatives and the area under the ROC curve.

    Equals the chance that a random positive scores above a random negative, with
    ties counting one half: for each distinct score, its negatives times the
    positives scored higher plus half the positives at that score.
    """
    cum = descending_running_counts(score_counts(scored, score, label))
    terms = cum.select("pos", "neg", (F.col("neg") * (F.col("tp") - F.col("pos") + 0.5 * F.col("pos"))).alias("w"))
    agg = terms.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("w").alias("w"))
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return agg.select(
        p.cast("long").alias("positives"),
        n.cast("long").alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("w") / (p * n)).alias("auc"),
    )


def metrics_by(scored: DataFrame, keys: list[str], score: str = "score", label: str = "label", threshold: float = 0.5, buckets: int = 64) -> DataFrame:
    """Confusion metrics and AUC of many models at once: one row for each value of ``keys``.

    Scores are counted first, then dealt into ranges of their own for each key, so
    neither a key with many scores nor one model's rows end up in one task.  Without
    both classes the AUC is null.
    """
    counts = scored.groupBy(*keys, F.col(score).alias("s")).agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    edges = counts.groupBy(*keys).agg(F.percentile_approx("s", [i / buckets for i in range(1, buckets)], 1000).alias("edges"))
    ranged = counts.join(F.broadcast(edges), keys).withColumn("b", F.size(F.filter("edges", lambda e: e < F.col("s")))).drop("edges")

    below = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "b").agg(F.sum("neg").alias("n")).select(*keys, "b", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("before"))
    within = F.sum("neg").over(Window.partitionBy(*keys, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, 0))
    won = F.col("pos") * (2 * (F.col("before") + F.col("upto")) - F.col("neg"))

    up = F.col("s") > threshold
    total = lambda c, where: F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0))
    sums = ranged.withColumn("upto", within).join(F.broadcast(ranges), [*keys, "b"]).groupBy(*keys).agg(
        total("pos", up).alias("tp"), total("neg", up).alias("fp"), total("neg", ~up).alias("tn"), total("pos", ~up).alias("fn"), F.sum(won).alias("won")
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return sums.select(
        *keys, "tp", "fp", "tn", "fn",
        safe_div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        safe_div(tp, tp + fn).alias("sensitivity"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(F.col("won") / 2, (tp + fn) * (fp + tn)).alias("auc"),
    )
