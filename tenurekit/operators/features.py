"""Feature engineering: transaction window features, member and usage features.

Per-member features are built with aggregates (partial aggregation before the
shuffle) and equi-joins on the member id, never with windows over a member's
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurekit.functions.dates import lit_date
from tenurekit.functions.numeric import round_half_up, safe_div
from tenurekit.operators import intervals
from tenurekit.sources.schemas import PLAY_COLUMNS

KEY = "msno"


# ---------------------------------------------------------------- transaction window features


def feature_population(periods: DataFrame, labelled: DataFrame, recent_from: str, latest_from: str) -> DataFrame:
    """Labelled members with no indeterminate period ending on or after
    ``recent_from`` and a latest period end on or after ``latest_from``; returns
    their normal periods ending on or after ``recent_from``."""
    lab = periods.join(labelled.select(KEY).distinct(), KEY, "left_semi")
    recent = F.col("end_date") >= lit_date(recent_from)
    chosen = (
        lab.groupBy(KEY)
        .agg(
            F.coalesce(F.bool_or(F.col("is_indeterminate") & recent), F.lit(False)).alias("_bad"),
            F.max("end_date").alias("_last"),
        )
        .where(~F.col("_bad") & (F.col("_last") >= lit_date(latest_from)))
        .select(KEY)
    )
    return lab.join(chosen, KEY, "left_semi").where(~F.col("is_indeterminate") & recent).drop("is_indeterminate")


def observation_window(population: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """``final_date = min(latest end, as_of)`` and ``init_date = final_date - (days - 1)``."""
    final = F.least(F.max("end_date"), lit_date(as_of))
    return (
        population.groupBy(KEY)
        .agg(final.alias("final_date"))
        .select(KEY, F.date_sub(F.col("final_date"), days - 1).alias("init_date"), "final_date")
    )


def window_overlap(population: DataFrame, window: DataFrame) -> DataFrame:
    """Days of each period inside its member's window (rows with none dropped), and
    ``is_latest`` for the rows with the member's greatest ``(end_date, start_date)``.

    The latest key comes from an aggregate joined back on the member id, so ties
    are all flagged and no window over a member's rows is needed.
    """
    joined = population.join(window, KEY, "inner")
    length = F.datediff(F.least("end_date", "final_date"), F.greatest("start_date", "init_date")) + 1
    kept = joined.withColumn("length", length).where(F.col("length") > 0)
    latest = kept.groupBy(KEY).agg(F.max(F.struct("end_date", "start_date")).alias("_top"))
    return kept.join(latest, KEY, "inner").withColumn(
        "is_latest",
        (F.col("end_date") == F.col("_top.end_date")) & (F.col("start_date") == F.col("_top.start_date")),
    ).drop("_top")


def gap_features(population: DataFrame, window: DataFrame, as_of_expired: str, min_gap: int = 5, long_gap: int = 30) -> DataFrame:
    """Count and total length of gaps of at least ``min_gap`` days inside each
    window, ``has_long_gap`` for a gap over ``long_gap`` days, and ``has_expired``
    when the window ends on or before ``as_of_expired``."""
    bounds = window.select(KEY, F.col("init_date").alias("lo"), F.col("final_date").alias("hi"))
    gaps = intervals.find_gaps(population, min_len=min_gap, bounds=bounds)
    per = gaps.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("gap_days").alias("_len"),
        F.bool_or(F.col("gap_days") > long_gap).alias("_long"),
    )
    return window.join(per, KEY, "left").select(
        KEY,
        F.coalesce("_n", F.lit(0)).cast("int").alias("gaps_count"),
        F.coalesce("_len", F.lit(0)).cast("int").alias("total_gap_len"),
        F.coalesce("_long", F.lit(False)).alias("has_long_gap"),
        (F.col("final_date") <= lit_date(as_of_expired)).alias("has_expired"),
    )


CATEGORICAL_FIELDS = ["actual_paid", "auto_renew", "discount", "list_price", "pay_method", "plan_days"]
PRORATED_FIELDS = ["actual_paid", "discount", "list_price"]


def window_payment_features(overlap: DataFrame) -> DataFrame:
    """All payment features of the window rows in one aggregate per member:
    six ``last_*`` values of the latest period, ``*_cnt_uniq`` and ``*_mode`` of six
    fields, and ``*_sum`` and ``*_per_sub_day`` of three amounts."""
    rows = overlap.withColumn("discount", (F.col("list_price") - F.col("actual_paid")).cast("int"))
    latest_key = F.struct("actual_paid", "list_price", "plan_days", "pay_method")
    aggs = [F.max(F.when(F.col("is_latest"), latest_key)).alias("_last")]
    for f in CATEGORICAL_FIELDS:
        aggs.append(F.size(F.collect_set(f)).cast("int").alias(f"{f}_cnt_uniq"))
        aggs.append(F.mode(f, deterministic=True).alias(f"{f}_mode"))
    for f in PRORATED_FIELDS:
        ok = F.col(f).isNotNull() & (F.col("plan_days") > 0)
        aggs.append(F.sum(f).cast("long").alias(f"{f}_sum"))
        aggs.append(F.sum(F.when(ok, F.col("length") / F.col("plan_days") * F.col(f))).alias(f"_{f}_num"))
        aggs.append(F.sum(F.when(ok, F.col("length"))).alias(f"_{f}_den"))
    agg = rows.groupBy(KEY).agg(*aggs)
    last_paid, last_price, last_days = F.col("_last.actual_paid"), F.col("_last.list_price"), F.col("_last.plan_days")
    out = [
        KEY,
        F.col("_last.pay_method").alias("last_pay_method"),
        last_days.alias("last_plan_days"),
        last_price.alias("last_list_price"),
        last_paid.alias("last_actual_paid"),
        (last_price - last_paid).cast("int").alias("last_discount"),
        round_half_up(safe_div(last_paid, last_days), 3).alias("last_paid_per_day"),
    ]
    for f in CATEGORICAL_FIELDS:
        out += [F.col(f"{f}_cnt_uniq"), F.col(f"{f}_mode")]
    for f in PRORATED_FIELDS:
        out += [F.col(f"{f}_sum"), round_half_up(safe_div(f"_{f}_num", f"_{f}_den"), 3).alias(f"{f}_per_sub_day")]
    return agg.select(*out)


LATEST_COLUMNS = [
    "last_pay_method",
    "last_plan_days",
    "last_list_price",
    "last_actual_paid",
    "last_discount",
    "last_paid_per_day",
]
CATEGORICAL_COLUMNS = [c for f in CATEGORICAL_FIELDS for c in (f"{f}_cnt_uniq", f"{f}_mode")]
PRORATED_COLUMNS = [c for f in PRORATED_FIELDS for c in (f"{f}_sum", f"{f}_per_sub_day")]
GAP_COLUMNS = ["gaps_count", "total_gap_len", "has_long_gap", "has_expired"]
TRANSACTION_FEATURES = ["init_date", "final_date"] + GAP_COLUMNS + LATEST_COLUMNS + CATEGORICAL_COLUMNS + PRORATED_COLUMNS


def transaction_features(window: DataFrame, gaps: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per window member with all 30 transaction features; counts of
    members without window rows are 0, other payment features null."""
    joined = window.join(gaps, KEY, "left").join(payments, KEY, "left")
    cols = []
    for c in TRANSACTION_FEATURES:
        if c.endswith("_cnt_uniq"):
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(KEY, *cols)


# ---------------------------------------------------------------- member features


def member_features(members: DataFrame, as_of: str, min_age: int = 10, max_age: int = 99) -> DataFrame:
    """Codes as text, a plausible age, gender, and days since registration as of ``as_of``."""
    bd = F.col("bd")
    return members.select(
        KEY,
        F.col("city").cast("string").alias("city"),
        F.when(bd.between(min_age, max_age), bd).cast("int").alias("age"),
        "gender",
        F.col("registered_via").cast("string").alias("registered_via"),
        F.datediff(lit_date(as_of), F.col("registration_date")).alias("days_since_init_regist"),
    )


# ---------------------------------------------------------------- usage features

HORIZON_WEEKS = (1, 2, 4, 6, 9, 12)
MEAN_COLUMNS = ["m25", "m50", "m75", "m985", "m100", "munq", "msecs", "mtotal"]
RATIO_COLUMNS = [
    "r25",
    "r50",
    "r75",
    "r985",
    "r100",
    "runq",
    "r25_50_75",
    "r985_100",
    "r25_50",
    "o25",
    "o25_50",
    "o25_50_75",
    "o25_75_985",
]
USAGE_COLUMNS = ["active_days"] + MEAN_COLUMNS + RATIO_COLUMNS
_SUM_SOURCES = {"m25": "num_25", "m50": "num_50", "m75": "num_75", "m985": "num_985", "m100": "num_100", "munq": "num_unq", "msecs": "secs"}


def distinct_listening(logs: DataFrame) -> DataFrame:
    """The distinct rows of ``logs`` with their ``month``, shuffled once by member and month.

    Sums by member, month and any other column then need no shuffle of their own.  A
    member with a large share of all rows is spread over as many tasks as there are
    months.  Rows aren't compared before the shuffle: few repeat, so that would fill
    the memory with nearly all of them.
    """
    return logs.withColumn("month", F.trunc("log_date", "month")).repartition(KEY, "month").dropDuplicates()


def daily_listening(logs: DataFrame) -> DataFrame:
    """One row per (member, day), with its ``month``: distinct rows, the counters summed
    over distinct rows, and seconds with negative values read as 0.

    Exact repeated rows count once.
    """
    secs = F.greatest(F.col("total_secs"), F.lit(0.0))
    return distinct_listening(logs).groupBy(KEY, "month", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).cast("long").alias(c) for c in PLAY_COLUMNS + ["num_unq"]],
        F.sum(secs).alias("secs"),
    ).withColumn("plays", sum(F.col(c) for c in PLAY_COLUMNS))


def usage_features(days: DataFrame, as_of: str, weeks=HORIZON_WEEKS) -> DataFrame:
    """Per member and trailing horizon of ``7N`` days ending ``as_of``: active days,
    daily means of the counters over active days, and completion shares and odds.

    ``days`` is the output of :func:`daily_listening`.  Members need a day in the
    longest horizon.  One aggregate computes every horizon; the result is
    unpivoted to one row per (member, horizon).
    """
    end = lit_date(as_of)
    longest = max(weeks)
    recent = days.where((F.col("log_date") <= end) & (F.col("log_date") > F.date_sub(end, 7 * longest)))
    aggs = []
    for n in weeks:
        inside = F.col("log_date") > F.date_sub(end, 7 * n)
        aggs.append(F.count_if(inside).alias(f"d{n}"))
        for m, src in _SUM_SOURCES.items():
            aggs.append(F.sum(F.when(inside, F.col(src))).alias(f"s{n}_{m}"))
    wide = recent.groupBy(KEY).agg(*aggs)
    per_horizon = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("weeks"),
                    F.col(f"d{n}").cast("int").alias("active_days"),
                    *[F.col(f"s{n}_{m}").alias(m) for m in _SUM_SOURCES],
                )
                for n in weeks
            ]
        )
    )
    long = wide.select(KEY, per_horizon.alias("h")).select(KEY, "h.*")
    return usage_ratios(long)


def usage_ratios(sums: DataFrame) -> DataFrame:
    """Means over active days, and shares and odds of the play buckets."""
    d = F.col("active_days")

    def mean(m):
        return F.when(d > 0, F.col(m).cast("double") / d)

    means = {m: mean(m) for m in _SUM_SOURCES}
    staged = sums.select(KEY, "weeks", "active_days", *[means[m].alias(m) for m in means])
    m25, m50, m75, m985, m100 = (F.col(c) for c in ["m25", "m50", "m75", "m985", "m100"])
    staged = staged.withColumn("mtotal", m25 + m50 + m75 + m985 + m100)
    t = F.col("mtotal")
    ratios = {
        "r25": safe_div(m25, t),
        "r50": safe_div(m50, t),
        "r75": safe_div(m75, t),
        "r985": safe_div(m985, t),
        "r100": safe_div(m100, t),
        "runq": safe_div("munq", t),
        "r25_50_75": safe_div(m25 + m50 + m75, t),
        "r985_100": safe_div(m985 + m100, t),
        "r25_50": safe_div(m25 + m50, t),
        "o25": safe_div(m25, m50 + m75 + m985 + m100),
        "o25_50": safe_div(m25 + m50, m75 + m985 + m100),
        "o25_50_75": safe_div(m25 + m50 + m75, m985 + m100),
        "o25_75_985": safe_div(m25 + m50 + m75 + m985, m100),
    }
    return staged.select(KEY, "weeks", *USAGE_COLUMNS[:9], *[ratios[r].alias(r) for r in RATIO_COLUMNS])


def usage_wide(usage: DataFrame, weeks=HORIZON_WEEKS) -> DataFrame:
    """Usage features as one row per member in model-table form.

    ``last{N}WeekOnLine`` is the active days (0 where the horizon's plays total
    0), ``w{N}_<mean>`` the daily means rounded half up to whole numbers with no
    activity read as 0, and ``w{N}_<ratio>`` the shares and odds with nulls kept.
    """
    aggs = []
    for n in weeks:
        at = F.col("weeks") == n
        aggs.append(F.max(F.when(at, F.col("active_days"))).alias(f"_d{n}"))
        for c in MEAN_COLUMNS + RATIO_COLUMNS:
            aggs.append(F.max(F.when(at, F.col(c))).alias(f"_{c}{n}"))
    wide = usage.groupBy(KEY).agg(*aggs)
    cols = [KEY]
    for n in weeks:
        total = F.col(f"_mtotal{n}")
        active = F.coalesce(F.col(f"_d{n}"), F.lit(0))
        cols.append(F.when(F.coalesce(total, F.lit(0.0)) == 0, F.lit(0)).otherwise(active).cast("int").alias(f"last{n}WeekOnLine"))
        for c in MEAN_COLUMNS:
            cols.append(F.coalesce(round_half_up(F.col(f"_{c}{n}"), 0), F.lit(0.0)).cast("long").alias(f"w{n}_{c}"))
        for c in RATIO_COLUMNS:
            cols.append(F.col(f"_{c}{n}").alias(f"w{n}_{c}"))
    return wide.select(*cols)


def trend_ratios(usage: DataFrame, short: int = 1, long: int = 12) -> DataFrame:
    """Short over long horizon: active days and total plays rounded to 2 decimals,
    smoothed shares ``(a + 1) / (b + 1)``, and seconds per song of the long horizon."""
    def pick(c, n):
        return F.max(F.when(F.col("weeks") == n, F.col(c)))

    cols = ["active_days", "mtotal", "r100", "r25", "runq", "msecs"]
    agg = usage.groupBy(KEY).agg(
        *[pick(c, short).alias(f"{c}_s") for c in cols],
        *[pick(c, long).alias(f"{c}_l") for c in cols],
        F.bool_or(F.col("weeks") == long).alias("_has_long"),
    ).where(F.col("_has_long"))

    def smooth(c):
        return safe_div(F.col(f"{c}_s") + 1, F.col(f"{c}_l") + 1)

    return agg.select(
        KEY,
        round_half_up(safe_div("active_days_s", "active_days_l"), 2).alias(f"online_{short}_{long}"),
        round_half_up(safe_div("mtotal_s", "mtotal_l"), 2).alias(f"total_{short}_{long}"),
        smooth("r100").alias(f"smooth_r100_{short}_{long}"),
        smooth("r25").alias(f"smooth_r25_{short}_{long}"),
        smooth("runq").alias(f"smooth_runq_{short}_{long}"),
        safe_div("msecs_l", "mtotal_l").alias(f"secs_per_song_{long}"),
    )
