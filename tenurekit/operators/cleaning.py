"""Row and member level cleaning of typed payment events.

Member-level drops are anti joins against the set of flagged member ids rather
than windows over each member's rows, so a member with a huge history is split
across tasks like any other key (adaptive execution splits skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurekit.functions import dates as D

SENTINEL_EXPIRY = "1970-01-01"


def _true(cond: Column) -> Column:
    """A condition with null read as false."""
    return F.coalesce(cond, F.lit(False))


def zero_day_purchase(paid_nothing: bool = False) -> Column:
    cond = ~F.col("is_cancel") & (F.col("plan_days") == 0)
    if paid_nothing:
        cond = cond & (F.col("actual_paid") == 0)
    return _true(cond)


def cancel_without_renew() -> Column:
    return _true(F.col("is_cancel") & ~F.col("auto_renew"))


def filter_valid_rows(tx: DataFrame, since: str = "2015-11-01") -> DataFrame:
    """Keep rows dated on or after ``since`` that are neither a zero-day purchase
    nor a cancellation without auto-renew.  Other rows of the member stay."""
    return tx.where(
        (F.col("trans_date") >= D.lit_date(since)) & ~zero_day_purchase() & ~cancel_without_renew()
    )


def drop_members(tx: DataFrame, flagged: DataFrame, key: str = "msno") -> DataFrame:
    """Remove every row of the members in ``flagged`` (an anti join on the key)."""
    return tx.join(flagged.select(key).distinct(), key, "left_anti")


def drop_inconsistent_members(tx: DataFrame, key: str = "msno") -> DataFrame:
    """Remove all rows of members with a cancellation without auto-renew or a
    zero-day purchase with nothing paid (a null amount is not 0)."""
    flagged = tx.where(cancel_without_renew() | zero_day_purchase(paid_nothing=True)).select(key)
    return drop_members(tx, flagged, key)


def sentinel_expiry_members(tx: DataFrame, sentinel: str = SENTINEL_EXPIRY, key: str = "msno") -> DataFrame:
    """Members with rows expiring on the sentinel date, and whether a row of
    their latest transaction day carries it."""
    is_sentinel = F.col("exp_date") == D.lit_date(sentinel)
    per_member = tx.groupBy(key).agg(
        F.count_if(is_sentinel).alias("sentinel_rows"),
        # Greatest (trans_date, carries sentinel): true wins among latest-day rows.
        F.max(F.struct(F.col("trans_date"), is_sentinel.alias("s"))).alias("_latest"),
    )
    return per_member.where(F.col("sentinel_rows") > 0).select(
        key, "sentinel_rows", F.col("_latest.s").alias("latest_is_sentinel")
    )


def _most_frequent(counts: DataFrame, by: str, value: str) -> DataFrame:
    """Per ``by``, the ``value`` with the most rows; ties to the smallest value."""
    best = counts.groupBy(by).agg(
        F.max(F.struct(F.col("rows"), (-F.col(value)).alias("neg"), F.col(value).alias("v"))).alias("_b")
    )
    return best.select(by, F.col("_b.v").alias(value), F.col("_b.rows").alias("rows"))


def plan_lookup_by_list_price(tx: DataFrame, before: str = "2016-01-01") -> DataFrame:
    """Most frequent plan length for each non-zero list price, learnt from rows
    (purchases and cancellations) dated before ``before``."""
    learn = tx.where(
        (F.col("trans_date") < D.lit_date(before)) & F.col("list_price").isNotNull() & (F.col("list_price") != 0)
    )
    counts = learn.groupBy("list_price", "plan_days").agg(F.count(F.lit(1)).alias("rows"))
    return _most_frequent(counts, "list_price", "plan_days")


def plan_lookup_by_amount_paid(tx: DataFrame, before: str = "2016-01-01") -> DataFrame:
    """Most frequent plan length for each amount paid, learnt from purchases with
    positive days and amount dated before ``before``."""
    learn = tx.where(
        ~F.col("is_cancel")
        & (F.col("plan_days") > 0)
        & (F.col("actual_paid") > 0)
        & (F.col("trans_date") < D.lit_date(before))
    )
    counts = learn.groupBy("actual_paid", "plan_days").agg(F.count(F.lit(1)).alias("rows"))
    return _most_frequent(counts, "actual_paid", "plan_days")


def impute_plan_days(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill ``plan_days = 0`` from the list-price lookup, matching the amount paid
    to the lookup's list price; ``imputed`` marks filled rows.

    The lookup has one row per price, so each input row yields one output row.
    Rows that need no filling get a key of their own instead of their price, so
    that a common price doesn't gather them in one task.
    """
    lk = lookup.select(F.col("list_price").alias("_lk_price"), F.col("plan_days").alias("_lk_days"))
    unfilled = F.coalesce(F.col("plan_days") == 0, F.lit(False))
    price = F.when(unfilled, F.col("actual_paid").cast("long")).otherwise(F.xxhash64("msno", "trans_date", "exp_date"))
    cond = (price == F.col("_lk_price").cast("long")) & unfilled
    joined = tx.join(lk, cond, "left")
    cols = [c for c in tx.columns]
    return joined.select(
        *[F.coalesce(F.col("_lk_days"), F.col("plan_days")).alias("plan_days") if c == "plan_days" else F.col(c) for c in cols],
        F.col("_lk_days").isNotNull().alias("imputed"),
    )


def plan_lookup_coverage(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zero-day purchases per amount paid, and whether the lookup can fill them."""
    zero = tx.where(~F.col("is_cancel") & (F.col("plan_days") == 0))
    counts = zero.groupBy("actual_paid").agg(F.count(F.lit(1)).alias("rows"))
    lk = lookup.select(F.col("list_price").alias("_p"), F.col("plan_days").alias("lookup_plan_days"))
    joined = counts.join(lk, F.col("actual_paid") == F.col("_p"), "left")
    return joined.select(
        "actual_paid", "rows", F.col("_p").isNotNull().alias("matched"), "lookup_plan_days"
    )


def with_start_dates(tx: DataFrame) -> DataFrame:
    """Add the start date of every rule: ``start_flat``, ``start_calendar``, ``start_months_first``."""
    return tx.withColumns(
        {
            "start_flat": D.start_flat("exp_date", "plan_days"),
            "start_calendar": D.start_calendar("exp_date", "plan_days"),
            "start_months_first": D.start_months_first("exp_date", "plan_days"),
        }
    )


def correct_dates(tx: DataFrame, method: str = "calendar") -> DataFrame:
    """Reconcile start and expiry with the transaction date.

    Cancellation: no start, expiry the later of expiry and transaction date.
    Purchase: start on or after the transaction keeps ``(start, exp)``; a start
    before a transaction that lies within the plan becomes ``(trans, exp)``;
    anything else (no start, transaction after expiry) is removed.
    """
    start = D.start_date("exp_date", "plan_days", method)
    trans, exp = F.col("trans_date"), F.col("exp_date")
    cancel = F.col("is_cancel")
    corr_start = F.when(cancel, F.lit(None).cast("date")).when(trans <= start, start).otherwise(trans)
    corr_exp = F.when(cancel, F.greatest(exp, trans)).otherwise(exp)
    keep = cancel | (start.isNotNull() & ((trans <= start) | ((start < trans) & (trans <= exp))))
    return tx.where(_true(keep)).withColumns({"corr_start_date": corr_start, "corr_exp_date": corr_exp})


def clamp_backdated_start(tx: DataFrame, max_days: int = 7, method: str = "months_first") -> DataFrame:
    """Flag purchases starting more than ``max_days`` before the payment and clamp
    their start to ``max_days + 1`` days before it."""
    purchases = tx.where(~F.col("is_cancel") & (F.col("plan_days") > 0))
    start = D.start_date("exp_date", "plan_days", method)
    backdated = F.datediff(F.col("trans_date"), start) > max_days
    return purchases.select(
        "msno",
        "trans_date",
        "exp_date",
        "plan_days",
        start.alias("start_date"),
        backdated.alias("backdated"),
        F.when(backdated, F.date_sub(F.col("trans_date"), max_days + 1)).otherwise(start).alias("clamped_start"),
    )


def date_lag_profile(tx: DataFrame, method: str = "months_first", early: int = -7) -> DataFrame:
    """Lag of start date after transaction date per plan length, with outlier counts."""
    purchases = tx.where(~F.col("is_cancel") & (F.col("plan_days") > 0))
    lag = F.datediff(D.start_date("exp_date", "plan_days", method), F.col("trans_date"))
    return (
        purchases.withColumn("_lag", lag)
        .groupBy("plan_days")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_lag").alias("min_lag"),
            F.max("_lag").alias("max_lag"),
            F.count_if(F.col("_lag") < early).alias("early_rows"),
            F.count_if(F.col("_lag") > 0).alias("late_rows"),
        )
    )


def far_expiries(tx: DataFrame, plans=(30, 31)) -> DataFrame:
    """Purchases of short plans expiring implausibly many calendar months later:
    2+ months within the same year, or more than 4 months across years."""
    ty, tm = F.year("trans_date"), F.month("trans_date")
    ey, em = F.year("exp_date"), F.month("exp_date")
    far = ((ey == ty) & (em - tm >= 2)) | ((ey != ty) & (12 * (ey - ty) + em - tm > 4))
    return tx.where(~F.col("is_cancel") & F.col("plan_days").isin(list(plans)) & far)


def ambiguous_days(tx: DataFrame, min_rows: int = 3, key: str = "msno") -> DataFrame:
    """Member-days with at least ``min_rows`` rows mixing purchases and
    cancellations, whose order cannot be decided."""
    return (
        tx.groupBy(key, "trans_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col("is_cancel")).alias("purchases"),
            F.count_if(F.col("is_cancel")).alias("cancellations"),
        )
        .where((F.col("rows") >= min_rows) & (F.col("purchases") > 0) & (F.col("cancellations") > 0))
    )


def drop_ambiguous_members(tx: DataFrame, min_rows: int = 3, key: str = "msno") -> DataFrame:
    """Remove every row of members with an ambiguous day."""
    return drop_members(tx, ambiguous_days(tx, min_rows, key).select(key), key)


def with_price_features(tx: DataFrame) -> DataFrame:
    """Add ``discount = list_price - actual_paid`` and ``paid_per_day`` (3 decimals, half up)."""
    from tenurekit.functions.numeric import round_half_up, safe_div

    return tx.withColumns(
        {
            "discount": (F.col("list_price") - F.col("actual_paid")).cast("int"),
            "paid_per_day": round_half_up(safe_div("actual_paid", "plan_days"), 3),
        }
    )
