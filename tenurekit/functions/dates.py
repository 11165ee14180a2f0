"""Date column expressions: parsing, plan arithmetic and start-date rules.

All functions build native Spark expressions, so they stay inside whole-stage
code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(value: str) -> Column:
    """An ISO date literal such as ``'2017-02-28'``."""
    return F.lit(value).cast("date")


def parse_yyyymmdd(col) -> Column:
    """Read a ``yyyyMMdd`` integer or text as a date; impossible dates give null."""
    return F.try_to_date(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"), "yyyyMMdd")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _idiv(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def plan_months(plan_days) -> Column:
    """Whole months of a plan of ``n`` days: 12 per 365 days plus 1 per 30 days left.

    A 360-day plan counts as 11 months and 25 days.
    """
    n = _c(plan_days)
    return F.when(n == 360, F.lit(11)).otherwise(12 * _idiv(n, 365) + _idiv(F.pmod(n, F.lit(365)), 30))


def plan_extra_days(plan_days) -> Column:
    """Days of a plan left over after :func:`plan_months`."""
    n = _c(plan_days)
    return F.when(n == 360, F.lit(25)).otherwise(F.pmod(F.pmod(n, F.lit(365)), F.lit(30)))


def start_flat(exp_date, plan_days) -> Column:
    """Start as expiry minus ``plan_days - 1`` days; a zero-day plan starts after its expiry."""
    return F.date_add(_c(exp_date), 1 - _c(plan_days))


def start_calendar(exp_date, plan_days) -> Column:
    """Start by calendar months: remove the extra days, then the months.

    ``x = exp - D + 1``; ``y = x`` shifted back ``M`` months (day kept, clamped
    to the month end); one day later when the clamp shortened the day.  Null for
    a zero-day plan.
    """
    exp, n = _c(exp_date), _c(plan_days)
    x = F.date_add(exp, 1 - plan_extra_days(n))
    y = F.add_months(x, -plan_months(n))
    shifted = F.when(F.dayofmonth(y) < F.dayofmonth(x), F.date_add(y, 1)).otherwise(y)
    return F.when(n == 0, F.lit(None).cast("date")).otherwise(shifted)


def start_months_first(exp_date, plan_days) -> Column:
    """Start by removing months from the first of the expiry month, then days.

    ``(first day of exp's month shifted back M months) + (day(exp) - D)`` days;
    the days may spill into the next month.
    """
    exp, n = _c(exp_date), _c(plan_days)
    base = F.add_months(F.trunc(exp, "month"), -plan_months(n))
    return F.date_add(base, F.dayofmonth(exp) - plan_extra_days(n))


START_RULES = {
    "flat": start_flat,
    "calendar": start_calendar,
    "months_first": start_months_first,
}


def start_date(exp_date, plan_days, method: str = "calendar") -> Column:
    """Start date of a purchase by one of the rules in :data:`START_RULES`."""
    try:
        rule = START_RULES[method]
    except KeyError:
        raise ValueError(f"unknown start-date method {method!r}; use one of {sorted(START_RULES)}") from None
    return rule(exp_date, plan_days)
