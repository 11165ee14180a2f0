"""Null-safe arithmetic expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_div(a, b) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or either side is null."""
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return F.when(b != 0, a / b)


def round_half_up(x, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Goes through a decimal so that values such as 1.005 round as written.
    """
    return F.round(_c(x).cast("decimal(38,12)"), digits).cast("double")
