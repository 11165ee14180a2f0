"""Category recoding expressions used to prepare model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zfill(text, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters; longer values stay whole."""
    t = _c(text)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def bucket_city(city_text) -> Column:
    """Group city codes, compared as text, into the modelling buckets.

    '10'..'12' -> '10-12', '16'..'21' -> '16-21', '3' or '7'..'9' -> '03/07-09',
    anything else zero-padded to two characters.  Text comparison is deliberate:
    it places '2' inside '16-21'.
    """
    c = _c(city_text).cast("string")
    return (
        F.when((c >= F.lit("10")) & (c <= F.lit("12")), F.lit("10-12"))
        .when((c >= F.lit("16")) & (c <= F.lit("21")), F.lit("16-21"))
        .when((c == F.lit("3")) | ((c >= F.lit("7")) & (c <= F.lit("9"))), F.lit("03/07-09"))
        .otherwise(zfill(c, 2))
    )


# Payment methods kept as their own level in models; all others fold into 'other'.
MODEL_PAY_METHODS = ["20", "22", "29", "32", "36", "38", "39", "40", "41"]


def keep_categories(col, keep, other: str = "other") -> Column:
    """Values in ``keep`` stay (as text); anything else, null included, becomes ``other``."""
    t = _c(col).cast("string")
    return F.when(t.isin(list(keep)), t).otherwise(F.lit(other))
