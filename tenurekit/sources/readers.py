"""Readers of the raw inputs and the typing steps that follow them.

Raw tables are read with declared schemas; typing parses ``yyyyMMdd`` integers
into dates and 0/1 flags into booleans.  Rows whose dates are not real calendar
dates are split off into a quarantine DataFrame with their raw values instead
of being silently dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.functions.dates import parse_yyyymmdd
from tenurekit.sources import schemas, workspace

#: Number of each transaction release, by table.
RELEASES = {"transactions": 1, "transactions_v2": 2}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside an input folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed_name(name: str) -> str:
    """What a table is called in folders that hold it typed instead of raw."""
    return f"{name}.typed"


def stored_typed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The typed table ``name`` if the folder has it."""
    path = table_path(folder, typed_name(name))
    return spark.read.schema(schemas.TYPED_SCHEMAS[name]).parquet(path) if name in schemas.TYPED_SCHEMAS and workspace.is_finished(spark, path) else None


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema.

    Of a table that the folder holds typed, the raw form: dates and flags as integers.
    """
    if (typed := stored_typed(spark, folder, name)) is None:
        return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(folder, name))
    raw = []
    for field, source in zip(schemas.RAW_SCHEMAS[name].fields, typed.columns):
        value = F.date_format(source, "yyyyMMdd") if typed.schema[source].dataType.typeName() == "date" else F.col(source)
        raw.append(value.cast(field.dataType).alias(field.name))
    return typed.select(*raw)


def _flag(col: str) -> Column:
    c = F.col(col)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


class Typed(NamedTuple):
    """A typed table and the rows set aside because their dates are not real."""

    rows: DataFrame
    quarantine: DataFrame


def type_transactions(raw: DataFrame, release: int) -> Typed:
    """Type one raw transaction release.

    Dates are parsed from ``yyyyMMdd``; ``19700101`` is the real date 1970-01-01.
    A row whose transaction or expiry date is impossible (such as 20170229) goes
    to the quarantine with its raw values and the release number.
    """
    parsed = raw.select(
        "*",
        parse_yyyymmdd("transaction_date").alias("_trans_date"),
        parse_yyyymmdd("membership_expire_date").alias("_exp_date"),
    )
    valid = F.col("_trans_date").isNotNull() & F.col("_exp_date").isNotNull()
    rows = parsed.where(valid).select(
        "msno",
        F.col("payment_method_id").alias("pay_method"),
        F.col("payment_plan_days").alias("plan_days"),
        F.col("plan_list_price").alias("list_price"),
        F.col("actual_amount_paid").alias("actual_paid"),
        _flag("is_auto_renew").alias("auto_renew"),
        F.col("_trans_date").alias("trans_date"),
        F.col("_exp_date").alias("exp_date"),
        _flag("is_cancel").alias("is_cancel"),
        F.lit(release).cast("int").alias("release"),
    )
    quarantine = parsed.where(~valid).select(
        *[F.col(f.name) for f in schemas.RAW_TRANSACTIONS.fields], F.lit(release).cast("int").alias("release")
    )
    return Typed(rows, quarantine)


def typed_transactions(spark: SparkSession, folder: str, releases=(1, 2)) -> Typed:
    """Typed transactions of the chosen releases (1 = ``transactions``, 2 = ``transactions_v2``)."""
    names = {number: name for name, number in RELEASES.items()}
    parts = []
    for r in releases:
        if (rows := stored_typed(spark, folder, names[r])) is None:
            parts.append(type_transactions(read_raw(spark, folder, names[r]), r))
        else:
            none = spark.createDataFrame([], schemas.RAW_TRANSACTIONS).withColumn("release", F.lit(r))
            parts.append(Typed(rows, none))
    rows, quarantine = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part.rows)
        quarantine = quarantine.unionByName(part.quarantine)
    return Typed(rows, quarantine)


def with_row_id(typed: DataFrame, release_col: str = "release") -> DataFrame:
    """Add ``tid``, a distinct id per row that stays the same for the same stored input.

    Built from Spark's partition-local row id, doubled and offset by the
    release so ids of the two releases never meet.  Apply it directly on the
    scan, before any filter, and store the result when ids must outlive a run.
    """
    return typed.withColumn(
        "tid", F.monotonically_increasing_id() * 2 + (F.col(release_col).cast("long") - 1)
    )


def typed_members(raw: DataFrame) -> DataFrame:
    """Type the member profiles.

    Codes and ``bd`` are kept as delivered (age markers such as 0 included);
    gender is trimmed and lower-cased with empty text as null; the registration
    day is parsed, null when it is not a real date.
    """
    gender = F.lower(F.trim(F.col("gender")))
    return raw.select(
        "msno",
        "city",
        "bd",
        F.when(gender != "", gender).alias("gender"),
        "registered_via",
        parse_yyyymmdd("registration_init_time").alias("registration_date"),
    )


def type_user_logs(raw: DataFrame) -> Typed:
    """Type the listening logs; rows with an impossible date go to the quarantine."""
    parsed = raw.withColumn("log_date", parse_yyyymmdd("date"))
    rows = parsed.where(F.col("log_date").isNotNull()).select(*schemas.USER_LOG_COLUMNS)
    quarantine = parsed.where(F.col("log_date").isNull()).drop("log_date")
    return Typed(rows, quarantine)


def parse_cohort_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``SEQ|MSNO`` text lines into distinct ``(seq, msno)`` rows.

    The id is trimmed of spaces, tabs and carriage returns, case kept.  Lines
    without a second field, with an empty id or a non-integer sequence are
    dropped.
    """
    parts = F.split(F.col(line_col), r"\|", 3)
    seq_text = F.regexp_replace(F.get(parts, 0), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    msno = F.regexp_replace(F.get(parts, 1), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    seq = F.when(seq_text.rlike(r"^[+-]?[0-9]+$"), seq_text.try_cast("bigint"))
    return (
        lines.select(seq.alias("seq"), msno.alias("msno"))
        .where(F.col("seq").isNotNull() & F.col("msno").isNotNull() & (F.col("msno") != ""))
        .distinct()
    )


def cohort_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct member ids of a cohort list: the trimmed second field of each line."""
    msno = F.regexp_replace(F.get(F.split(F.col(line_col), r"\|", 3), 1), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return lines.select(msno.alias("msno")).where(F.col("msno").isNotNull() & (F.col("msno") != "")).distinct()
