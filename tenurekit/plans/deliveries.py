"""Jobs that take in delivered files: raw tables as CSV, ready-made features as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.operators.features import MEAN_COLUMNS, RATIO_COLUMNS
from tenurekit.sources import delivery, readers, workspace

TABLES = ["transactions", "transactions_v2", "members", "user_logs", "train", "ext_labels"]


def loaded_folder(spark: SparkSession, delivered: str) -> str:
    """Where :func:`load_csv_delivery` puts a delivery's tables; every job takes this folder as its input."""
    return f"{workspace.job_dir(spark, 'load_csv_delivery', delivered)}/tables"


def load_csv_delivery(spark: SparkSession, delivered: str) -> DataFrame:
    """Load ``<delivered>/<table>/*.csv`` into typed tables and count what became of the rows.

    Each table's files are parsed once.  Lines that don't fit the declared types are
    stored in ``quarantine/<table>_lines`` beside the tables, rows with impossible
    dates in ``quarantine/<table>_rows``.  Returns, per source, ``rows`` delivered,
    ``loaded`` and ``quarantined``, and the null fields of the loaded rows.
    """
    tables = loaded_folder(spark, delivered)
    root = tables.rsplit("/", 1)[0]
    counts = []
    for name in TABLES:
        parsed = workspace.stage(spark, f"{root}/parsed/{name}", lambda: delivery.read_csv_table(spark, f"{delivered}/{name}", name))
        readable = F.col(delivery.UNREADABLE).isNull()
        typed = delivery.type_table(parsed.where(readable).drop(delivery.UNREADABLE), name)
        workspace.stage(spark, f"{root}/quarantine/{name}_lines", lambda: parsed.where(~readable).select(F.col(delivery.UNREADABLE).alias("line")))
        workspace.stage(spark, f"{root}/quarantine/{name}_rows", lambda: typed.quarantine)
        rows = workspace.stage(spark, readers.table_path(tables, typed.file), lambda: typed.rows)
        nulls = sum((F.col(c).isNull().cast("long") for c in rows.columns), F.lit(0))
        loaded = rows.agg(F.count(F.lit(1)).alias("loaded"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values"))
        counts.append(parsed.agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name)).join(loaded.withColumn("source", F.lit(name)), "source"))
    found = reduce(DataFrame.unionByName, counts)
    return found.select("source", "rows", "loaded", (F.col("rows") - F.col("loaded")).alias("quarantined"), "null_values")


def load_usage_text(text: DataFrame) -> DataFrame:
    """Type a listening feature table whose fields are all text.

    Counters may have commas between their thousands and any size that 64 bits hold; a
    missing one is 0.  Ratios stay null where they are.  A field that is no number fails.
    """
    whole = lambda c: F.coalesce(F.regexp_replace(c, ",", "").cast("bigint"), F.lit(0)).alias(c)
    return text.select(
        "msno",
        F.col("weeks").cast("int").alias("weeks"),
        F.col("active_days").cast("int").alias("active_days"),
        *[whole(c) for c in MEAN_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in RATIO_COLUMNS],
    )


def import_usage_text(spark: SparkSession, text: DataFrame, source: str) -> DataFrame:
    """:func:`load_usage_text`, stored as Parquet under the folder ``source`` that the text comes from."""
    root = workspace.job_dir(spark, "import_usage_text", source)
    return workspace.stage(spark, f"{root}/usage", lambda: load_usage_text(text))
