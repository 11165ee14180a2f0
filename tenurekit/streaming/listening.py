"""Structured Streaming over the listening logs.

Each micro-batch writes its distinct typed rows into its own folder
``batch=<id>``; a restart replays an unfinished batch into the same folder, so
nothing is lost or doubled.  Days are totals over the distinct rows of all
batches, so rows may arrive however late, and repeats across batches count once.

Sessions come from that day table.  Usage features are written per batch, for the
members that the batch has rows of, and a member's latest ones are current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenurekit.functions.dates import parse_yyyymmdd
from tenurekit.operators import features as G
from tenurekit.sources import schemas, workspace
from tenurekit.sources.readers import table_path

#: Input of one micro-batch. Each batch costs a few jobs whatever it holds, so many small files share one.
BATCH_BYTES = 2_000_000_000
DAY_COUNTERS = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"]


def read_log_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw logs as a file stream, in file order, at most ``batch_bytes`` of files
    (but one at least) per micro-batch."""
    path = table_path(folder, "user_logs")
    glob = path[:-1] + "[" + path[-1] + "]"
    return (
        spark.readStream.schema(schemas.RAW_USER_LOGS)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("basePath", folder)
        .parquet(glob)
    )


def run_log_stream(spark: SparkSession, folder: str, root: str, batch_bytes: int = BATCH_BYTES, after_batch=None) -> str:
    """Store everything available, batch by batch, and return the folder of rows.

    ``after_batch(batch_id)`` runs once a batch is stored.
    """
    out = f"{root}/rows"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("log_date", parse_yyyymmdd("date")).where(F.col("log_date").isNotNull())
        typed.distinct().write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if after_batch:
            after_batch(batch_id)

    query = (
        read_log_stream(spark, folder, batch_bytes)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def stored_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_USER_LOGS.fields) + ", log_date date, batch int"
    if not workspace.path_exists(spark, rows_path):
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).parquet(rows_path)


def current_days(rows: DataFrame) -> DataFrame:
    """Totals per (member, day) over distinct rows, with ``plays``."""
    days = rows.drop("batch").distinct().groupBy("msno", "log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).cast("long").alias(c) for c in DAY_COUNTERS],
        F.sum(F.greatest(F.col("total_secs"), F.lit(0.0))).alias("secs"),
    )
    return days.withColumn("plays", sum(F.col(c) for c in schemas.PLAY_COLUMNS))


def _day_table(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    root = workspace.job_dir(spark, "listening_stream", folder, follow=False)
    return current_days(stored_rows(spark, run_log_stream(spark, folder, root, batch_bytes)))


def streaming_daily_listening(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return _day_table(spark, folder, batch_bytes).select("msno", "log_date", "rows", "plays", "secs")


def sessions(days: DataFrame) -> DataFrame:
    """Runs of consecutive listening days per member (gaps and islands on the
    (member, day) grain, whose size per member the calendar bounds)."""
    w = Window.partitionBy("msno").orderBy("log_date")
    island = F.date_sub(F.col("log_date"), F.row_number().over(w).cast("int"))
    grouped = days.withColumn("_island", island).groupBy("msno", "_island").agg(
        F.min("log_date").alias("session_start"),
        F.max("log_date").alias("session_end"),
        F.sum("plays").cast("long").alias("plays"),
    )
    return grouped.select(
        "msno", "session_start", "session_end", (F.datediff("session_end", "session_start") + 1).alias("days"), "plays"
    )


def streaming_listening_sessions(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return sessions(_day_table(spark, folder, batch_bytes))


USAGE_AS_OF = "2017-02-28"


def streaming_usage_features(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Trailing-horizon usage features, brought up to date with every batch; equal to
    the batch features once every row has arrived."""
    root = workspace.job_dir(spark, "usage_stream", folder, follow=False)

    def update(batch_id: int) -> None:
        rows = stored_rows(spark, f"{root}/rows").where(F.col("batch") <= batch_id)
        touched = rows.where(F.col("batch") == batch_id).select("msno").distinct()
        features = G.usage_features(current_days(rows.join(touched, "msno", "left_semi")), USAGE_AS_OF)
        features.write.mode("overwrite").parquet(f"{root}/features/batch={batch_id}")

    run_log_stream(spark, folder, root, batch_bytes, update)
    if not workspace.path_exists(spark, f"{root}/features"):
        return G.usage_features(current_days(stored_rows(spark, f"{root}/rows")), USAGE_AS_OF)
    written = spark.read.parquet(f"{root}/features")
    latest = written.groupBy("msno").agg(F.max("batch").alias("batch"))
    return written.join(latest, ["msno", "batch"], "left_semi").drop("batch")
