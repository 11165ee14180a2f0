"""Structured Streaming ingest of both transaction releases into one event table.

Each micro-batch types its rows, writes the distinct events it saw (with the
releases they came from) to ``events/batch=<id>`` and rows with impossible
dates to ``quarantine/batch=<id>``.  Batch folders are overwritten when a batch
is replayed after a restart, so the result has no loss and no double rows.  The
event table merges all batches by event, which de-duplicates across batches and
does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurekit.plans.exports import event_table, merge_events
from tenurekit.sources import readers, schemas, workspace
from tenurekit.sources.schemas import EVENT_COLUMNS

#: Input of one micro-batch. Each batch costs a few jobs whatever it holds, so many small files share one.
BATCH_BYTES = 2_000_000_000
RELEASE_TABLES = {"transactions": 1, "transactions_v2": 2}


def read_release_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Both releases as one file stream of at most ``batch_bytes`` (but one file at least) per micro-batch, each row with the release whose table (a file or a folder of them) it lies in."""
    glob = f"{folder.rstrip('/')}/{{{','.join(RELEASE_TABLES)}}}.parquet"
    raw = (
        spark.readStream.schema(schemas.RAW_TRANSACTIONS)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("basePath", folder)
        .parquet(glob)
    )
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"/({'|'.join(RELEASE_TABLES)})\.parquet(?:/|$)", 1)
    release = None
    for table, number in RELEASE_TABLES.items():
        release = F.when(name == table, F.lit(number)) if release is None else release.when(name == table, F.lit(number))
    return raw.withColumn("_release", release.cast("int"))


def run_ingest_stream(spark: SparkSession, folder: str, root: str, batch_bytes: int = BATCH_BYTES) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts = None
        for number in RELEASE_TABLES.values():
            typed = readers.type_transactions(batch.where(F.col("_release") == number).drop("_release"), number)
            events = typed.rows.groupBy(*EVENT_COLUMNS).agg(
                F.bool_or(F.col("release") == 1).alias("in_r1"), F.bool_or(F.col("release") == 2).alias("in_r2")
            )
            parts = (events, typed.quarantine) if parts is None else (parts[0].unionByName(events), parts[1].unionByName(typed.quarantine))
        parts[0].write.mode("overwrite").parquet(f"{root}/events/batch={batch_id}")
        parts[1].write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

    query = (
        read_release_stream(spark, folder, batch_bytes)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_transaction_ingest(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    root = workspace.job_dir(spark, "transaction_stream", folder, follow=False)
    run_ingest_stream(spark, folder, root, batch_bytes)
    stored = spark.read.parquet(f"{root}/events").drop("batch")
    empty = stored.limit(0)
    return event_table(merge_events(empty, stored))
