"""Streaming jobs: once every row has arrived they equal their batch counterparts,
and a restart from the checkpoint adds nothing."""

import datetime as dt

import pytest
from tables import folder
from helpers import assert_same_rows, rows_of

from tenurekit.plans import features
from tenurekit.sources import schemas
from tenurekit.streaming import listening
from tenurekit.streaming import transactions as stream_tx

ODD = folder("odd")


def test_streamed_usage_features_equal_batch(spark):
    streamed = listening.streaming_usage_features(spark, ODD)
    batch = features.usage_features_job(spark, ODD).select(*streamed.columns)
    assert_same_rows(rows_of(streamed), rows_of(batch))


def test_restarted_stream_adds_nothing(spark):
    first = rows_of(listening.streaming_daily_listening(spark, ODD))
    again = rows_of(listening.streaming_daily_listening(spark, ODD))
    assert_same_rows(first, again)


def test_sessions_are_runs_of_consecutive_days(spark):
    days = listening.streaming_daily_listening(spark, ODD)
    got = sorted((r.msno, r.session_start, r.session_end, r.days) for r in listening.sessions(
        listening._day_table(spark, ODD)).collect())
    per = {}
    for r in days.collect():
        per.setdefault(r.msno, []).append(r.log_date)
    expected = []
    for m, ds in per.items():
        ds.sort()
        start = prev = ds[0]
        for d in ds[1:]:
            if d != prev + dt.timedelta(days=1):
                expected.append((m, start, prev, (prev - start).days + 1))
                start = d
            prev = d
        expected.append((m, start, prev, (prev - start).days + 1))
    assert got == sorted(expected)


def _small_files(spark, path, table):
    for day in range(20170101, 20170105):
        row = {f.name: day if "date" in f.name else "m" if f.name == "msno" else 1 for f in schemas.RAW_SCHEMAS[table].fields}
        values = [tuple(float(v) if f.dataType.typeName() == "double" else v for f, v in zip(schemas.RAW_SCHEMAS[table].fields, row.values()))]
        spark.createDataFrame(values, schemas.RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{path}/{table}.parquet")


def test_small_log_files_share_a_batch(spark, tmp_path):
    _small_files(spark, tmp_path, "user_logs")
    rows = listening.run_log_stream(spark, str(tmp_path), str(tmp_path / "stages"))
    assert spark.read.parquet(rows).select("batch").distinct().count() == 1


def test_small_release_files_share_a_batch(spark, tmp_path):
    for table in stream_tx.RELEASE_TABLES:
        _small_files(spark, tmp_path, table)
    stream_tx.run_ingest_stream(spark, str(tmp_path), str(tmp_path / "stages"))
    assert spark.read.parquet(str(tmp_path / "stages/events")).select("batch").distinct().count() == 1
