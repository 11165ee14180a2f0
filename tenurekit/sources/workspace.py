"""Where jobs keep their stage outputs, and how they resume.

Jobs write intermediate and final tables under the shared folder the session
names in ``spark.checkpoint.dir``, so that every executor sees them and a lost
executor or a stopped job loses nothing.  A stage counts as finished once
Spark's commit marker ``_SUCCESS`` exists; a rerun reads finished stages
instead of recomputing them.

Stage folders are keyed by the job, by a fingerprint of its input folder and of
the tables in it, and by a run id (session setting ``tenurekit.run.id``, default ``default``), so that
different inputs or runs never share a folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

RUN_ID_CONF = "tenurekit.run.id"
#: Raise it when jobs change what they store, so that older stages aren't read.
VERSION = 2


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without either gets a fresh private folder; a cluster
    session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tenurekit-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def _fingerprint(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def _state_of(spark: SparkSession, source: str) -> str:
    """Names, sizes, file counts and times of the tables in a folder: changes when one of them does."""
    fs, hpath = _hadoop_path(spark, source)
    if not fs.exists(hpath):
        return ""
    found = []
    for status in fs.listStatus(hpath):
        path = status.getPath()
        size = fs.getContentSummary(path)
        found.append(f"{path.getName()}:{size.getLength()}:{size.getFileCount()}:{status.getModificationTime()}")
    return "\n".join(sorted(found))


def job_dir(spark: SparkSession, job: str, source: str, follow: bool = True) -> str:
    """Folder of one job's stages for an input folder and run id.

    Another one for each state of the input, unless ``follow`` is off: streams keep
    theirs and take in what is new.
    """
    run_id = spark.conf.get(RUN_ID_CONF, "default")
    place = source if "://" in source else os.path.abspath(source)
    return f"{checkpoint_root(spark)}/tenurekit/{job}/{_fingerprint(f"{VERSION} {place} {_state_of(spark, source) if follow else ''}")}/{run_id}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write."""
    return path_exists(spark, f"{path}/_SUCCESS")


def stage(spark: SparkSession, path: str, build, fmt: str = "parquet", partition_by=None, schema=None) -> DataFrame:
    """Return the stage table at ``path``, computing and writing it first if unfinished.

    Give the ``schema`` of tables that are partitioned and may be empty: no file then says it.

    ``build`` is a zero-argument callable returning the DataFrame to store.
    Writing goes through Spark's commit protocol, so a stopped write leaves no
    ``_SUCCESS`` marker and is redone in full on the next run.
    """
    if not is_finished(spark, path):
        writer = build().write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load(path)
