import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenurekit.llm import warc
from tenurekit.llm.common import new_folder


def pages(spark):
    long = "<p>ünï</p>" * 50
    rows = [(5, "http://a/", long), (3, None, long), (3, None, long), (9, "http://a/\r\nX: y", long), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, None, long), (None, "u", ""), (8, "u", "x" * 500_000)]
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "page_id long, url string, html string, digest string, first int")


def test_archives_round_trip(spark):
    folder = new_folder(spark, "test-archives")
    manifest = warc.write_archives(pages(spark), folder, file_bytes=500)
    found = warc.read_archives(manifest, folder).collect()
    texts = {(r.page_id, hashlib.sha256((r.html or "").encode()).hexdigest(), len((r.html or "").encode())) for r in pages(spark).collect()}
    assert {(r.page_id, r.payload_digest, r.payload_bytes) for r in found} == texts and len(found) == 10
    assert sorted((r.page_id or 0, r.refers_to) for r in found if r.record_type == "revisit") == [(0, 3), (3, 3), (5, 3), (9, 3)]
    assert all(hashlib.sha256(r.payload).hexdigest() == r.payload_digest for r in found if r.record_type == "response")
    files = {r.file: r for r in manifest.collect()}
    written = {p.name: p.read_bytes() for p in Path(folder.removeprefix("file://")).iterdir() if not p.name.startswith(".")}
    assert set(written) == set(files)  # no drafts are left
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") and hashlib.sha256(data).hexdigest() == files[n].sha256 for n, data in written.items())


def test_reruns_write_the_same_files(spark):
    many = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.sha2((F.col("id") % 5000).cast("string"), 256), 3).alias("html"))
    for rows in (pages(spark), many):
        folders = [new_folder(spark, "test-archives") for _ in range(2)]
        a, b = (sorted(map(tuple, warc.write_archives(rows.repartition(n), f, file_bytes=20_000).collect())) for n, f in zip((3, 7), folders))
        assert a == b and len(a) > 1


def test_an_altered_file_fails(spark):
    folder = new_folder(spark, "test-archives")
    manifest = warc.write_archives(pages(spark).where("page_id = 1"), folder)
    path = Path(folder.removeprefix("file://")) / manifest.first().file
    path.write_bytes(path.read_bytes()[:-30])
    with pytest.raises(Exception, match="not as it was written"):
        warc.read_archives(manifest, folder).collect()


def test_no_pages(spark):
    assert warc.archived_pages(pages(spark).limit(0)).count() == 0
