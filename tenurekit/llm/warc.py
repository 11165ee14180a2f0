"""Web archives: a deterministic sharded WARC writer, and a reader.

Records are sorted into ranges of ids that depend on the records alone; each range
is written by one task as a row of files that end at a compressed size.  Headers and digests are made anew from
the payloads.  Files get their names once whole, and a manifest, itself committed
by Spark, lists those that count.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurekit.llm.common import new_folder, stored
from tenurekit.llm.files import committed, make_folder, opened

#: A file ends with the record that takes it to so many compressed bytes.
FILE_BYTES = 1 << 30
#: Records are dealt into shards of about so many bytes before compression, but into no fewer than LEAST_SHARDS.
SHARD_BYTES, LEAST_SHARDS = 4 << 30, 16
#: What a record's headers count for in a shard's bytes.
HEADER_BYTES = 800
#: Payloads of fewer bytes are always stored.
LEAST_REVISIT = 100
#: The date of every record, so that reruns write the same bytes.
DATE = "2020-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: object, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{copy}')}>"


def _record(page: int | None, copy: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with one record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c for c in url or "" if c > " ") or f"urn:page:{page}"  # no line may end within a header
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page, copy),
        "WARC-Date": DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": "" if page is None else page,
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _shard_starts(sizes: DataFrame) -> list[str]:
    """First keys of shards of about equal bytes, from exact running sums of ``sizes(key, size)``.

    They depend on the rows alone, not on how Spark deals them out.  There is one
    for each SHARD_BYTES, or LEAST_SHARDS.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    width = max(1, -(-total // max(LEAST_SHARDS, -(-total // SHARD_BYTES))))
    each = sizes.groupBy("key").agg(F.sum("size").alias("size"))
    ranges = stored(each.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(F.lit(0)).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    before = ranges.groupBy("range").agg(F.sum("size").alias("own")).select("range", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.withColumn("upto", F.sum("size").over(within)).join(before, "range")
    shard = F.floor((F.col("before") + F.col("upto") - F.col("size")) / width)
    return sorted(r.start for r in placed.groupBy(shard.alias("shard")).agg(F.min("key").alias("start")).collect())


def _last_start(key: Column, starts: list[str]) -> Column:
    """The place of the last of the ascending ``starts`` that isn't above ``key``, by binary search."""
    known = F.split(F.lit(",".join(starts)), ",")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(max(1, len(starts).bit_length())))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step) <= key, at + step).otherwise(at))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)`` and return the manifest.

    The manifest has a row per file: ``file``, ``records``, ``bytes`` and
    ``sha256``.  The payload is the html in UTF-8 (null: empty).  Of payloads of at
    least LEAST_REVISIT bytes that are equal, the one with the smallest id is stored
    and the others revisit it; repeated rows revisit the first of them.  Null ids
    come last and are never revisited; a null url is named after its page.  Other
    columns are ignored; an empty table writes no files.
    """
    make_folder(folder)
    html = F.coalesce(F.encode(F.col("html").cast("string"), "utf-8"), F.lit(b""))
    # Keys sort like ids, null last, then digests.
    page = F.coalesce(F.lpad(F.hex(F.col("page_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"), F.lit("G" * 16))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"), F.concat(page, F.sha2(html, 256)).alias("key"))
    digests = stored(rows.select("page_id", "key", F.length("payload").alias("size")), "digests")

    long = digests.where(F.col("size") >= LEAST_REVISIT).withColumn("digest", F.substr("key", F.lit(17)))
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").select("digest", "first")
    # A note with the page to refer to goes before each record that needs it, so payloads aren't joined.
    notes = long.join(first, "digest").select(F.col("first").alias("page_id"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "key").distinct()
    starts = _shard_starts(digests.select("key", (F.col("size") + HEADER_BYTES).alias("size")))
    placed = rows.union(notes).withColumn("shard", _last_start(F.col("key"), starts))
    sharded = placed.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "key", F.col("payload").isNotNull(), "url")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        noted, origin, last, copy = None, None, None, 0
        for row in (r for batch in batches for start in range(0, batch.num_rows, 100) for r in batch.slice(start, 100).to_pylist()):
            if row["payload"] is None:
                noted, origin = row["key"], row["page_id"]
                continue
            copy = copy + 1 if row["key"] == last else 0
            last = row["key"]
            refers_to = origin if last == noted and (copy or origin != row["page_id"]) else None
            yield row | {"copy": copy, "refers_to": refers_to}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(records(batches), lambda r: r["shard"]):
            number, row = 0, next(rows)
            while row is not None:
                file, size, count, whole = f"pages-{shard:06d}-{number:05d}.warc.gz", 0, 0, hashlib.sha256()
                with committed(f"{folder}/{file}") as out:
                    while row is not None and size < file_bytes:
                        data = _record(row["page_id"], row["copy"], row["url"], row["payload"], row["key"][16:], row["refers_to"])
                        out.write(data)
                        whole.update(data)
                        size, count, row = size + len(data), count + 1, next(rows, None)
                number += 1
                yield pa.RecordBatch.from_pylist([{"file": file, "records": count, "bytes": size, "sha256": whole.hexdigest()}])

    return stored(sharded.mapInArrow(write, "file string, records long, bytes long, sha256 string"), "manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """A row for every record of the manifest's files.

    ``page_id``, ``url``, ``record_type``, ``payload_digest`` (bare hexadecimal),
    ``payload_bytes`` of the full payload, ``refers_to`` (a revisit's page, else
    null) and ``payload`` (null for revisits).  A file that is missing, cut short
    or altered fails.
    """

    def members(path: str, expected: str) -> Iterator[bytes]:
        whole, unpack, found = hashlib.sha256(), zlib.decompressobj(31), []
        with opened(path) as file:
            while data := file.read(1 << 20):
                whole.update(data)
                while data:
                    found.append(unpack.decompress(data))
                    data = unpack.unused_data
                    if unpack.eof:
                        yield b"".join(found)
                        unpack, found = zlib.decompressobj(31), []
        if found or whole.hexdigest() != expected:
            raise ValueError(f"{path} is not as it was written")

    def parse(data: bytes) -> dict:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[: int(headers["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, page = headers["WARC-Type"], headers["X-Page-ID"]
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of page {page} doesn't match its digest")
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        refers_to = headers.get("X-Refers-To-Page-ID")
        return {"page_id": int(page) if page else None, "url": headers["WARC-Target-URI"], "record_type": kind, "payload_digest": digest, "payload_bytes": size, "refers_to": refers_to and int(refers_to), "payload": payload if kind == "response" else None}

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, size = [], 0
                for data in members(f"{folder}/{file['file']}", file["sha256"]):
                    rows.append(parse(data))
                    size += len(data)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, fields)

    layout = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
    return manifest.select("file", "sha256").repartition(max(1, manifest.count()), "file").mapInArrow(load, layout)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the checkpoint folder and report what reading them back gives."""
    folder = new_folder(pages.sparkSession, "archives")
    found = read_archives(write_archives(pages, folder), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
