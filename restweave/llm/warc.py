"""Web archives: WARC records in ZIP packages, written and read by Spark.

Each task writes one package, a ZIP archive with two stored (not compressed)
members: ``archive/data.warc.gz``, in which every record is a gzip member of
its own, and ``indexes/index.txt``, with the place of every ``STEP``th record.
A reader finds the members in the central directory, ZIP64 or not, and reads
ranges of records in place; nothing is ever extracted.

Of records with equal payloads only one carries the payload; the others are
revisits that refer to it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from uuid import uuid4
from zipfile import ZIP_STORED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restweave.llm.tables import small_batches, written

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
#: Records between two index entries, which is what one range read covers.
STEP = 200
#: Payloads below this size are always stored.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"
RANGES = "package string, first long, behind long"


def _header(lines: list[tuple[str, str]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines), "", ""]).encode()


def record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC record as a gzip member: a response, or a revisit if it refers
    to another page."""
    revisit = refers_to is not None
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))], "HTTP/1.1 200 OK")
    block = http if revisit else http + payload
    lines = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{URN}{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:  # line ends would end the header
        lines.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        lines += [("WARC-Refers-To", f"<{URN}{refers_to}>"), ("WARC-Profile", PROFILE)]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_header(lines, "WARC/1.1") + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each gzip member in ``data``."""
    while data:
        member = zlib.decompressobj(31)
        text = member.decompress(data)
        if not member.eof:
            raise ValueError("a WARC record is cut short")
        data = member.unused_data
        head, _, block = text.partition(b"\r\n\r\n")
        warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = block[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
        yield warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """First byte and size of every stored member of a ZIP archive, from its
    central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)  # the longest comment, and the ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        entries, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(entries):
        method, packed, full, name_size, extra_size, comment_size, local = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            extra = extra[4 + n :]
        if method != ZIP_STORED:
            raise ValueError(f"{name} is compressed; only stored members can be read in place")
        file.seek(local + 26)
        found[name] = (local + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least: int = LEAST_SHARED) -> DataFrame:
    """Writes one package per task into ``folder`` (a path or URI that all
    executors reach) and returns the table of ``package`` names.

    The payload is the UTF-8 text of ``html``; null is empty.  Of equal
    payloads of at least ``least`` bytes, the row with the smallest id is
    stored and the others refer to it; repeated rows with that id are stored
    too.  A task that runs again writes another package, and only packages of
    finished tasks are in the table."""
    small_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        F.col(f"`{page_id}`").alias("page_id"),
        F.col(f"`{url}`").alias("url"),
        F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        source.filter(F.length("payload") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1 AND original IS NOT NULL")
        .drop("n")
    )
    records = source.join(shared, "digest", "left").select(
        F.col("page_id").cast("string"),
        "url",
        "payload",
        "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        name, index, at, n = f"{path}/{uuid4().hex}.zip", [], 0, 0
        with files.open_output_stream(name) as out, ZipFile(out, "w", ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while batch is not None:
                    for row in zip(*(c.to_pylist() for c in batch.columns)):
                        if n % STEP == 0:
                            index.append(at)
                        at, n = at + member.write(record(*row, date)), n + 1
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(map(str, [*index, at])))
        yield pa.RecordBatch.from_pydict({"package": [name.removeprefix(f"{path}/")]})

    return written(records.mapInArrow(write, "package string"), "packages")


def read_archives(spark: SparkSession, packages: DataFrame, folder: str) -> DataFrame:
    """One row per record of the ``packages`` in ``folder``: ``page_id``,
    ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload) and ``payload`` (null for
    revisits).  A payload that does not match its digest is an error."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_file(f"{path}/{name}") as file:
                    (start, _), (at, size) = (found := members(file))[RECORDS], found[INDEX]
                    file.seek(at)
                    cuts = [start + int(x) for x in file.read(size).split()]
                yield pa.RecordBatch.from_pydict({"package": [name] * (len(cuts) - 1), "first": cuts[:-1], "behind": cuts[1:]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        for batch in batches:
            for name, first, behind in zip(*(c.to_pylist() for c in batch.columns)):
                with files.open_input_file(f"{path}/{name}") as file:
                    file.seek(first)
                    data = file.read(behind - first)
                yield pa.RecordBatch.from_pylist([row(*r) for r in parsed(data)], schema)

    def plain(urn: str) -> str | None:
        return urn[len(URN) + 1 : -1] or None

    def row(warc: dict[str, str], http: dict[str, str], payload: bytes) -> dict:
        digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "revisit"
        if not revisit and sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {warc['WARC-Record-ID']} does not match its digest")
        return {
            "page_id": plain(warc["WARC-Record-ID"]),
            "url": warc.get("WARC-Target-URI"),
            "record_type": warc["WARC-Type"],
            "refers_to": plain(warc["WARC-Refers-To"]) if revisit else None,
            "payload_digest": digest,
            "payload_bytes": int(http["Content-Length"]),
            "payload": None if revisit else payload,
        }

    text = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
    schema = pa.schema([*((c, pa.string()) for c in text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    tasks = spark.sparkContext.defaultParallelism * 4
    return (
        packages.select("package")
        .mapInArrow(ranges, RANGES)
        .repartition(tasks, "package", "first")
        .mapInArrow(read, ", ".join([*(f"{c} string" for c in text), "payload_bytes long", "payload binary"]))
    )
