"""Web archives: writing WARC files with revisit records, and a splittable reader.

Every record is a gzip member of its own, so an archive can be read from any
record on.  Writing goes through Spark's text writer, which commits files only
when their task succeeds and reaches every file system that Spark does.  The
writer ends each row with a zero byte.  That byte is the last one of a gzip
member: the top byte of its length, which is zero below 16 MB.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.arrow_text import text_slices
from murmur.llm.storage import shuffle_partitions

#: Bytes of an archive that one task scans.
RANGE_BYTES = 32 << 20

_MAGIC = b"\x1f\x8b\x08"
_RECORD_SCHEMA = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
                  "payload_digest string, refers_to long")


def _member(content: bytes) -> bytes:
    """Gzip ``content`` so that the last byte is zero, and leave that byte out."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = packer.compress(content) + packer.flush()
    if data[-1]:
        empty = zlib.compressobj(6, zlib.DEFLATED, 31)
        data += empty.flush()
    return data[:-1]


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return _member(head.encode("utf-8", "replace") + block + b"\r\n\r\n")


def _one_line(url: str | None, page_id: int | None) -> str:
    return re.sub(r"\s+", "%20", url.strip()) if url and url.strip() else f"urn:page:{page_id}"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of records with
    equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest ``page_id`` is a response and the others revisit it; shorter ones
    are all responses.  Rows that repeat the smallest id, and rows without an
    id, are responses.  A missing url becomes ``urn:page:<page_id>``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.sha1(payload).alias("sha1"))
    ids = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("sha1"),
                       F.octet_length(payload).alias("n")).where(F.col("n") >= min_revisit_bytes)
    first = ids.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = (ids.select("page_id", "sha1").join(first.where("n > 1").drop("n"), "sha1")
                .where("page_id > refers_to").distinct())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                "Content-Type": "application/warc-fields"}
        yield pa.RecordBatch.from_arrays(
            [pa.array([_record("warcinfo", info, b"format: WARC File Format 1.1\r\n")])], ["record"])
        for batch in text_slices(batches, "html"):
            records = []
            for row in batch.to_pylist():
                body = (row["html"] or "").encode("utf-8")
                page, to = row["page_id"], row["refers_to"]
                http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {len(body)}\r\n\r\n").encode()
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                headers = {
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {row['url']}')}>",
                    "WARC-Date": date, "WARC-Target-URI": _one_line(row["url"], page),
                    "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page,
                    "Content-Type": "application/http; msgtype=response"}
                if to is None:
                    records.append(_record("response", headers, http + body))
                else:
                    headers |= {"Refers-To-Page-ID": to, "WARC-Profile":
                                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    records.append(_record("revisit", headers, http))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (keyed.join(revisits, (keyed["page_id"] == revisits["page_id"]) & (keyed["sha1"] == revisits["sha1"]), "left")
     .select(keyed["page_id"], "url", "html", "refers_to")
     .mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").text(path))


class _Window:
    """Reads of a file through a buffer, for access that mostly moves forward."""

    def __init__(self, source: pa.NativeFile, size: int, ahead: int = 4 << 20):
        self.source, self.size, self.ahead, self.start, self.data = source, size, ahead, 0, b""

    def read(self, at: int, length: int) -> bytes:
        length = min(length, self.size - at)
        if at < self.start or at + length > self.start + len(self.data):
            self.start, self.data = at, self.source.read_at(max(length, min(self.ahead, self.size - at)), at)
        return self.data[at - self.start:at - self.start + length]


def _read_member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at`` and the offset after it; None if there is none.

    A member that begins as a record but cannot be read to its end is an error.
    """
    reader, parts, start, step = zlib.decompressobj(31), [], at, 512
    while not reader.eof:
        data = window.read(at, step)
        try:
            if not data:
                raise zlib.error("end of file")
            parts.append(reader.decompress(data))
        except zlib.error as error:
            if at == start:
                return None
            raise ValueError(f"damaged record at byte {start}: {error}") from error
        if at == start and not parts[0].startswith(b"WARC/"):
            return None
        at, step = at + len(data), 16 << 10 if at == start else 1 << 20
    return b"".join(parts), at - len(reader.unused_data)


def _records(window: _Window, start: int, end: int) -> Iterator[bytes]:
    """Records that begin in [start, end). The last may reach beyond the end."""
    at = start
    while at < end:
        found = window.read(at, min(end - at + 2, 1 << 16)).find(_MAGIC)
        if found < 0:
            at += (1 << 16) - 2
            continue
        at += found
        record = _read_member(window, at) if at < end else None
        if record is None:
            at += 1
            continue
        yield record[0]
        at = record[1]


def _parse(record: bytes) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind = headers["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, body = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"][5:]
    if kind == "response" and (len(body) != size or base64.b32encode(hashlib.sha1(body).digest()).decode() != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name]) if name in headers else None
    return {"page_id": number("Page-ID"), "url": headers["WARC-Target-URI"], "record_type": kind,
            "payload": body if kind == "response" else None, "payload_bytes": size,
            "payload_digest": digest, "refers_to": number("Refers-To-Page-ID")}


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Response and revisit records of the archives in ``path``, one row each.

    Files are split into byte ranges.  A task looks for gzip members in its
    range, checks each candidate by decoding its WARC header, and reads the
    records that begin there.  A payload that differs from its digest is an error.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for part in batch.to_pylist():
                files, name = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", part["path"]))
                rows, held = [], 0
                with files.open_input_file(name) as source:
                    window = _Window(source, part["length"])
                    for record in _records(window, part["start"], min(part["start"] + range_bytes, part["length"])):
                        if row := _parse(record):
                            rows.append(row)
                            held += row["payload_bytes"]
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))))
    return ranges.repartition(shuffle_partitions(spark)).mapInArrow(scan, _RECORD_SCHEMA)
