"""Web pages to WARC archives and back, with segmented records and revisits.

Writing: of pages with equal payloads the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it and
carry no payload.  Payloads travel in HTTP chunked framing.  A long record is cut
into segments: the first keeps its type, the rest are ``continuation`` records
with the identifier of the first one and their number; the last one states the
total length.  Every record is a gzip member of its own, as in ``.warc.gz`` files.

Reading: whole records are decoded where they are read.  Segments are grouped by
the identifier of their origin, ordered by number, checked against the total
length, and decoded then.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetflow.llm.files import read_file, task_file, write_file
from fleetflow.llm.shared import keep
from fleetflow.session import new_work_dir

SEGMENT_BYTES = 1 << 15
ARCHIVE_BYTES = 1 << 25
CHUNK_BYTES = 1 << 13
SLICE_BYTES = 1 << 13
BATCH_BYTES = 1 << 24    # payloads in one batch of rows
ARCHIVES_PER_TASK = 4

RECORD_FIELDS = ("page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**headers, "Content-Length": len(block)}.items() if value is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_records(page_id: int | None, url: str | None, payload: bytes, first: int | None, serial: int) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that holds the same payload, if another."""
    name = f"<urn:page:{'' if page_id is None else page_id}:{serial}>"
    address = "".join((url or "about:blank").split())
    headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Target-URI": address, "WARC-Date": "1970-01-01T00:00:00Z",
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield record({**headers, "WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": profile}, block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record(headers, block)
        return
    for k, at in enumerate(range(0, len(block), SEGMENT_BYTES)):
        more = {"WARC-Segment-Number": k + 1}
        if at + SEGMENT_BYTES >= len(block):
            more["WARC-Segment-Total-Length"] = len(block)
        yield record({**headers, **more} if k == 0 else
                     {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{k + 1}>", "WARC-Segment-Origin-ID": name,
                      "WARC-Target-URI": address, "WARC-Date": headers["WARC-Date"], **more}, block[at:at + SEGMENT_BYTES])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) to archives in ``folder``.

    Returns the archives' paths.  A null html is an empty payload.  Rows that repeat the
    smallest id of a payload are all responses; a null id never is the smallest.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    joined = pages.join(first, "digest", "left").select("page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number, serial = [], 0, 0, TaskContext.get().partitionId() << 40

        def store() -> pa.RecordBatch:
            path = task_file(folder, number, ".warc.gz")
            write_file(path, parts)
            return pa.RecordBatch.from_pydict({"path": pa.array([path], pa.string())})

        for batch in batches:
            for page_id, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                for part in page_records(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), first.as_py(), serial):
                    parts.append(part)
                    size += len(part)
                serial += 1
                if size >= ARCHIVE_BYTES:
                    yield store()
                    parts, size, number = [], 0, number + 1
        if parts:
            yield store()

    return keep(joined.mapInArrow(run, "path string"), "archives")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, unpacked a slice at a time."""
    view, at = memoryview(content), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            part = view[at:at + SLICE_BYTES]
            parts.append(member.decompress(part))
            at += len(part) - len(member.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[:int(headers["Content-Length"])]


def page_of(name: str | None) -> int | None:
    number = name.strip("<>").split(":")[2] if name else ""
    return int(number) if number else None


def decode(headers: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    """A row of RECORD_FIELDS from the headers and the whole block of a record."""
    head, _, body = block.partition(b"\r\n\r\n")
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
    common = (page_of(headers["WARC-Record-ID"]), kind, page_of(headers.get("WARC-Refers-To")))
    if kind == "revisit":
        return (*common, digest, int(head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0]), None)
    payload = from_chunks(body)
    if payload_digest(payload) != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    return (*common, digest, len(payload), payload if with_payload else None)


def join_segments(segments: list[dict]) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record from its segments, in any order."""
    segments = sorted(segments, key=lambda s: s["number"])
    block = b"".join(s["block"] for s in segments)
    if [s["number"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block):
        raise ValueError(f"segments of {segments[0]['headers']} are missing or do not add up")
    return dict(line.split(": ", 1) for line in segments[0]["headers"].split("\r\n")), block


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes)) + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*part), schema)], schema=schema)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (path): page_id, record_type, refers_to, payload_digest, payload_bytes, payload.

    A revisit has the digest and length of the payload it refers to, and none of its own.
    Missing segments, wrong total lengths and wrong digests stop the read.  Each archive
    is read once, by one of many tasks.
    """
    spark = archives.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, -(-archives.count() // ARCHIVES_PER_TASK))
    fields = f"{RECORD_FIELDS}, origin string, number long, total long, headers string, block binary"
    either, whole_only = (to_arrow_schema(T.StructType.fromDDL(ddl)) for ddl in (fields, RECORD_FIELDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from in_batches((
                    (*[None] * 6, h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), int(h["WARC-Segment-Number"]),
                     int(h.get("WARC-Segment-Total-Length", 0)), "\r\n".join(f"{k}: {v}" for k, v in h.items()), block)
                    if "WARC-Segment-Number" in h else (*decode(h, block, with_payload), *[None] * 5)
                    for h, block in read_records(read_file(path))), either)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches((decode(*join_segments(segments.as_py()), with_payload) for batch in batches for segments in batch.column("segments")),
                              whole_only)

    found = keep(archives.repartition(tasks).mapInArrow(read, fields), "archive-records")
    segments = found.where("origin IS NOT NULL").groupBy("origin").agg(F.collect_list(F.struct("number", "total", "headers", "block")).alias("segments"))
    whole = found.where("origin IS NULL").select(*(field.split()[0] for field in RECORD_FIELDS.split(", ")))
    return whole.union(segments.select("segments").mapInArrow(joined, RECORD_FIELDS))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the shared work folder."""
    return new_work_dir(pages.sparkSession, "warc")
