"""Write web pages to WARC files and read them back, whatever was segmented, chunked or repeated.

Writing: each page becomes a response record that holds the HTTP message with chunked transfer
framing. Of pages with equal payloads one is stored and the others become revisit records. Messages
above SEGMENT_BYTES continue in further records, so no record needs much memory.

Reading: segments are grouped by the identifier of the record they continue and put in order by
segment number while they stream past, so a task holds one record at a time. The total length is
verified, the transfer framing decoded and the payload's digest compared with the recorded one.

Archives are written and read by Spark's own text and binary file sources, on any file system.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored
from bronzelake.session import checkpoint_root

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
_BATCH_BYTES = 8 * 1024 * 1024  # what a task hands over at once
_CRLF = "\r\n"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = (
    "record_id string, type string, uri string, page_id long, declared_digest string, payload binary, "
    "payload_digest string, status string"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC files name payloads."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), digits, letters)


def encode_chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    out = []
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at : at + CHUNK_BYTES]
        out += (b"%x\r\n" % len(chunk), chunk, b"\r\n")
    return b"".join([*out, b"0\r\n\r\n"])


def _written(
    kind: str, page_id: int | None, url: str | None, digest: str, payload: bytes | None, date: str
) -> Iterator[bytes]:
    """One record as the segments that a file holds, without the line breaks between them.

    Fields without a value are left out; a revisit has no payload (None).
    """
    record = f"<urn:uuid:{uuid.uuid4()}>"
    message = _HTTP_HEADER + (b"" if payload is None else encode_chunked(payload))
    starts = range(0, len(message), SEGMENT_BYTES)
    for number, at in enumerate(starts, start=1):
        block = message[at : at + SEGMENT_BYTES]
        fields = {"WARC-Date": date, "WARC-Target-URI": url, "Content-Length": len(block)}
        if number == 1:
            fields |= {"WARC-Type": kind, "WARC-Record-ID": record, "Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest}"}
        else:
            own = f"<urn:uuid:{uuid.uuid4()}>"
            fields |= {"WARC-Type": "continuation", "WARC-Record-ID": own, "WARC-Segment-Origin-ID": record}
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = number
            fields["WARC-Segment-Total-Length"] = len(message) if number == len(starts) else None
        lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
        yield "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode("utf-8", "replace") + block


def _archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of all records in ``batches(type, page_id, url, digest, payload)``, a few MB at a time."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    for batch in batches:
        out, size = [], 0
        for row in zip(*batch.columns, strict=True):
            for segment in _written(*(value.as_py() for value in row), date):
                out.append(segment)
                size += len(segment)
                if size > _BATCH_BYTES:
                    yield pa.record_batch({"value": pa.array(out, pa.binary())})
                    out, size = [], 0
        yield pa.record_batch({"value": pa.array(out, pa.binary())})


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, payload)`` as gzipped WARC files to the new folder ``path``.

    Of pages with equal payloads the one with the largest page_id is stored as the response; rows
    that share that id too are all stored. Null payloads count as empty. Pages without an id are
    stored unless a page with an id has the same payload.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", payload_digest(F.col("payload")))
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    repeated = stored(copies.where("n > 1 and original is not null").drop("n"), "repeated-payloads")
    first = F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original"))
    records = pages.join(repeated, "digest", "left").select(
        F.when(first, "response").otherwise("revisit").alias("type"),
        "page_id",
        F.regexp_replace("url", "[\\x00-\\x20]", "").alias("url"),
        "digest",
        F.when(first, F.col("payload")).alias("payload"),
    )
    # A record ends with two line breaks, which the text writer puts after each row.
    segments = records.mapInArrow(_archived, "value binary").select(F.col("value").cast("string"))
    segments.write.option("lineSep", _CRLF * 2).option("compression", "gzip").text(path)


def _opened(content: bytes) -> BinaryIO:
    """An archive to read from; any number of gzip members is unpacked on the way."""
    file = io.BytesIO(content)
    return gzip.GzipFile(fileobj=file) if content[:2] == b"\x1f\x8b" else file


def parse_segments(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (lower-case names) and the block of each record of a WARC file, one after another.

    A file that breaks off or turns unreadable ends with a record that has no fields and no block.
    """
    try:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while line := file.readline().strip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            length = _number(fields.get("content-length"))
            if length is not None and length >= 0:
                yield fields, file.read(length)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {}, b""


def _number(text: str | None) -> int | None:
    """The integer that a header field holds, or None if it holds none that fits 64 bits."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _segment_number(fields: dict[str, str]) -> int:
    """From 1; 0, which no record starts with, where the number is missing or unreadable."""
    number = _number(fields.get("warc-segment-number", "1" if fields else None))
    return number if number is not None and 0 < number < 1 << 31 else 0


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in parse_segments(_opened(content.as_py())):
                own = fields.get("warc-record-id") or str(uuid.uuid4())
                rows.append((fields.get("warc-segment-origin-id", own), _segment_number(fields), list(fields.items()), block))
                size += len(block)
                if size > _BATCH_BYTES:
                    yield _batch(rows, _SEGMENT)
                    rows, size = [], 0
            yield _batch(rows, _SEGMENT)


_SEGMENT = pa.schema(
    [("origin", pa.string()), ("number", pa.int32()), ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def decode_chunked(body: bytes) -> bytes | None:
    """The payload inside chunked transfer framing, or None if the framing is broken."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        chunk = body[end + 2 : end + 2 + size]
        at = end + 2 + size + 2
        if len(chunk) < size or body[at - 2 : at] != b"\r\n":
            return None
        out.append(chunk)
    return None


def _record(origin: str, numbers: list[int], fields: dict[str, str], total: str | None, blocks: list[bytes]) -> tuple:
    """One record put together from its segments."""
    message = b"".join(blocks)
    header, _, body = message.partition(b"\r\n\r\n")
    status, payload = "complete", body
    if numbers != list(range(1, len(numbers) + 1)) or not fields or (len(numbers) > 1 and total is None):
        status, payload = "missing segment", None
    elif total is not None and _number(total) != len(message):
        status, payload = "wrong length", None
    elif fields.get("warc-type") == "revisit":
        payload = None
    elif b"transfer-encoding: chunked" in header.lower():
        payload = decode_chunked(body)
        status = "complete" if payload is not None else "broken framing"
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    digest = None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest and declared and digest != declared:
        status = "wrong digest"
    return (
        origin, fields.get("warc-type"), fields.get("warc-target-uri"), _number(fields.get("page-id")), declared, payload,
        digest, status,
    )


_RECORD_ARROW = pa.schema(
    [("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("page_id", pa.int64()),
     ("declared_digest", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()), ("status", pa.string())]
)


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join segments that arrive sorted by origin and number."""
    current, numbers, fields, total, blocks = None, [], {}, None, []
    rows, size = [], 0
    for batch in batches:
        for origin, number, pairs, block in zip(*(batch.column(i) for i in range(4)), strict=True):
            origin, number, found = origin.as_py(), number.as_py(), dict(pairs.as_py())
            if origin != current:
                if current is not None:
                    rows.append(_record(current, numbers, fields, total, blocks))
                    size += sum(map(len, blocks))
                current, numbers, fields, total, blocks = origin, [], {}, None, []
            if numbers[-1:] == [number]:
                continue  # the same segment archived twice
            numbers.append(number)
            blocks.append(block.as_py())
            fields = found if number == 1 else fields
            total = found.get("warc-segment-total-length", total)
            if size > _BATCH_BYTES:
                yield _batch(rows, _RECORD_ARROW)
                rows, size = [], 0
    if current is not None:
        rows.append(_record(current, numbers, fields, total, blocks))
    yield _batch(rows, _RECORD_ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, segments joined and payloads decoded.

    Returns record_id, type, uri, page_id, declared_digest, payload, payload_digest (of the decoded
    payload) and status: complete, missing segment, wrong length, broken framing or wrong digest.
    Revisit records have no payload of their own. Unreadable segment numbers count as missing segments, and
    so does the rest of a damaged file; an unreadable page id is null.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    segments = files.mapInArrow(_segments, "origin string, number int, fields map<string,string>, block binary")
    ordered = segments.repartition("origin").sortWithinPartitions("origin", "number")
    return ordered.mapInArrow(_reassembled, _RECORD)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write the ``pages`` table to WARC files, read them back and tell what each page became."""
    path = f"{checkpoint_root(spark)}/bronzelake/archives/{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{base}/pages.parquet")
    write_archives(pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")), path)
    records = stored(
        read_archives(spark, path).select(
            "page_id", "type", "declared_digest", F.octet_length("payload").cast("long").alias("bytes"), "payload_digest", "status"
        ),
        "records",
    )
    originals = records.where("type = 'response'").groupBy(F.col("payload_digest").alias("declared_digest")).agg(
        F.max("page_id").alias("original"), F.first("bytes").alias("original_bytes")
    )
    revisits = records.where("type = 'revisit'").join(originals, "declared_digest", "left").select(
        "page_id", F.col("original_bytes").alias("payload_bytes"), F.col("declared_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("original").alias("refers_to"), "status",
    )
    responses = records.where("type = 'response'").select(
        "page_id", F.col("bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"), "status",
    )
    return responses.unionByName(revisits)
