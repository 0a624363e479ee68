"""Web archives (WARC 1.1): distributed writing, and a reader that salvages damaged files.

Pages become one compressed member each, so that a reader can start at any record.
Spark writes the files, so they land completely and once on whatever store
the folder is on. Its text writer puts a separator behind each value; a compressed
member ends with the upper byte of its length, which is 0 below 16 MiB, and that byte is the separator.

The reader checks every record: the compressed member's own sum, the header, the length
and the digests. Where a check fails it searches for the next compressed member or version line at which a
valid record begins, and goes on there. What it skipped comes back as a row that names the bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of this many bytes at least are stored once; records of equal ones refer to it.
MIN_SHARED_BYTES = 1000
#: Bytes of one archive, about. One task reads an archive, and holds it in memory.
ARCHIVE_BYTES = 32_000_000
#: Bytes of payloads handed on at once, about.
BATCH_BYTES = 8_000_000
#: Bytes of a compressed member that are unpacked at once.
STEP_BYTES = 1 << 16

_PAGE = "urn:x-page:"
_MEMBER, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/", b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]+)", re.I | re.M)


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """SHA-1 as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def hex_digest(value: str | None) -> str | None:
    """A digest of an archive as bare lower-case hexadecimal, whichever of the two usual forms it has."""
    _, _, text = (value or "").rpartition(":")
    try:
        return (text if len(text) in (40, 64) else base64.b32decode(text.upper()).hex()).lower() or None
    except ValueError:
        return None


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """The record of one page; one whose payload the record of page ``original`` holds comes without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if original is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        lines += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <{_PAGE}{original}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: {digest(payload)}",
              f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + _END + block + _END


def compressed(record: bytes) -> bytes:
    """``record`` as a member that ends in a zero byte; behind a very long one stands an empty member."""
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _members(date: str, archive_bytes: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            archives, values, size = [], [], 0
            for page_id, url, html, original in zip(*(batch.column(c) for c in ("page_id", "url", "html", "original"))):
                member = compressed(page_record(page_id.as_py(), url.as_py(), html.as_py(), original.as_py(), date))
                archives.append(written // archive_bytes)
                values.append(member[:-1])
                written += len(member)
                size += len(member)
                if size >= BATCH_BYTES:
                    yield pa.record_batch({"archive": pa.array(archives, pa.int32()), "member": pa.array(values, pa.binary())})
                    archives, values, size = [], [], 0
            yield pa.record_batch({"archive": pa.array(archives, pa.int32()), "member": pa.array(values, pa.binary())})
    return members


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = MIN_SHARED_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) into archives in the new folder ``path``.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads of at least ``min_shared_bytes`` bytes the
    one with the largest page_id holds it (all rows of that page_id, if it repeats); the others are revisits that refer to it.
    A null page_id counts as the smallest. White space and control characters in a url are written as %XX. Other
    columns don't matter. An empty table gives a folder without records.
    """
    sha1 = F.sha1("html")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")).withColumn("sha1", sha1)
    shared = payloads.where(F.octet_length("html") >= min_shared_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("holder"), F.min("page_id").alias("least"), F.count("page_id").alias("known"),
        F.count("*").alias("rows")).where("least < holder OR known < rows").select("sha1", "holder")
    marked = payloads.join(shared, "sha1", "left").select(
        "page_id", "url", "html", F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")).alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked.mapInArrow(_members(date, archive_bytes), "archive int, member binary").select(
        "archive", F.col("member").cast("string").alias("value")).write.partitionBy("archive").option("lineSep", "\0").text(path)


def _headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space goes on with the one before.

    None at all if a line is no field or a field other than the repeatable one comes twice, as where two headers ran together.
    """
    lines = re.sub(r"\r\n[ \t]+", " ", data.decode("utf-8", "replace")).split("\r\n")[1:]
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name = name.strip().lower()
        if not colon or name in fields and name != "warc-concurrent-to":
            return {}
        fields[name] = value.strip()
    return fields


def _matches(value: str | None, data: bytes) -> bool:
    """Whether a digest field fits ``data``; one that is missing or of an unknown kind does."""
    kind = (value or "").partition(":")[0].lower()
    return kind not in ("sha1", "md5", "sha256") or hex_digest(value) == hashlib.new(kind, data, usedforsecurity=False).hexdigest()


def http_payload(block: bytes) -> bytes:
    """What follows the header of an HTTP message."""
    return block.partition(_END)[2]


def parse_record(data: bytes, at: int) -> tuple[Record, int] | None:
    """The record that begins at ``at`` with its version line, and where it ends; None if any check fails."""
    split = data.find(_END, at)
    if split < 0 or not data.startswith(_VERSION, at):
        return None
    headers = _headers(data[at:split])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and headers.get("warc-type") and headers.get("warc-record-id")):
        return None
    start, end = split + len(_END), split + len(_END) + int(length)
    if data[end : end + len(_END)] != _END:
        return None
    block = data[start:end]
    if not _matches(headers.get("warc-block-digest"), block):
        return None
    if headers["warc-type"] == "response" and not _matches(headers.get("warc-payload-digest"), http_payload(block)):
        return None
    return Record(headers, block), end + len(_END)


def _read(data: bytes, at: int) -> tuple[Record | None, int] | None:
    """The record at ``at``, compressed or plain, and where it ends; an empty member has no record. None if a check fails."""
    if not data.startswith(_MEMBER, at):
        return parse_record(data, at)
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(data):
            parts.append(unpacker.decompress(data[end : end + STEP_BYTES]))
            end += STEP_BYTES
    except zlib.error:
        return None
    if not unpacker.eof:
        return None
    end, member = min(end, len(data)) - len(unpacker.unused_data), b"".join(parts)
    if not member:
        return None, end
    found = parse_record(member, 0)
    return (found[0], end) if found and found[1] == len(member) else None


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None]]:
    """Every valid record of an archive with its first byte and end; stretches without one come with None."""
    at = lost = 0
    marks = {_MEMBER: -1, _VERSION: -1}
    while at < len(data):
        found = _read(data, at)
        if found:
            if at > lost:
                yield lost, at, None
            if found[0]:
                yield at, found[1], found[0]
            at = lost = found[1]
            continue
        for mark, place in marks.items():
            if place <= at:
                place = data.find(mark, at + 1)
                marks[mark] = place if place >= 0 else len(data)
        at = min(marks.values())
    if lost < len(data):
        yield lost, len(data), None


_ROWS = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("record_type", pa.string()), ("page_id", pa.int64()),
    ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_COLUMNS = ("archive string, start long, end long, record_type string, page_id long, record_id string, url string, "
            "refers_to long, payload_digest string, payload_bytes long, payload binary")


def _page_of(record_id: str | None) -> int | None:
    found = re.fullmatch(f"<{_PAGE}(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None


def _row(archive: str, start: int, end: int, record: Record | None, with_payload: bool) -> dict:
    if record is None:
        return {"archive": archive, "start": start, "end": end}
    headers, kind = record.headers, record.headers["warc-type"]
    http = headers.get("content-type", "").startswith("application/http")
    payload = http_payload(record.block) if http else record.block
    size = len(payload)
    if kind == "revisit" and http:  # the payload is elsewhere, but its HTTP header is here
        length = _LENGTH.search(record.block)
        size = int(length[1]) if length else None
    stated = hex_digest(headers.get("warc-payload-digest"))
    if stated is None and kind != "revisit":
        stated = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    return {"archive": archive, "start": start, "end": end, "record_type": kind, "page_id": _page_of(headers["warc-record-id"]),
            "record_id": headers["warc-record-id"], "url": headers.get("warc-target-uri"),
            "refers_to": _page_of(headers.get("warc-refers-to")), "payload_digest": stated, "payload_bytes": size,
            "payload": payload if with_payload and kind != "revisit" else None}


def _records(with_payload: bool):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(path, *found, with_payload))
                    size += 200 + len(rows[-1].get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ROWS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ROWS)
    return records


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each valid record, and for each damaged stretch, of the archives under ``path``.

    Archives are plain or compressed by record, whatever their names. Columns: archive, start and end (the bytes
    it covers there), record_type, page_id (of records that ``write_archives`` made), record_id, url, refers_to
    (a page_id), payload_digest (hexadecimal), payload_bytes (of the full payload, also for a revisit) and payload
    (null for revisits and without ``payloads``). A damaged stretch has nulls behind ``end``. Each archive is
    held in memory by one task, so it must be under 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(_records(payloads), _COLUMNS)
