"""WARC archives: writing pages as compressed records and reading damaged archives back.

Every record is a gzip member of its own, so a reader can start at any of
them.  The reader checks lengths and digests; after a failed check it looks
for the next place where a valid member or record begins, also inside what a
member holds, goes on from there and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

#: An archive file holds about this many bytes of payload, more only for a larger single page.
FILE_BYTES = 32 << 20
#: Written between members; unpacks to nothing, so the whole file stays one valid gzip file.
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_DATE = "2000-01-01T00:00:00Z"

RECORDS = (
    "archive string, offset bigint, length bigint, gap string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)


def sha1_label(data: bytes) -> str:
    """Digest as WARC headers show it: upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row of ``pages`` to compressed archives in the new folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``, stored as UTF-8 (null:
    empty).  Of rows with equal payloads of at least ``min_revisit_bytes``,
    the one with the smallest ``page_id`` is stored in full as a ``response``;
    the others become ``revisit`` records that refer to it.  A null url is
    replaced by a name made of the id.  An empty table gives no record.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url"), payload.alias("html"))
    keys = stored(pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")), "warc_payloads")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    # Only ids and digests meet here; a payload shared by very many pages is split by the adaptive join.
    revisits = (
        keys.where(F.col("size") >= min_revisit_bytes).join(first, "digest")
        .where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    )
    files = int((keys.agg(F.sum("size")).first()[0] or 0) // file_bytes) + 1
    # Both sides are dealt as the files need them, so the pages are shuffled once.
    deal = (max(files, _tasks(pages.sparkSession)), "page_id", "digest")
    records = (
        pages.withColumn("digest", F.sha1("html")).repartition(*deal).join(revisits.repartition(*deal), ["page_id", "digest"], "left")
        .select("page_id", "url", "refers_to", "html").mapInArrow(_members, "member binary")
    )
    # The text writer puts the bytes of each row and a separator into one file per task, on any file system.
    records.select(F.col("member").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", _EMPTY_MEMBER.decode("latin-1")
    ).text(path)


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def page_uri(page_id: int) -> str:
    return f"urn:page:{page_id}"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page_id, url, refers_to, html in zip(*(column.to_pylist() for column in batch.columns)):
            out.append(gzip_member(record(page_id, url, html.encode(), refers_to)))
            if sum(map(len, out[-64:])) > FILE_BYTES or len(out) == 1024:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])
                out = []
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record: the page as an HTTP response, or a reference to the page that has the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else page_uri(page_id)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{page_uri(page_id)}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{sha1_label(payload)}",
        f"WARC-Block-Digest: sha1:{sha1_label(block)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{page_uri(refers_to)}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in the folder ``path``, compressed or plain, and the gaps between them.

    A row is a record (``gap`` is null) or a run of unreadable bytes (``gap``
    tells which check failed, and all record columns are null).  ``offset``
    and ``length`` count bytes of the file.  Without ``payloads`` the payloads
    are checked but not returned.  An archive is read by one task.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for found in salvage(content.as_buffer().to_pybytes()):
                    rows.append(found.row(archive, payloads))
                    size += found.length if payloads else 0
                    if len(rows) == 4096 or size > FILE_BYTES // 4:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(scan, RECORDS)


_KINDS = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(_KINDS)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, _KINDS)], [name.split()[0] for name in RECORDS.split(", ")]
    )


@dataclass
class Found:
    """A record of an archive, or a gap."""

    offset: int
    length: int
    gap: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None

    def row(self, archive: str, payloads: bool) -> tuple:
        if self.gap:
            return archive, self.offset, self.length, self.gap, *[None] * 7
        get = self.headers.get
        digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None
        size = int(get("x-payload-length") or len(self.payload))
        uri = lambda name: (get(name) or "").strip("<>") or None
        return (
            archive, self.offset, self.length, None, uri("warc-record-id"), get("warc-type"), get("warc-target-uri"),
            uri("warc-refers-to"), digest, size, self.payload if payloads else None,
        )


class Damaged(ValueError):
    """A check of a record failed."""


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive in order; what lies between them is reported as gaps.

    Records and gaps inside a compressed member have the member's place in the
    file.  If the member itself is damaged or cut off, the records before the
    damage are returned with length 0, and the gap begins where the member does.
    """
    at, lost_from, reason = 0, None, ""
    while at < len(data):
        found, end, problem = _member(data, at) if data[at:at + 2] == b"\x1f\x8b" else _plain(data, at)
        if lost_from is not None and (found or not problem):
            yield Found(lost_from, at - lost_from, reason)
            lost_from = None
        yield from found
        if problem:
            if lost_from is None:
                lost_from, reason = at, problem
            end = _next_start(data, at + 1)
        at = end
    if lost_from is not None:
        yield Found(lost_from, len(data) - lost_from, reason)


def _next_start(data: bytes, at: int) -> int:
    starts = [match.start() for match in (_MEMBER.search(data, at), _VERSION.search(data, at)) if match]
    return min(starts, default=len(data))


def _plain(data: bytes, at: int) -> tuple[list[Found], int, str]:
    """The uncompressed record at ``at``, where it ends, and what is wrong with it, if anything."""
    try:
        found = _record(data, at)
    except Damaged as error:
        return [], at, str(error)
    return [found], at + found.length, ""


def _member(data: bytes, at: int) -> tuple[list[Found], int, str]:
    """The records and gaps in the gzip member at ``at``, where it ends, and what is wrong with the member itself."""
    try:
        text, end = _unpack(data, at, 1 << 16)
    except zlib.error:
        text, end = _unpack_start(data, at), 0
        problem = "compressed member is damaged"
    else:
        problem = "" if end else "compressed member is cut off"
    found = list(_records(text, at, end - at if end else 0))
    return [own for own in found if not (problem and own.gap)], end, problem


def _unpack(data: bytes, at: int, step: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; the end is 0 if the data end before it."""
    unpack, pieces = zlib.decompressobj(31), []
    while not unpack.eof and at < len(data):
        pieces.append(unpack.decompress(data[at:at + step]))
        at += step
    return b"".join(pieces), min(at, len(data)) - len(unpack.unused_data) if unpack.eof else 0


def _unpack_start(data: bytes, at: int) -> bytes:
    """What a damaged member holds before the damage, taken in small steps."""
    unpack, pieces = zlib.decompressobj(31), []
    try:
        for start in range(at, len(data), 64):
            pieces.append(unpack.decompress(data[start:start + 64]))
    except zlib.error:
        pass
    return b"".join(pieces)


def _records(text: bytes, offset: int, length: int) -> Iterator[Found]:
    """The records in one member's content; after a damaged one, the search goes on at the next version line."""
    at, reason = 0, None
    while at < len(text):
        try:
            found = _record(text, at)
        except Damaged as error:
            reason = reason or str(error)
            following = _VERSION.search(text, at + 1)
            at = following.start() if following else len(text)
            continue
        if reason:
            yield Found(offset, length, reason)
            reason = None
        yield Found(offset, length, None, found.headers, found.payload)
        at += found.length
    if reason:
        yield Found(offset, length, reason)


def _record(text: bytes, at: int) -> Found:
    version = _VERSION.match(text, at)
    head_end = text.find(b"\r\n\r\n", at)
    if not version or head_end < 0:
        raise Damaged("no record header")
    headers = {}
    for line in text[version.end():head_end].split(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise Damaged("header line without a name")
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise Damaged("no content length")
    start, end = head_end + 4, head_end + 4 + int(size)
    if text[end:end + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    block = text[start:end]
    _check(headers.get("warc-block-digest"), block, "block digest differs")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    if headers.get("warc-type") != "revisit":
        _check(headers.get("warc-payload-digest"), payload, "payload digest differs")
    return Found(at, end + 4 - at, None, headers, payload)


def _check(digest: str | None, data: bytes, message: str) -> None:
    if digest and digest.startswith("sha1:") and digest[5:] != sha1_label(data):
        raise Damaged(message)
