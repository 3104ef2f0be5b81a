"""Writing and reading web archives.

An archive is a file of WARC records, each compressed as a gzip member of its own,
so damage to one leaves the others readable.  The reader checks each record; where
one is damaged it goes on at the next version line whose record holds and reports
the bytes in between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.output import job_folder
from .tables import keep, read

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
LEAST_REVISIT = 0
#: One archive file holds at most this many records; a file is read as a whole.
FILE_RECORDS = 2_000
#: A file takes no further record once it has this many compressed bytes.
FILE_BYTES = 16 << 20
#: A gzip member without content, which ends each file.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16
_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)[ \t]*\r$")
RECORD_SCHEMA = "file string, at long, size long, problem string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int) -> str:
    return f"urn:page:{page_id}"


def record_bytes(page_id: int, url: str | None, payload: bytes | None, digest: str, refers_to: int | None, length: int) -> bytes:
    """One record without its end mark; a revisit has no payload of its own."""
    body = b"" if refers_to is not None else payload or b""
    kind = "response" if refers_to is None else "revisit"
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{_page_uri(page_id)}:{digest}")
    # A line break inside a URL would end its header.
    target = re.sub(r"[\r\n]", "", url or "")
    lines = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:uuid:{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}",
        f"WARC-Page: <{_page_uri(page_id)}>",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {length}",
        f"WARC-Block-Digest: sha1:{payload_digest(body)}",
        "Content-Type: text/html",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines.insert(1, f"WARC-Refers-To: <{_page_uri(refers_to)}>")
        lines.insert(1, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + body


def _parse(data: bytes, at: int) -> tuple[dict | None, int, str]:
    """The record at a place, where it ends, and what is wrong with it."""
    if not data.startswith(b"WARC/1.", at):
        return None, at, "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return None, at, "header without end"
    length = _LENGTH.search(data, at, head + 2)
    if not length:
        return None, at, "no length"
    start = head + 4
    end = start + int(length[1])
    if data[end : end + 4] != RECORD_END.encode():
        return None, at, "no end mark where the length says"
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*([^\r\n]*)", data[at:head].decode("utf-8", "replace")))
    body = data[start:end]
    if fields.get("WARC-Block-Digest", "") != f"sha1:{payload_digest(body)}":
        return None, at, "digest differs"
    return fields | {"body": body}, end + 4, ""


def salvage(data: bytes) -> Iterator[tuple[int, int, str, dict | None]]:
    """``(place, size, problem, fields)`` of each record, and of each gap that holds no valid one."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        fields, end, wrong = _parse(data, at)
        if fields is not None:
            if gap is not None:
                yield gap, at - gap, problem, None
                gap = None
            yield at, end - at, "", fields
            at = end
            continue
        if gap is None:
            gap, problem = at, wrong
        following = data.find(b"WARC/1.", at + 1)
        at = len(data) if following < 0 else following
    if gap is not None:
        yield gap, len(data) - gap, problem, None


def unpack(data: bytes) -> tuple[bytes, list[tuple[int, int]]]:
    """Content of a file, gzip or plain, and the compressed stretches that were lost.

    After a damaged gzip member, reading goes on at the next one that begins,
    even if the damaged one seemed to reach further.
    """
    # The first bytes may be damaged too: a plain file shows a version line before any member.
    member, record = data.find(b"\x1f\x8b\x08"), data.find(b"WARC/1.")
    if member < 0 or 0 <= record < member:
        return data, []
    out, lost, at = [], [], 0
    while at < len(data):
        member, place = zlib.decompressobj(31), at
        try:
            while not member.eof and place < len(data):
                out.append(member.decompress(data[place : place + CHUNK]))
                place += CHUNK
            if not member.eof:
                raise zlib.error("member without end")
            at = min(place, len(data)) - len(member.unused_data)
        except zlib.error:
            following = data.find(b"\x1f\x8b\x08", at + 1)
            following = len(data) if following < 0 else following
            start = place if place < following else at
            lost.append((start, following - start))
            at = following
    return b"".join(out), lost


def write_archives(pages: DataFrame, path: str, file_records: int = FILE_RECORDS) -> None:
    """Write ``page_id, url, html`` rows as archives below a folder.

    Of equal payloads, that of the smallest page is stored; others refer to it.
    A null payload counts as empty.  Every row gets its record.  The files are
    gzip files, though Spark names them ``.txt``.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.sha1(html)
    digests = keep(pages.select("page_id", digest.alias("digest"), F.octet_length(html).alias("length")), "payloads")
    copies = digests.where(F.col("length") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Kept first, so that the join can split a payload that very many pages share.
    copies = keep(copies.where("n > 1"), "shared-payloads")
    copies = digests.join(copies, "digest").where("page_id > first").select("page_id", "first").distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["file"])

        for batch in batches:
            for page_id, url, payload, first in zip(*[column.to_pylist() for column in batch.columns]):
                record = record_bytes(page_id, url, payload, payload_digest(payload), first, len(payload))
                members.append(gzip.compress(record + RECORD_END.encode(), 6, mtime=0))
                size += len(members[-1])
                if len(members) >= file_records or size >= FILE_BYTES:
                    yield file()
                    members, size = [], 0
        if members:
            yield file()

    joined = pages.select("page_id", "url", html.alias("html")).join(copies, "page_id", "left")
    written = joined.select("page_id", "url", "html", "first").mapInArrow(records, "file binary")
    # Each row is one file.  The text writer puts its separator, taken byte by byte, behind it.
    written.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("compression", "none").text(path)


def _number(name: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)", name or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record below a folder, and every damaged stretch with ``problem`` set.

    ``file, at, size`` say where it stands in the unpacked file.  A payload is null in revisits and gaps.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                data, lost = unpack(content.as_py())
                damaged = [(at, size, "compressed bytes lost", None) for at, size in lost]
                for at, size, problem, fields in chain(salvage(data), damaged):
                    f = fields or {}
                    stored = f.get("WARC-Type") == "response" and with_payload
                    rows.append(
                        {
                            "file": file,
                            "at": at,
                            "size": size,
                            "problem": problem or None,
                            "page_id": _number(f.get("WARC-Page")),
                            "url": f.get("WARC-Target-URI"),
                            "payload_bytes": int(f["WARC-Payload-Length"]) if f else None,
                            "payload_digest": f.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                            "record_type": f.get("WARC-Type"),
                            "refers_to": _number(f.get("WARC-Refers-To")),
                            "payload": f["body"] if stored else None,
                        }
                    )
                kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
                fields = [pa.field(n, kinds[k]) for n, k in (c.split() for c in RECORD_SCHEMA.split(", "))]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` and list what the archives hold.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``, one row per page.
    """
    path = job_folder(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    records = read_archives(spark, path, with_payload=False).where("problem is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
