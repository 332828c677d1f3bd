"""Web pages to WARC archives and back, a record at a time.

Archives are sequences of gzip members, one for each record. The reader goes
through a file once: it inflates piece by piece, takes the length of each block
from the record's Content-Length, and checks the digests that the record names.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.files import Writer, read_stream, write_files

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP, PIECE = 31, 1 << 18
#: Bytes after which a task begins a new archive.
ARCHIVE = 1 << 30


class DamagedArchive(ValueError):
    """A record is cut short, has no valid length, or doesn't match its digest."""


@dataclass
class Record:
    """One record: its named fields (lower case) and its block."""

    fields: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """The fields of the HTTP message in the block, and the payload after them."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head), payload


def digest(data: bytes) -> str:
    """SHA-1 as 32 upper-case base32 letters."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def record(fields: dict[str, str], block: bytes, level: int = 6) -> bytes:
    """A record as one gzip member."""
    own = fields | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in own.items()) + "\r\n"
    packed = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return packed.compress(head.encode() + block + b"\r\n\r\n") + packed.flush()


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order, each checked; memory holds one record.

    Raises :class:`DamagedArchive` at the first record that is incomplete or altered.
    """
    rest, inflate, held = b"", None, bytearray()
    fields, start, length = None, 0, 0
    while True:
        if not rest and not (rest := source.read(PIECE)):
            if inflate is not None:
                raise DamagedArchive("the archive ends inside a record")
            return
        inflate = inflate or zlib.decompressobj(GZIP)
        try:
            held += inflate.decompress(rest)
        except zlib.error as e:
            raise DamagedArchive(f"not a gzip member: {e}") from e
        rest = inflate.unused_data
        if fields is None and (end := held.find(b"\r\n\r\n")) >= 0:
            fields, start = _fields(bytes(held[:end])), end + 4
            if not held.startswith(b"WARC/") or not re.fullmatch(r"\d+", fields.get("content-length", "")):
                raise DamagedArchive("a record has no version or no length")
            length = int(fields["content-length"])
        if not inflate.eof:
            continue
        if fields is None or len(held) != start + length + 4 or not held.endswith(b"\r\n\r\n"):
            raise DamagedArchive("a record's length differs from its block")
        found = Record(fields, bytes(held[start:start + length]))
        if fields.get("warc-block-digest", "") != f"sha1:{digest(found.block)}":
            raise DamagedArchive(f"a block differs from its digest: {fields.get('warc-record-id')}")
        if fields.get("warc-type") == "response" and fields.get("warc-payload-digest") != f"sha1:{digest(found.http[1])}":
            raise DamagedArchive(f"a payload differs from its digest: {fields.get('warc-record-id')}")
        yield found
        inflate, held, fields = None, bytearray(), None


def _name(page: int | None) -> str:
    return f"<urn:x-page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each page and return the archives: file, records.

    Pages with equal payloads share one response, that of the largest id; the
    others become revisits, which name it and hold only its HTTP header. A null
    payload is empty. Rows that repeat the id of a response are responses too.
    Pages without an id are responses without a number, or revisits when one with an
    id has the same payload. A copied page may make up any share of the table:
    responses are chosen from partial maxima, and the join that tells copies of
    them is split where it is uneven.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, count = None, 0, 0
        for b in batches:
            for page, at, payload, n_bytes, sha1, first in zip(*(b.column(i).to_pylist() for i in range(6))):
                if out is None:
                    out, size, count = Writer(folder, ".warc.gz"), 0, 0
                payload = payload or b""
                target = urllib.parse.quote(at, safe="!#$%&'()*+,/:;=?@[]~") if at else _name(page)[1:-1]
                fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": _name(page), "WARC-Date": stamp,
                          "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
                          "Content-Type": "application/http;msgtype=response"}
                if first is not None:
                    fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _name(first)}
                header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
                data = record(fields, header.encode() + payload)
                out.write(data)
                size, count = size + len(data), count + 1
                if size >= ARCHIVE:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"file": out.uri, "records": count}])
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": out.uri, "records": count}])

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload")) \
        .withColumn("sha1", F.unhex(F.sha1("payload"))).withColumn("n_bytes", F.octet_length("payload").cast("long"))
    first = rows.groupBy("sha1", "n_bytes").agg(F.max("page").alias("first"))
    is_copy = ~F.col("page").eqNullSafe(F.col("first"))
    told = rows.join(first, ["sha1", "n_bytes"]).select(
        "page", "url", F.when(~is_copy, F.col("payload")).alias("payload"), "n_bytes", "sha1", F.when(is_copy, F.col("first")).alias("first"))
    return write_files(told, "warc", write, "file string, records long")


def read_archives(files: DataFrame) -> DataFrame:
    """A row for each record of the archives in column ``file``.

    page_id, url, record_type, refers_to, payload_bytes and payload_digest of
    the full payload, and the payload itself, which is null for a revisit. A
    damaged archive fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for b in batches:
            for file in b.column(0).to_pylist():
                rows, size = [], 0
                with read_stream(file) as source:
                    for r in read_records(source):
                        http, payload = r.http
                        kind = r.fields["warc-type"]
                        rows.append((_page(r.fields["warc-record-id"]), r.fields["warc-target-uri"], kind, _page(r.fields.get("warc-refers-to")),
                                     int(http["content-length"]), r.fields["warc-payload-digest"].removeprefix("sha1:"),
                                     payload if kind == "response" else None))
                        size += len(payload)
                        if size >= 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    n = files.count()
    return files.select("file").repartition(max(1, n)).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
