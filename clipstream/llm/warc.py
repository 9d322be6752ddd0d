"""Web archives (WARC 1.1): writing pages to them and reading them back in order.

Every record is a gzip member of its own.  A payload that several pages share is stored
once, with the smallest page id; the others are revisit records that refer to it.  The
reader decompresses one member after the other, in pieces, takes the record's length
from its header and checks its digests; it never holds more than one record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.llm.shared import staged, work_folder

#: Of an identical payload; defined by the WARC standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1_000_000_000
_ID = "urn:page:"
_PIECE = 1 << 16


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit that names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join(c if c > ' ' else '%%%02X' % ord(c) for c in url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member."""
    member, out, rest = zlib.decompressobj(31), [], stream.read(_PIECE)
    while rest:
        out.append(member.decompress(rest))
        rest = member.unused_data
        if member.eof:
            yield b"".join(out)
            member, out = zlib.decompressobj(31), []
        rest = rest or stream.read(_PIECE)
    if out:
        raise ValueError("the archive ends inside a record")


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's headers, the HTTP headers in it, and its payload (of a revisit: none).

    Raises ValueError where a record is cut off, or its length or a digest is wrong.
    """
    for content in _members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = _headers(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']}: wrong length")
        http, _, payload = block.partition(b"\r\n\r\n")
        checked = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] == "response")
        if any(headers[name] != f"sha1:{_digest(data)}" for name, data in checked):
            raise ValueError(f"{headers['warc-record-id']}: wrong digest")
        yield headers, _headers(http), payload


def write_archives(pages: DataFrame, folder: str, date: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write the pages to archives in ``folder``; returns the table of the archives (path, records).

    ``folder`` is a path or URI that all executors reach.  Payloads under ``least_bytes``
    are always stored.  A null payload is an empty one.  A row with a null id is stored as
    a response and never referred to.  A task that runs twice leaves files that the
    returned table does not name.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    firsts = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    linked = rows.join(firsts, "digest", "left").select("id", "url", "payload", F.when((F.col("first") < F.col("id")) & (F.length("payload") >= least_bytes), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, n, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, data, refers_to in zip(*(batch.column(i) for i in range(4))):
                if out is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                member = record(page_id.as_py(), url.as_py(), data.as_py(), refers_to.as_py(), date)
                out.write(member)
                n, size = n + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    return staged(linked.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in column ``path``, each archive read in order by one task.

    Columns: page_id, url, payload_bytes and payload_digest (of the full payload, for
    revisits too), record_type, refers_to and, if asked for, payload (null for revisits).
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())] + [("payload", pa.binary())] * payloads

    def number(urn: str | None) -> int | None:
        found = (urn or "").strip("<>").removeprefix(_ID)
        return int(found) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for headers, http, payload in read_records(stream):
                        kind = headers["warc-type"]
                        rows.append((number(headers["warc-record-id"]), headers["warc-target-uri"], int(http["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:"), kind, number(headers.get("warc-refers-to")), payload if kind == "response" else None))
                        size += len(payload) if payloads else 200
                        if size > 16_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    # With a number of its own, Spark does not merge these few bytes into one task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archive(pages: DataFrame, date: str, **options) -> DataFrame:
    """Write the pages to archives in a new shared folder and read their records back, without payloads."""
    return read_archives(write_archives(pages, work_folder(pages, "warc"), date, **options), payloads=False)
