"""WARC archives: write crawled pages as records and read archives back record by record.

Every record is one gzip member.  The reader inflates a file piece by piece, frames records by their
content length and verifies payload digests, so it holds one record at a time, whatever the size of
the archive.  Repeated payloads are stored once: later records are revisits that name the first.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import prepare_tasks, small
from ledgerline.session import stored
from ledgerline.sources.fs import qualify

# Shorter payloads are always stored: a revisit record would not be smaller.
LEAST_REVISIT_BYTES = 100
# Repeated payloads whose digests may be broadcast (some 100 bytes each).
BROADCAST_DIGESTS = 200_000
READ_BYTES = 1 << 16

RECORD_ID = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]      # field names in lower case
    http: dict[str, str]         # of the archived response; empty for other records
    payload: bytes
    intact: bool                 # the payload has the stated digest (true for records without payload)


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of any path or URI, and the path within it; works inside tasks."""
    path = qualify(path)
    return (arrow_fs.LocalFileSystem(), path) if path.startswith("/") else arrow_fs.FileSystem.from_uri(path)


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, first, when: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of page ``first`` if that is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    target = re.sub(r"[\r\n]", "", url or "")
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<{RECORD_ID}{page_id}>"),
              ("WARC-Date", when), *([("WARC-Target-URI", target)] if target else []),
              ("WARC-Payload-Digest", f"sha256:{digest}"),
              *([("WARC-Refers-To", f"<{RECORD_ID}{first}>"), ("WARC-Profile", IDENTICAL)] if first is not None else []),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn."""
    rest = stream.read(READ_BYTES)

    def pieces(unpacker) -> Iterator[bytes]:
        nonlocal rest
        while not unpacker.eof:
            if not rest:
                raise EOFError("the archive ends within a record")
            piece = unpacker.decompress(rest, READ_BYTES)
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail or stream.read(READ_BYTES)
            yield piece

    while rest:
        member = pieces(zlib.decompressobj(31))
        yield member
        for _ in member:  # what the caller has left unread
            pass
        rest = rest or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of a gzipped archive in order; raises ``ValueError`` or ``EOFError`` on broken framing."""
    for member in _members(stream):
        held = bytearray()
        while (end := held.find(b"\r\n\r\n")) < 0:
            piece = next(member, None)
            if piece is None:
                raise ValueError("a record without a complete header")
            held += piece
        headers, length = _fields(bytes(held[:end])), 0
        length = int(headers.get("content-length", -1))
        if length < 0:
            raise ValueError("a record without a content length")
        del held[: end + 4]
        for piece in member:
            held += piece
        if len(held) != length + 4 or held[length:] != b"\r\n\r\n":
            raise ValueError(f"a record of {len(held)} bytes states {length}")
        block, http = bytes(held[:length]), {}
        if headers.get("content-type", "").startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            http = _fields(top)
        stated = headers.get("warc-payload-digest", "")
        whole = headers.get("warc-type") != "revisit" and stated.startswith("sha256:")
        yield Record(headers, http, block, not whole or hashlib.sha256(block).hexdigest() == stated[7:])


def write_archives(pages: DataFrame, folder: str, *, when: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; one row (path, n_records) a file.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at least 100 bytes the
    least page_id is the response and the others are revisits of it.  A task that runs again writes
    another file; only files in the returned table are complete.
    """
    prepare_tasks(pages.sparkSession)
    moment = (when or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = stored(rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
                          .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                      "digests")
    marked = (rows.join(small(repeated, repeated.count(), BROADCAST_DIGESTS), "digest", "left")
                  .select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        path, n, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(path, compression=None)
            for column in zip(*(batch.column(i) for i in range(5))):
                page_id, url, data, digest, first = (x.as_py() for x in column)
                out.write(record_bytes(page_id, url, data, digest, first, moment))
                n += 1
        if out is not None:
            out.close()
            prefix = folder[: -len(root)] if folder.endswith(root) else ""
            yield pa.RecordBatch.from_pydict({"path": [prefix + path], "n_records": [n]})

    return stored(marked.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """One row a record of the files in ``archives.path``, each file read in one go by one task.

    ``payload_bytes`` is the length of the full payload, for revisits as the stored response header
    states it; ``payload`` is null for revisits.
    """
    prepare_tasks(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = file_system(path)
                with files.open_input_stream(inner, compression=None) as stream:
                    rows, size = [], 0
                    for r in read_records(stream):
                        revisit = r.headers["warc-type"] == "revisit"
                        rows.append({
                            "record_id": r.headers["warc-record-id"].strip("<>"), "record_type": r.headers["warc-type"],
                            "url": r.headers.get("warc-target-uri"), "refers_to": r.headers.get("warc-refers-to", "").strip("<>") or None,
                            "payload_digest": r.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                            "payload_bytes": int(r.http.get("content-length", 0)) if revisit else len(r.payload),
                            "intact": r.intact, "payload": None if revisit else r.payload})
                        size += len(r.payload)
                        if size > 1 << 23 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("intact", pa.bool_()), ("payload", pa.binary())])
    paths = archives.select("path")
    return paths.repartition(max(1, archives.count())).mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, payload_digest string, "
              "payload_bytes long, intact boolean, payload binary")
