"""Web archives (WARC 1.1): one gzip member per record.

``write_archives`` stores a page as a ``response`` record, or as a ``revisit``
that names the page with the same payload.  ``read_archives`` reads these and
other tools' archives from start to end, one record in memory at a time: it
inflates piece by piece, takes each record's length from its header and checks
its digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import one_file_a_task, open_input, open_output, stored
from quarry.operators.joins import lookup_join
from quarry.session import fresh_dir

READ_BYTES = 1 << 16
ARCHIVE_BYTES = 256 << 20    # compressed size from which a new archive is begun
BROADCAST_LIMIT = 32 * 1024 * 1024
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")
HTTP_END = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
           refers_to: int | None = None, refers_to_url: str | None = None) -> bytes:
    """One compressed record with an id of its own.  The block is an HTTP
    response; a revisit has its headers only, which still tell the payload's
    length, and names the page it repeats.  Pages are named in ``Page-ID`` and
    ``Refers-To-Page-ID``, which other readers skip."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "Page-ID": page_id,
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To-Target-URI": refers_to_url, "WARC-Refers-To-Date": date,
                 "Refers-To-Page-ID": refers_to}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in head.items() if value is not None]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block
                           + b"\r\n\r\n") + packer.flush()


class _Inflated:
    """Bytes of a file of gzip members, inflated as they are asked for."""

    def __init__(self, file: BinaryIO):
        self.file, self.packed, self.ready = file, b"", bytearray()
        self.member = zlib.decompressobj(31)

    def more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, zlib.decompressobj(31)
        if not self.packed:
            self.packed = self.file.read(READ_BYTES)
            if not self.packed:  # what was held back for lack of room
                rest = self.member.decompress(b"", READ_BYTES)
                self.ready += rest
                return bool(rest)
        self.ready += self.member.decompress(self.packed, READ_BYTES)
        self.packed = b"" if self.member.eof else self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and including ``mark``, or None at the end."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self.more():
                if self.ready:
                    raise ValueError("archive ends within a record")
                return None
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise ValueError("archive ends within a record")
            piece = self.take(min(size, len(self.ready)))
            size -= len(piece)
            yield piece


def _headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name, after the first line; a line that
    begins with a space continues the one before it."""
    lines = re.sub(r"\r?\n[ \t]+", " ", data.decode("utf-8", "replace")).splitlines()[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]+", value) else None


def _agrees(digest: str, data: bytes) -> bool:
    """Whether ``algorithm:value``, in hex or base32, is the digest of
    ``data``.  Algorithms not known here are taken on trust."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        return True
    found = hashlib.new(name, data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, joined.  Some tools join it themselves and keep
    the header; such a body is returned as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            return b"".join(parts)
        if body[end:end + 2] != b"\r\n":
            break
        parts.append(body[size.end():end])
        at = end + 2
    return body


def _content(headers: dict[str, str], block: bytes) -> dict:
    """``payload``, ``payload_bytes`` and ``digest`` of a record."""
    http, body = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        end = HTTP_END.search(block)
        at = end.end() if end else len(block)
        http, body = _headers(block[:at]), block[at:]
    expected = headers.get("warc-payload-digest", "")
    if headers["warc-type"] == "revisit":
        return {"payload": None, "payload_bytes": _length(http), "digest": expected.removeprefix("sha256:") or None}
    payload = _unchunked(body) if "chunked" in http.get("transfer-encoding", "").lower() else body
    partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if not (partial or _agrees(expected, payload) or _agrees(expected, body)):
        raise ValueError(f"payload digest differs in record {headers.get('warc-record-id')}")
    return {"payload": payload, "payload_bytes": len(payload), "digest": hashlib.sha256(payload).hexdigest()}


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, whatever tool wrote it: each with
    its ``headers``, ``payload``, ``payload_bytes`` and ``digest``.

    The payload of an HTTP message is its body, that of other records the
    whole block.  A revisit has no payload; its length is null unless the
    stored HTTP headers tell it, and its digest is the one of its header.
    Otherwise ``digest`` is the payload's SHA-256.  A record without a type or
    a valid length, one that does not end where its length says, and one whose
    block or payload differs from a digest in its header raise an error.
    """
    source = _Inflated(file)
    while (head := source.until(b"\r\n\r\n")) is not None:
        headers = _headers(head)
        length = _length(headers)
        if not head.startswith(b"WARC/") or length is None or "warc-type" not in headers:
            raise ValueError(f"not a record header: {head[:200]!r}")
        block = b"".join(source.pieces(length))
        if b"".join(source.pieces(4)) != b"\r\n\r\n":
            raise ValueError("record does not end where its length says")
        if not _agrees(headers.get("warc-block-digest", ""), block):
            raise ValueError(f"block digest differs in record {headers.get('warc-record-id')}")
        yield {"headers": headers, **_content(headers, block)}


def _page(number: str | None) -> int | None:
    return int(number) if number else None


def write_archives(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return the
    archives' ``path`` and number of ``records``.

    Of pages with one payload of at least ``least_bytes`` the smallest
    ``page_id`` is the response that the others revisit; pages without an id
    and repeated rows of the response itself are responses.  A null html is an
    empty payload, and an empty table gives no archives.  Records are dated
    with the time of this call.  Archives of tasks that did not finish are not
    listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = fresh_dir(pages.sparkSession, "archives")
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("body")
    rows = (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), body)
            .select("*", F.sha2("body", 256).alias("digest")))
    first = stored(rows.where(F.octet_length("body") >= least_bytes).groupBy("digest")
                   .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"),
                        F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("digest", F.col("first.page_id").alias("first"),
                                          F.col("first.url").alias("first_url")), "repeated-payloads")
    rows = (lookup_join(rows, first, ["digest"], "left", BROADCAST_LIMIT)
            .select("page_id", "url", "body", "digest", F.lit(date),
                    F.when(F.col("page_id") > F.col("first"), F.col("first")), "first_url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, written, records = None, "", 0, 0
        for batch in batches:
            for number in range(batch.num_rows):
                if file is None:
                    path, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = open_output(path)
                data = record(*[column[number].as_py() for column in batch.columns])
                file.write(data)
                written, records = written + len(data), records + 1
                if written >= ARCHIVE_BYTES:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                    file = None
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives listed by ``path``, each archive read by a
    task of its own: ``record_id``, ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``.
    Page numbers are null in archives of other tools."""
    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with open_input(path) as file:
                    for found in read_records(file):
                        head = found["headers"]
                        rows.append({
                            "record_id": head.get("warc-record-id"), "page_id": _page(head.get("page-id")),
                            "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
                            "refers_to": _page(head.get("refers-to-page-id")), "payload_digest": found["digest"],
                            "payload_bytes": found["payload_bytes"], "payload": found["payload"]})
                        size += len(found["payload"] or b"")
                        if size >= 1 << 23 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return one_file_a_task(archives.select("path")).mapInArrow(
        read, "record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
              "payload_digest string, payload_bytes bigint, payload binary")
