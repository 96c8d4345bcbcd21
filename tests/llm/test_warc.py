import base64
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import warc
from quarry.llm.jobs import archive_pages

DATE = "2024-01-01T00:00:00Z"


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        body = (html or "").encode()
        if len(body) >= 100 and page_id is not None:
            first[body] = min(page_id, first.get(body, page_id))
    out = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        origin = first.get(body)
        revisit = None not in (origin, page_id) and page_id != origin
        out.append((page_id, len(body), hashlib.sha256(body).hexdigest(),
                    "revisit" if revisit else "response", origin if revisit else None))
    return sorted(out, key=repr)


def test_pages_come_back_from_the_archives(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    want = expected([(r.page_id, r.url, r.html) for r in pages.collect()])
    assert sorted(map(tuple, archive_pages(pages).collect()), key=repr) == want


def test_odd_pages(spark, monkeypatch):
    long = "é\r\n\r\n" * 100_000
    rows = [(5, "http://a/\r\nx", long), (2, None, long), (9, "u", long), (None, "u", long), (3, "u", None),
            (4, "u", ""), (7, "u", "x" * 99), (8, "u", "x" * 99), (8, "u", "x" * 99), (2, None, long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert sorted(map(tuple, archive_pages(pages).collect()), key=repr) == expected(rows)
    assert archive_pages(pages.limit(0)).count() == 0
    archives = warc.write_archives(pages)
    payloads = [r.payload for r in warc.read_archives(archives).where("page_id = 2").collect()]
    assert [bytes(p) for p in payloads] == [long.encode()] * 2


def test_every_record_is_a_gzip_member_and_damage_is_noticed():
    payload = b"<p>made up for the test</p>" * 50
    digest = hashlib.sha256(payload).hexdigest()
    one = warc.record(1, "http://a/", payload, digest, DATE)
    member = zlib.decompressobj(31)
    assert member.decompress(one + one).endswith(payload + b"\r\n\r\n") and member.unused_data == one
    assert [r["payload"] for r in warc.read_records(io.BytesIO(one + one))] == [payload] * 2
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(warc.record(1, None, payload + b"!", digest, DATE))))
    with pytest.raises(ValueError, match="within a record"):
        list(warc.read_records(io.BytesIO(one + one[:200])))


def written(kind, block, **fields):
    """A record as another tool might write it, made up for the test."""
    fields = {"Content-Length": len(block)} | {k.replace("_", "-"): v for k, v in fields.items()}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\n{head}\r\n".encode() + block + b"\r\n\r\n")


def test_archives_of_other_tools(spark, tmp_path):
    body = b"<p>caf\xe9</p>"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = {"Content_Type": "application/http; msgtype=response"}
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\n<p>c\r\n7;x\r\naf\xe9</p>\r\n0\r\n\r\n"
    records = [
        (written("warcinfo", b"software: x\r\nformat: y\r\n", Content_Type="application/warc-fields"),
         b"software: x\r\nformat: y\r\n"),
        (written("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", Content_Type="application/http; msgtype=request"),
         b""),
        (written("response", b"HTTP/1.1 200 OK\r\nServer: z\r\n\r\n" + body, WARC_Payload_Digest=sha1, **http), body),
        (written("response", b"HTTP/1.1 200 OK\r\n\r\n" + body, **http), body),
        (written("response", b"HTTP/1.1 200 OK", **http), b""),
        (written("response", chunked, WARC_Payload_Digest=sha1, **http), body),
        (written("resource", body, WARC_Block_Digest=sha1), body),
        (written("metadata", b""), b""),
        (written("revisit", b"", WARC_Payload_Digest=sha1), None),
    ]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(b"".join(data for data, _ in records))
    found = warc.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r.payload and bytes(r.payload) for r in found] == [payload for _, payload in records]
    assert found[-1].payload_digest == sha1 and found[-1].payload_bytes is None


@pytest.mark.parametrize("fields", [
    {"Content_Length": -5}, {"Content_Length": "x"}, {"Content_Length": 2}, {"Content_Length": 50},
    {"WARC_Payload_Digest": "sha1:" + "A" * 32}, {"WARC_Block_Digest": "md5:00"}])
def test_broken_records_raise_an_error(fields):
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(written("resource", b"made up", **fields))))


def test_record_ids_and_reading_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    pages = spark.range(50).selectExpr("if(id < 9, null, id % 20) page_id", "'u' url", "repeat('made up ', 20) html")
    archives = warc.write_archives(pages)
    assert archives.count() == 50
    found = warc.read_archives(archives).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.record_id for r in found}) == 50
    assert len({r.task for r in found}) > 40
