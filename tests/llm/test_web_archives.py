from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest

from nordlys.llm import web_archives as wa

PAGES = "page_id bigint, url string, html string, fp string"


def expected(rows):
    """Page, length, digest, type and reference of every row, one by one."""
    first, out = {}, []
    for page_id, _, html, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        known = digest in first
        out.append((page_id, len(data), digest, "revisit" if known else "response", first.get(digest)))
        first.setdefault(digest, page_id)
    return out


def test_pages_come_back_from_packages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wa, "RANGE_BYTES", 500)
    rows = [(i, f"http://h/{i} ü\r\nX: y", f"<p>{i % 7} \r\n\r\n é</p>" * (i % 7 * 50), "x") for i in range(60)]
    rows += [(100, None, None, None), (101, "", "", None), (5, "http://again", rows[5][2], "x"),
             (None, "http://none", "only here", None), (None, "http://none", rows[3][2], None),
             (102, "http://long", "long " * 300_000, None)]
    packages = wa.write_packages(wa.page_records(spark.createDataFrame(rows, PAGES)), f"file://{tmp_path}")
    got = wa.read_packages(packages).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, expected(rows)))
    payloads = {r["payload_digest"]: bytes(r["payload"]) for r in got if r["record_type"] == "response"}
    assert set(payloads.values()) == {(r[2] or "").encode() for r in rows}


def test_package_of_another_writer(spark, tmp_path):
    """Two archive members with an ordinary index each, packed or not, and one without."""
    def record(n, kind="response", body=b"hello"):
        block = b"HTTP/1.1 200 OK\r\ncontent-length: %d\r\n\r\n" % len(body) + body
        if kind == "warcinfo":
            block = b"software: x"
        http = "" if kind == "warcinfo" else "Content-Type: application/http; msgtype=response\r\n"
        return gzip.compress((f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{n}>\r\n{http}"
                              f"WARC-Target-URI: http://h/{n}\r\nContent-Length: {len(block)}\r\n\r\n").encode()
                             + block + b"\r\n\r\n")

    with zipfile.ZipFile(f"{tmp_path}/other.wacz", "w") as package:
        for name, numbers, method in (("a", range(3), zipfile.ZIP_DEFLATED), ("b", range(3, 6), zipfile.ZIP_STORED)):
            data, lines = b"", []
            for n in numbers:
                one = record(n)
                lines.append(f'h)/{n} 20240101000000 {{"filename": "{name}.warc.gz", "offset": "{len(data)}", "length": "{len(one)}"}}')
                data += one
            package.writestr(f"archive/{name}.warc.gz", data)
            package.writestr(f"indexes/{name}.cdxj", "\n".join(reversed(lines)), method)
        package.writestr("archive/rest.warc.gz", record(6, "warcinfo") + record(7))
        package.writestr("datapackage.json", "{}")
    size = (tmp_path / "other.wacz").stat().st_size
    packages = spark.createDataFrame([(f"file://{tmp_path}/other.wacz", size)], "package string, size bigint")
    got = wa.read_packages(packages).collect()
    assert sorted(r["url"] for r in got) == [f"http://h/{n}" for n in range(8)]
    assert all(bytes(r["payload"]) == b"hello" and r["payload_bytes"] == 5 for r in got if r["record_type"] == "response")
    assert {r["page_id"] for r in got} == {None}


def test_stores_by_sparks_names():
    assert wa.store_uri("s3a://bucket/x") == wa.store_uri("s3n://bucket/x") == "s3://bucket/x"
    assert wa.store_uri("hdfs://host/x") == "hdfs://host/x" and wa.store_uri("/x") == "/x"


def test_no_pages(spark, tmp_path):
    none = wa.page_records(spark.createDataFrame([], PAGES))
    assert wa.read_packages(wa.write_packages(none, f"file://{tmp_path}")).collect() == []


@pytest.mark.parametrize("wide", [False, True])
def test_directory_agrees_with_the_zip_library(tmp_path, monkeypatch, wide):
    if wide:  # makes the library write ZIP64 records for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("ä/first", b"x" * 100)
        package.writestr("packed", b"y" * 100, zipfile.ZIP_DEFLATED)
        package.writestr("last", b"z" * 30)
        package.comment = b"PK a comment"
    size = len(data.getvalue())
    members = wa.zip_members(data, size)
    assert list(members) == ["ä/first", "packed", "last"]
    last = members["last"]
    assert wa._read(data, wa.stored_start(data, last), last.size) == b"z" * 30
    with pytest.raises(ValueError, match="compressed"):
        wa.stored_start(data, members["packed"])


def test_damage_is_noticed():
    page = {"page_id": 1, "copy": 0, "url": "u", "html": "text", "size": 4, "first_id": None,
            "digest": hashlib.sha1(b"other").hexdigest()}
    with pytest.raises(ValueError, match="damaged"):
        wa.read_record(next(wa.split_records(wa.warc_record(page))))
    with pytest.raises(ValueError, match="directory"):
        wa.zip_members(io.BytesIO(b"no package"), 10)
