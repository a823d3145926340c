from __future__ import annotations

import gzip
import hashlib

import pytest

from cardwatch.llm import archives
from cardwatch.llm.tables import run_folder

FIELDS = {"1": "URL IP-address Archive-date Content-type Archive-length", "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, records):
    """A small made-up ARC file of (url, date, body)."""
    block = f"{version} 0 Example\n{FIELDS[version]}\n".encode()
    out = f"filedesc://x.arc 0.0.0.0 19990101000000 text/plain {len(block)}\n".encode() + block
    for url, date, body in records:
        middle = "200 - - 0 x.arc " if version == "2" else ""
        out += f"\n{url} 192.0.2.1 {date} text/html {middle}{len(body)}\n".encode() + body
    return out


def test_both_versions_convert_and_read_back(spark):
    long, latin = b"<p>" + b"a\r\n\r\nb" * 40, b"caf\xe9 \x00\xff" * 20
    head = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    files = [
        ("one.arc", arc("1", [("http://a/", "19990102030405", head + long), ("http://with space/", "19990102030406", latin), ("http://e/", "19990102030407", b"")])),
        ("two.arc", arc("2", [("http://b/", "19980102030405", head + long), ("http://s/", "19990102030405", b"short"), ("http://t/", "19990102030405", b"short")])),
        ("none.arc", arc("1", [])),
    ]
    path = run_folder(spark, "t")
    archives.convert_archives(spark.createDataFrame(files, "path string, content binary"), path)
    found = {r.url: r for r in archives.read_warc(spark, path).collect()}
    assert {u: r.type for u, r in found.items() if r.type == "revisit"} == {"http://a/": "revisit"}
    assert found["http://a/"].refers_to == found["http://b/"].id
    assert found["http://b/"].date == "1998-01-02T03:04:05Z"
    payloads = {"http://b/": long, "http://with space/": latin, "http://e/": b"", "http://s/": b"short", "http://t/": b"short"}
    for url, payload in payloads.items():
        assert bytes(found[url].payload) == payload
        assert found[url].declared_digest == hashlib.sha256(payload).hexdigest()
    assert found["http://a/"].declared_digest == found["http://b/"].declared_digest


def test_records_compressed_one_by_one_are_all_read(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{}>\r\nContent-Length: 4\r\n\r\nab\r\n\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i).encode()) for i in range(3)))
    (tmp_path / "b.warc").write_bytes(record.format(3).encode())
    found = archives.read_warc(spark, f"file://{tmp_path}").collect()
    assert sorted((r.id, bytes(r.payload)) for r in found) == [(str(i), b"ab\r\n") for i in range(4)]


def test_revisits_report_the_payload_they_refer_to(spark):
    page, other = b"<p>" + b"same" * 40, b"<p>other"
    head = "HTTP/1.1 200 OK\r\nX-Name: {}\r\n\r\n"
    captures = [(f"http://{n}/", f"1999010203040{k}", head.format(n).encode() + body) for k, (n, body) in enumerate([("b", page), ("a", page), ("c", other), ("", other)])]
    path = run_folder(spark, "t")
    archives.convert_archives(spark.createDataFrame([("x.arc", arc("1", captures))], "path string, content binary"), path)
    rows = {tuple(r) for r in archives.full_payloads(archives.read_warc(spark, path), archives.http_field("X-Name")).collect()}
    known, short = hashlib.sha256(page).hexdigest(), hashlib.sha256(other).hexdigest()
    assert rows == {
        ("b", 163, known, "response", None), ("a", 163, known, "revisit", "b"), ("c", 8, short, "response", None), (None, 8, short, "response", None),
    }


def test_damaged_files_are_named():
    with pytest.raises(ValueError, match="bad.arc"):
        list(archives.arc_records("bad.arc", b"hello"))
    with pytest.raises(ValueError, match="cut off"):
        list(archives.arc_records("x", arc("1", [("http://a/", "19990102030405", b"abc")])[:-1]))
