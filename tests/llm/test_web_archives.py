"""Web archives: every payload comes back from its byte range; copies are stored once."""

from __future__ import annotations

import hashlib
import io
import zipfile

from tillroll.llm.web_archives import ARCHIVE, INDEX, members, read_packages, write_packages

PAGES = "page_id bigint, url string, html string, record_type string"
LONG = "<p>é😀</p>" * 40


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], PAGES)


def test_round_trip(spark, scratch):
    rows = [
        (5, "http://a.example/x y", LONG), (3, None, LONG), (9, "http://b.example/", LONG), (1, "http://a.example/1\r\n", "short"),
        (2, "http://a.example/2", "short"), (4, "http://a.example/4", None), (None, "http://a.example/5", LONG), (3, "again", LONG),
        (6, "http://a.example/6", "a\r\n\r\nb" * 50),
    ]
    packages = write_packages(pages(spark, rows), f"{scratch}/warc", package_bytes=300)
    assert packages.where("records > 0").count() >= 2  # rolled over by size
    got = sorted((r.asDict() for r in read_packages(packages).collect()), key=lambda r: (r["id"] or "", r["url"]))
    assert len(got) == len(rows)
    payloads = {str(i): (html or "").encode() for i, _, html in rows if i is not None} | {None: LONG.encode()}
    for record in got:
        payload = payloads[record["id"]]
        copy = payload == LONG.encode() and record["id"] != "3"
        assert record["record_type"] == ("revisit" if copy else "response")
        assert record["refers_to"] == ("3" if copy else None)
        assert record["payload"] == (None if copy else payload)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert read_packages(write_packages(pages(spark, []), f"{scratch}/none")).count() == 0


def test_packages_are_plain_zip_files(spark, scratch):
    packages = write_packages(pages(spark, [(1, "http://a.example/", LONG)]), f"{scratch}/warc").collect()
    with zipfile.ZipFile(packages[0]["path"]) as package:
        assert package.testzip() is None
        assert package.namelist() == [ARCHIVE, INDEX]


def test_members_of_zip64_directories(monkeypatch):
    # With the limits lowered, the library writes 64-bit fields into a small file.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first", b"a" * 50)
        package.writestr("packed", b"b" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("second", b"c" * 20)
        package.comment = b"note"
    data = file.getvalue()
    assert b"PK\x06\x06" in data
    found = members(lambda size, at: data[at : at + size], len(data))
    assert {n: data[m.start : m.start + m.length] for n, m in found.items()} == {"first": b"a" * 50, "second": b"c" * 20}
