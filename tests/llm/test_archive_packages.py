"""Packages with several archives, other tools' indexes and ZIP64 records.

All pages are made up for the tests.
"""

import gzip
import hashlib
import json
import zipfile

from pyspark.sql import functions as F

from jobscope.llm import warc_archives

PAGES = "page_id bigint, url string, html string"


def record(url, html, kind="response"):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + html
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:00000000-0000-4000-8000-000000000123>\r\nWARC-Target-URI: {url}\r\n"
    return f"{head}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n"


def test_packages_of_other_tools(spark, scratch):
    """Two archives, one of them not compressed, with gaps between the indexed records."""
    path, lines, expected = f"{scratch}/other.wacz", [], {}
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for name, pack in (("one.warc.gz", gzip.compress), ("two.warc", bytes)):
            data = b""
            for n in range(6):
                url, html = f"https://www.site.example/{name}/{n}", f"<p>{name} {n}".encode() * 50
                packed = pack(record(url, html))
                if n != 3:  # a record that no index names
                    entry = {"url": url, "offset": str(len(data)), "length": str(len(packed)), "filename": name}
                    lines.append(f"example,site)/{name}/{n} 20240102030405 {json.dumps(entry)}")
                    expected[url] = html
                data += packed
            package.writestr(f"archive/{name}", data)
        index = "\n".join(['!meta 0 {"format": "cdxj"}', *sorted(lines, reverse=True)]).encode()
        package.writestr("indexes/index.cdx.gz", gzip.compress(index[:300]) + gzip.compress(index[300:]))
        package.writestr("indexes/again.cdxj", index, zipfile.ZIP_DEFLATED)
        package.writestr("datapackage.json", "{}")
    rows = warc_archives.read_packages(spark.createDataFrame([(path,)], "package string")).collect()
    assert {r.url: bytes(r.payload) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.page_id is None and r.payload_digest == hashlib.sha1(r.payload).hexdigest() for r in rows)


def test_written_indexes_are_sorted_and_searchable(spark, scratch):
    rows = [(1, "https://www.b.example/x?q=1", "b"), (2, "https://a.example", "a"), (3, None, None)]
    (package,) = warc_archives.write_packages(spark.createDataFrame(rows, PAGES).coalesce(1), scratch).collect()
    with zipfile.ZipFile(package.package) as file:
        lines = file.read("indexes/index.cdxj").decode().splitlines()
        data = file.read("archive/data.warc.gz")
    assert [line.split(" ")[:2] for line in lines] == [[key, "19700101000000"] for key in ("about:blank", "example,a)/", "example,b)/x?q=1")]
    entry = json.loads(lines[1].split(" ", 2)[2])
    at = int(entry["offset"])
    assert gzip.decompress(data[at : at + int(entry["length"])]).endswith(b"\r\n\r\na\r\n\r\n")


def test_ranges_repeated_rows_and_empty_tables(spark, scratch, monkeypatch):
    long = "long text " * 200
    rows = [(1, "u", long), (1, "u", long), (None, "u", long), (None, None, None), (2, "v", "short"), (2, "v", "short")]
    table = spark.createDataFrame(rows, PAGES).withColumn("digest", F.lit("clashing"))
    packages = warc_archives.write_packages(table.coalesce(1), scratch)
    monkeypatch.setattr(warc_archives, "RANGE_BYTES", 300)
    assert warc_archives.record_ranges(packages).count() > 1
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in warc_archives.read_packages(packages).collect())
    assert found == [(0, "response", 0, 0), (0, "revisit", 1, 2000), *[(1, "response", 0, 2000)] * 2, *[(2, "response", 0, 5)] * 2]
    assert warc_archives.read_packages(warc_archives.write_packages(table.limit(0), scratch)).count() == 0


def test_zip64_directories(scratch, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch}/wide.zip"
    with zipfile.ZipFile(path, "w") as package:
        for name in ("a", "b", "c"):
            package.writestr(name, name * 500)
    system, name = warc_archives._open_system(path)
    with system.open_input_file(name) as file:
        members = warc_archives.list_members(file)
        assert {n: file.read_at(m.size, m.start) for n, m in members.items()} == {n: n.encode() * 500 for n in "abc"}
