"""Web archives in ZIP packages: write pages, read records back by range.

A package holds WARC files below ``archive/`` and CDXJ indexes of their records
below ``indexes/``.  Those written here have one of each: a WARC file with a
gzip member per record, and its index.  A reader finds them through the ZIP's
central directory, with the ZIP64 records of large packages, and then reads
single records straight out of the package: nothing is extracted.  Packages of
other tools are read alike, as long as their WARC files are stored as they are.

Files are opened through ``pyarrow.fs``, so any shared file system works that
it supports (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.joins import computed
from jobscope.session import fresh_job_folder, use_checkpoint_root
from jobscope.sources.tables import read_table

ARCHIVES, INDEXES = "archive/", "indexes/"
DATA, INDEX = "data.warc.gz", "index.cdxj"
#: Pages with equal payloads below this many bytes are all stored in full.
REVISIT_BYTES = 1000
#: Bytes of a package that one task reads at a time.
RANGE_BYTES = 4 << 20
_RECORD = "<urn:x-page:{}>"


def _open_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


# ---- Writing


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit that keeps the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = _RECORD.format(refers_to)
        return _record(headers, http)
    return _record(headers, http + payload)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _index_line(url: str | None, date: str, digest: str, offset: int, length: int, revisit: bool) -> str:
    """An index line: the URL with its host's parts turned round, the time, and where the record lies."""
    url = url or "about:blank"
    parts = re.match(r"[^:/?#]+://(?:www\.)?([^/?#]*)([^#]*)", url.lower())
    key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else url.lower()
    key = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02x}", key)
    entry = {"url": url, "mime": "warc/revisit" if revisit else "text/html", "status": "200", "digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"}
    entry |= {"length": str(length), "offset": str(offset), "filename": DATA}
    return f"{key} {re.sub('[^0-9]', '', date)[:14]} {json.dumps(entry)}"


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one package per task into ``folder``; returns their ``package`` paths.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty).  Of pages
    with equal payloads of at least :data:`REVISIT_BYTES`, the one with the
    largest id is stored and the others refer to it.  A repeated task writes
    another file; only the files that the result names count.  Repeated rows
    and rows without a ``page_id`` get records of their own, and a group without
    any id is stored in full.
    """
    use_checkpoint_root(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = pages.where(F.length("payload") >= REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("kept")), None).otherwise(F.col("kept")).alias("refers_to")
    joined = pages.join(computed(repeated), "digest", "left").select("page_id", "url", "payload", "digest", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, root = _open_system(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, offset = [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVES + DATA, "w", force_zip64=True) as data:
                while first is not None:
                    for row in zip(*first.columns):
                        page_id, url, payload, digest, refers_to = [value.as_py() for value in row]
                        packed = _gzip(_page_record(page_id, url, payload, digest, refers_to, date))
                        data.write(packed)
                        index.append(_index_line(url, date, digest, offset, len(packed), refers_to is not None))
                        offset += len(packed)
                    first = next((b for b in batches if b.num_rows), None)
            package.writestr(INDEXES + INDEX, "".join(f"{line}\n" for line in sorted(index)))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["package"])

    return joined.mapInArrow(write, "package string").checkpoint()


# ---- Reading


class Member(NamedTuple):
    """A file in a package: where its bytes lie and how they are packed."""

    start: int
    size: int
    method: int


def _wide_values(extra: bytes, values: list[int]) -> list[int]:
    """Replaces values of all ones by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def list_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        (wide_at,) = struct.unpack_from("<Q", tail, locator + 8)
        count, length, start = struct.unpack_from("<QQQ", file.read_at(56, wide_at), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, name, extra, comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        title = directory[at + 46 : at + 46 + name]
        packed, full, header = _zip64_order(directory[at + 46 + name : at + 46 + name + extra], packed, full, header)
        own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
        members[title.decode()] = Member(header + 30 + own_name + own_extra, packed, method)
        at += 46 + name + extra + comment
    return members


def _zip64_order(extra: bytes, packed: int, full: int, header: int) -> tuple[int, int, int]:
    """The extra field lists the full size before the packed one."""
    full, packed, header = _wide_values(extra, [full, packed, header])
    return packed, full, header


def _indexed_records(file: pa.NativeFile, members: dict[str, Member]) -> list[tuple[str, int, int]]:
    """WARC file, offset and length of every record that an index names, in order."""
    found = set()
    for name, member in members.items():
        if not name.startswith(INDEXES) or not re.search(r"\.cdxj?(\.gz)?$", name):
            continue
        lines = file.read_at(member.size, member.start)
        if member.method:
            lines = zlib.decompress(lines, -15)
        if name.endswith(".gz"):
            lines = gzip.decompress(lines)
        for line in lines.splitlines():
            if b"{" in line and not line.startswith(b"!"):
                entry = json.loads(line[line.index(b"{") :])
                found.add((ARCHIVES + entry["filename"].removeprefix(ARCHIVES), int(entry["offset"]), int(entry["length"])))
    return sorted(found)


def record_ranges(packages: DataFrame) -> DataFrame:
    """``package``, ``start`` and the ``lengths`` of neighbouring records, by index."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = _open_system(path)
                with system.open_input_file(name) as file:
                    members = list_members(file)
                    records = _indexed_records(file, members)
                starts, lengths, end = [], [], None
                for archive, offset, length in records:
                    if members[archive].method:
                        raise ValueError(f"{path}: {archive} must be stored, not compressed")
                    start = members[archive].start + offset
                    if start != end or sum_of >= RANGE_BYTES:
                        starts.append(start)
                        lengths.append([])
                        sum_of = 0
                    lengths[-1].append(length)
                    sum_of += length
                    end = start + length
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.list_(pa.int64()))], names=["package", "start", "lengths"])

    return packages.mapInArrow(ranges, "package string, start bigint, lengths array<bigint>")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (by lower-cased name) and block of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    return headers, rest[: int(headers["content-length"])]


def _page_of(reference: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?[0-9]+)>", reference or "")
    return int(found[1]) if found else None


def _row(headers: dict[str, str], block: bytes) -> tuple:
    """A record in the columns of :data:`_RECORDS`."""
    http, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    revisit = headers["warc-type"] == "revisit"
    if kind == "sha1":
        digest = digest.lower() if len(digest) == 40 else base64.b32decode(digest).hex()
    else:
        digest = None if revisit else hashlib.sha1(payload).hexdigest()
    stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    size = (int(stated[1]) if stated else None) if revisit else len(payload)
    page_id, refers_to = _page_of(headers.get("warc-record-id")), _page_of(headers.get("warc-refers-to"))
    return page_id, headers.get("warc-target-uri"), headers["warc-type"], refers_to, digest, size, None if revisit else payload


_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages that ``package`` names.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest``
    (SHA-1, hexadecimal) then describe the payload referred to, as far as the
    record tells.  ``page_id`` and ``refers_to`` are null for records of other
    tools.  Payloads are as transferred: a chunked or compressed one stays so.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for path, start, lengths in zip(*[c.to_pylist() for c in batch.columns]):
                system, name = _open_system(path)
                with system.open_input_file(name) as file:
                    data, at, rows = memoryview(file.read_at(sum(lengths), start)), 0, []
                for length in lengths:
                    packed = data[at : at + length]
                    at += length
                    rows.append(_row(*parse_record(zlib.decompress(packed, 31) if packed[:2] == b"\x1f\x8b" else bytes(packed))))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    spread = record_ranges(packages).repartition(max(1, packages.rdd.getNumPartitions()))
    return spread.mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page under the job folder and lists the records read back.

    Sizes and digests of stored payloads are taken from the bytes themselves.
    """
    packages = write_packages(read_table(spark, folder, "pages"), fresh_job_folder(spark, "web-archive"))
    stored = F.col("payload").isNotNull()
    return read_packages(packages).select(
        "page_id",
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
