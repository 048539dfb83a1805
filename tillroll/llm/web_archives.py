"""Write web pages as WARC records into ZIP packages, and read records back from the packed archives.

A package holds ``archive/data.warc.gz``, each record compressed on its own,
and ``indexes/index.cdxj``, a line for each record with its place in the
archive. Both are stored uncompressed in the ZIP file, so a reader that knows
where a member starts can read any record by its byte range. Nothing is extracted.

Pages with equal content are stored once: the others are ``revisit`` records,
which name the record with the content.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import shared_folder, stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64 << 20
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_BYTES = 4 << 20

#: Reads so many bytes from an offset.
ReadAt = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Member:
    """A stored file of a package: where its bytes start, and how many there are."""

    start: int
    length: int


def _record(page: object, crawled: str) -> bytes:
    """The page's WARC record: a response, or a revisit that names the record with its content."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n"
    block = http.encode() + (page.html.encode() if page.first is None else b"")
    url = quote(page.url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~")
    head = {
        "WARC-Type": "response" if page.first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page.id is None else quote(page.id)}>",
        "WARC-Target-URI": url,
        "WARC-Date": crawled,
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        **({} if page.first is None else {"WARC-Refers-To": f"<urn:page:{quote(page.first)}>", "WARC-Profile": PROFILE}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, id_column: str = "page_id", crawled: str = "1970-01-01T00:00:00Z",
                   package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Writes a record for every row of ``pages`` (id, url, html); returns (path, records) of the packages.

    Among records whose content is equal and has at least 100 bytes, the one
    with the smallest id is the response and the others revisit it. Rows that
    share the smallest id, and rows without an id where no equal page has one,
    are all responses. Null html is empty. ``folder`` must be shared by all
    executors. A task that is run again writes new files; only those listed in
    the result count.
    """
    hashed = pages.select(
        F.col(id_column).alias("_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"payload_digest": F.sha2("html", 256), "payload_bytes": F.octet_length("html")})
    firsts = (
        hashed.where(F.col("payload_bytes") >= LEAST_REVISIT)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1 and _first is not null")
    )
    rows = hashed.join(firsts, F.col("payload_digest") == F.col("_digest"), "left").select(
        F.col("_id").cast("string").alias("id"),
        "url",
        F.when(F.col("_first").isNull() | F.col("_id").eqNullSafe(F.col("_first")), F.col("html")).alias("html"),
        "payload_digest",
        "payload_bytes",
        F.when(~F.col("_id").eqNullSafe(F.col("_first")), F.col("_first").cast("string")).alias("first"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records = (page for batch in batches for page in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
        page = next(records, None)
        while page is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as file, zipfile.ZipFile(file, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while page is not None and at < package_bytes:
                        record = gzip.compress(_record(page, crawled), mtime=0)
                        archive.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        page = next(records, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(rows.mapInPandas(write, "path string, records bigint"), "packages")


def members(read: ReadAt, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory; ZIP64 fields are followed."""
    tail_at = max(0, size - (1 << 16) - 22)
    tail = read(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read(56, wide_at), 32)

    found, directory, at = {}, read(length, start), 0
    for _ in range(count):
        method, packed, plain, name_size, extra_size, note_size, where = struct.unpack_from("<10xH8xLLHHH8xL", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        at += 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, for those fields only that are full
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                where = next(wide) if where == 0xFFFFFFFF else where
            extra = extra[4 + width :]
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack("<HH", read(4, where + 26))
            found[name] = Member(where + 30 + local_name + local_extra, packed)
    return found


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(packed: bytes) -> dict[str, object]:
    """One record: its header fields, those of the HTTP answer, and the payload."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": _fields(http), "payload": payload}


def ranges(read: ReadAt, index: Member, archive: Member) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Runs of neighbouring records of some megabytes: where a run starts in the file, and each record's place in it."""
    run: list[tuple[int, int]] = []
    first = 0
    for line in read(index.length, index.start).splitlines():
        place = json.loads(line)
        if run and place["offset"] + place["length"] - first > BLOCK_BYTES:
            yield archive.start + first, run
            run = []
        first = first if run else place["offset"]
        run.append((place["offset"] - first, place["length"]))
    if run:
        yield archive.start + first, run


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages (path): id, url, payload, payload_bytes, payload_digest, record_type, refers_to.

    ids are strings, null if the page had none. A revisit has no payload of its
    own; its bytes and digest are those of the content it stands for. The
    digest of a response is taken from the payload as read, which must agree
    with the record's header.
    """
    columns = ["id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def name(field: str | None) -> str | None:
        return unquote(field[len("<urn:page:") : -1]) or None if field else None

    def rows(path: str) -> Iterator[pd.DataFrame]:
        store, inside = fs.FileSystem.from_uri(path)
        with store.open_input_file(inside) as file:
            found = members(file.read_at, file.size())
            for start, run in ranges(file.read_at, found[INDEX], found[ARCHIVE]):
                block, records = file.read_at(sum(run[-1]), start), []
                for at, length in run:
                    record = read_record(block[at : at + length])
                    fields, payload = record["fields"], record["payload"]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {path}")
                    records.append((
                        name(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], None if revisit else payload,
                        int(record["http"]["Content-Length"]), digest, fields["WARC-Type"], name(fields.get("WARC-Refers-To")),
                    ))
                yield pd.DataFrame(records, columns=columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield from rows(path)

    schema = "id string, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    return packages.select("path").repartitionByRange(max(1, packages.count()), "path").mapInPandas(read, schema)


def packed_and_read(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Writes the pages to new packages in the session's shared folder and reads all records back."""
    id_type = pages.schema[id_column].dataType
    packages = write_packages(pages, shared_folder(pages.sparkSession, "warc"), id_column)
    records = read_packages(packages)
    return records.withColumn("refers_to", F.col("refers_to").cast(id_type)).withColumnRenamed("id", id_column).withColumn(
        id_column, F.col(id_column).cast(id_type)
    )
