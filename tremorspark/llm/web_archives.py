"""Web archives in ZIP packages: writing WARC records and reading them in place.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, a
sequence of WARC records that are compressed one by one, and
``indexes/index.cdxj``, a line per record with its offset and length. A reader
parses the package's central directory, with the ZIP64 records that large packages
need, finds both members, and reads single records by their byte ranges. Nothing is
extracted.

Equal payloads are stored once: the record with the smallest key is the response,
the others are revisits that name it. Payloads below ``least_shared`` bytes are
always stored.

Tasks name their packages anew each time they run, and only packages in the
manifest count, so tasks can be repeated at any time.

Odd rows: a null payload is empty; a row with a null key never becomes the response
that others name, unless its payload has no other; rows that repeat the response's
key and payload are responses too; an empty table gives an archive without packages.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 64_000_000


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header_at: int


class Package:
    """The directory of a ZIP package and byte ranges of its stored members."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        length = source.size()
        tail_at = max(0, length - 65_557 - 20)  # longest comment, end record, ZIP64 locator
        tail = self._bytes(tail_at, length - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP package")
        count, size, at = struct.unpack("<HII", tail[end + 10:end + 20])
        if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
            large_at, = struct.unpack("<Q", tail[end - 12:end - 4])
            count, size, at = struct.unpack("<QQQ", self._bytes(large_at, 56)[32:56])
        self.members: dict[str, Member] = {}
        directory, place = self._bytes(at, size), 0
        for _ in range(count):
            if directory[place:place + 4] != b"PK\x01\x02":
                raise ValueError("damaged central directory")
            method, = struct.unpack("<H", directory[place + 10:place + 12])
            packed, plain, name_length, extra_length, comment_length = struct.unpack("<IIHHH", directory[place + 20:place + 34])
            header_at, = struct.unpack("<I", directory[place + 42:place + 46])
            name = directory[place + 46:place + 46 + name_length].decode()
            extra = directory[place + 46 + name_length:place + 46 + name_length + extra_length]
            plain, packed, header_at = self._large(extra, plain, packed, header_at)
            self.members[name] = Member(name, method, packed, header_at)
            place += 46 + name_length + extra_length + comment_length

    @staticmethod
    def _large(extra: bytes, *values: int) -> list[int]:
        """Values of all ones stand, in their order, in the ZIP64 field instead."""
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                return [next(wide) if v == 0xFFFFFFFF else v for v in values]
            extra = extra[4 + length:]
        return list(values)

    def _bytes(self, at: int, length: int) -> bytes:
        self._source.seek(at)
        return self._source.read(length)

    def begin(self, name: str) -> int:
        """Where the bytes of a stored member begin in the package."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed; only stored members can be read in ranges")
        name_length, extra_length = struct.unpack("<HH", self._bytes(member.header_at + 26, 4))
        return member.header_at + 30 + name_length + extra_length

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        size = self.members[name].size
        return self._bytes(self.begin(name) + offset, size - offset if length is None else length)


def record_bytes(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A compressed WARC record. A revisit keeps the HTTP header, with the payload's length, alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
            f"WARC-Record-ID: <urn:record:{'' if key is None else key}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or "").split()), "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:record:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """Key, date, URL, type, reference, digest, length and payload (None for revisits) of a record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    name = lambda field: fields[field][len("<urn:record:"):-1] or None
    revisit = fields["WARC-Type"] == "revisit"
    return {"key": name("WARC-Record-ID"), "date": fields["WARC-Date"], "url": fields.get("WARC-Target-URI", ""), "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To") if revisit else None, "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  fetched_at: str | None = None, least_shared: int = 100, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` as packages under ``folder``, a path all executors share, and return the manifest.

    Records are dated by the column ``fetched_at``. Without it, or where it is null, they
    bear the time of writing, the same for all.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    date = F.lit(None) if fetched_at is None else F.date_format(F.col(f"`{fetched_at}`"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").cast("string").alias("url"),
                        F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"), F.coalesce(date, F.lit(now)).alias("date"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "length": F.octet_length("payload")})
    # Only payloads that repeat are looked up, so this side stays far smaller than the pages.
    repeated = rows.where(F.col("length") >= least_shared).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("d"), "first")
    rows = rows.join(repeated, F.col("digest") == F.col("d"), "left").select(
        F.col("key").cast("string"), "url", "payload", "digest", "date",
        F.when(F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"))
    manifest = pa.schema([("name", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        records = (row for batch in batches for start in range(0, batch.num_rows, 256) for row in batch.slice(start, 256).to_pylist())
        following = next(records, None)
        while following is not None:
            name, lines, offset = f"pages-{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while following is not None and offset < package_bytes:
                        record = record_bytes(following["key"], following["url"], following["payload"].encode(), following["digest"], following["refers_to"], following["date"])
                        data.write(record)
                        lines.append(json.dumps({"url": following["url"], "offset": offset, "length": len(record)}))
                        offset += len(record)
                        following = next(records, None)
                package.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_pylist([{"name": name, "records": len(lines)}], schema=manifest)

    rows.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the packages under ``folder``: ``key`` (text), ``date``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and, if asked
    for, ``payload``. A response's digest and length are taken from the stored payload."""
    columns = {"key": "string", "date": "string", "url": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "long",
               "payload_digest": "string"} | ({"payload": "binary"} if with_payload else {})
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            with store.open_input_file(f"{base}/{name}") as source:
                package = Package(source)
                places = [json.loads(line) for line in package.read(INDEX).splitlines()]
                for start in range(0, len(places), 256):
                    rows = [parse_record(package.read(DATA, p["offset"], p["length"])) for p in places[start:start + 256]]
                    yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema=schema)

    names = spark.read.parquet(f"{folder}/manifest").select("name")
    return names.repartition(max(1, spark.sparkContext.defaultParallelism * 4), "name").mapInArrow(
        read, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
