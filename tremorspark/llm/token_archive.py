"""Token-id files with Elias-Fano document boundaries.

A file holds the ids of consecutive documents in one array and, for each document,
where it ends and which key it has. Both are non-decreasing sequences, so they are
kept in Elias-Fano form: the low bits of each value side by side, the high bits as
a bit vector in which the i-th one stands at position high(i) + i. A count of ones
per block lets ``select`` find any value without unpacking the rest, in about
2 + log2(range / values) bits per value instead of 64.

File layout, little-endian: the magic bytes; a header length; a JSON header; the
bytes of the parts it lists; the ids as 16-bit numbers where all fit, else 32-bit.

A write is a range partitioning by key, one file per task. A task names its file
anew each time it runs and only the files listed in the manifest, which Spark
commits at the end, count. So a lost executor costs a rerun of its tasks and
nothing else.

Odd rows: a null text is empty and has the end id alone; null keys come first;
repeated rows are documents of their own; an empty table gives an archive without
files.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorspark.llm.encoding import encoder, read_tokenizer, slices_by_length

MAGIC = b"TOKIDS01"
BLOCK = 512  # bits of the high part per count


class EliasFano:
    """A non-decreasing sequence of numbers of 0 or more, with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.ones = count, low_bits, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(at[-1]) + 1) // BLOCK) * BLOCK, np.uint8)
        bits[at] = 1
        ones = np.cumsum(bits.reshape(-1, BLOCK).sum(1, dtype=np.uint32), dtype=np.uint32)
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones)

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.ones, i, side="right"))
        before = int(self.ones[block - 1]) if block else 0
        width = BLOCK // 8
        bits = np.unpackbits(self.high[block * width:(block + 1) * width], bitorder="little")
        position = block * BLOCK + int(np.flatnonzero(bits)[i - before])
        return ((position - i) << self.low_bits) | int(self._low(np.array([i]))[0])

    def values(self) -> np.ndarray:
        """All values."""
        at = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        index = np.arange(self.count)
        return ((at - index).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(index)

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index[:, None] * self.low_bits + np.arange(self.low_bits)
        own = (self.low[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
        return (own.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.ones.astype("<u4").tobytes()]

    @classmethod
    def of_parts(cls, count: int, low_bits: int, low: bytes, high: bytes, ones: bytes) -> EliasFano:
        return cls(count, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(ones, "<u4"))


def file_bytes(keys: list[int | None], ends: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """A file of documents with ascending ``keys``, nulls first, whose ids end at ``ends``."""
    known = np.array([k for k in keys if k is not None], np.int64)
    base = int(known[0]) if len(known) else 0
    bounds = EliasFano.encode(ends)
    names = EliasFano.encode(known.astype(np.uint64) - np.uint64(base % (1 << 64)))
    parts = [*bounds.parts(), *names.parts()]
    wide = len(ids) and int(ids.max()) > 0xFFFF
    header = json.dumps({
        "documents": len(keys), "null_keys": len(keys) - len(known), "first_key": base, "ids": len(ids), "id_bytes": 4 if wide else 2,
        "low_bits": [bounds.low_bits, names.low_bits], "parts": [len(p) for p in parts]}).encode()
    return [MAGIC, struct.pack("<I", len(header)), header, *parts, ids.astype("<u4" if wide else "<u2").tobytes()]


class TokenFile:
    """One file of an archive, read where needed."""

    def __init__(self, source: pa.NativeFile):
        self._file = source
        if source.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token-id file")
        self.header = json.loads(source.read(struct.unpack("<I", source.read(4))[0]))
        parts = [source.read(n) for n in self.header["parts"]]
        self._ids_at = source.tell()
        self.ends = EliasFano.of_parts(self.header["documents"], self.header["low_bits"][0], *parts[:3])
        self._keys = EliasFano.of_parts(self.header["documents"] - self.header["null_keys"], self.header["low_bits"][1], *parts[3:])

    def keys(self) -> list[int | None]:
        known = self._keys.values() + np.uint64(self.header["first_key"] % (1 << 64))
        return [None] * self.header["null_keys"] + known.astype(np.int64).tolist()

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Ids ``begin`` up to ``end`` of the file's array, as 32-bit numbers."""
        width = self.header["id_bytes"]
        self._file.seek(self._ids_at + begin * width)
        return np.frombuffer(self._file.read((end - begin) * width), f"<u{width}").astype("<u4")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.ends.select(i - 1) if i else 0, self.ends.select(i))


def write_archive(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                  end_id: int = 0, file_ids: int = 8_000_000) -> DataFrame:
    """Encode ``docs`` into files under ``folder`` in ascending key order and return
    the manifest: per file its order, name, documents and ids.

    ``folder`` is any path that all executors share. A file is closed when it holds
    ``file_ids`` ids, which bounds a task's memory.
    """
    definition = read_tokenizer(tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(definition)
        end = np.array([end_id], "<u4")
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        held = part = number = 0

        def close() -> pa.RecordBatch:
            store, base = fs.FileSystem.from_uri(folder)
            store.create_dir(base, recursive=True)
            name = f"ids-{part:06d}-{number:05d}-{uuid.uuid4().hex}.bin"
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            with store.open_output_stream(f"{base}/{name}") as out:
                for piece in file_bytes(keys, np.cumsum(sizes), np.concatenate(ids)):
                    out.write(piece)
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "name": name, "documents": len(keys), "ids": int(sizes.sum())}], schema=manifest)

        for batch in batches:
            part = batch.column(2)[0].as_py() if batch.num_rows else part
            own, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for begin, stop in slices_by_length(texts):
                for k, found in zip(own[begin:stop], to_ids.ids(texts[begin:stop])):
                    keys.append(k)
                    ids.append(np.concatenate([found, end]))
                    held += len(ids[-1])
                    if held >= file_ids:
                        yield close()
                        keys, ids, held, number = [], [], 0, number + 1
        if keys:
            yield close()

    manifest = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()),
                          ("documents", pa.int64()), ("ids", pa.int64())])
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    written = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        write, "part int, number int, name string, documents long, ids long")
    written.write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of an archive, from its files: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (over its ids as
    little-endian unsigned 32-bit numbers)."""
    files = spark.read.parquet(f"{folder}/manifest")
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("first_id", F.coalesce(F.sum("ids").over(order), F.lit(0))).select("name", "first_id")
    result = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{base}/{row['name']}") as source:
                    file = TokenFile(source)
                    ends = file.ends.values().astype(np.int64)
                    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                    sums = [zlib.crc32(file.ids(a, b).tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.keys(), pa.int64()), pa.array(starts + row["first_id"]), pa.array(ends - starts),
                        pa.array(sums, pa.int64())], schema=result)

    # One file per task: the window above leaves all names in one partition.
    width = max(1, spark.sparkContext.defaultParallelism * 4)
    return files.repartition(width, "name").mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")
