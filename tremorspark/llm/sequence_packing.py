"""Packing documents into training sequences: best fit with conflicts.

A sequence holds ``capacity`` units (tokens or words). It may not hold two pieces
of one duplicate cluster, nor more than a few of one source, so that no sequence
repeats itself or shows one source only. Documents are placed longest first, each
into the compatible sequence with the least room left that still fits: the search
starts at the document's size and goes on through ever roomier sequences until one
is compatible, and opens a new sequence if none is.

Documents longer than a sequence are cut; their full pieces are sequences of their
own and only the rest is placed.

Work is cut into blocks by a hash of the row, so every block has a like mix of
sources and about the same number of rows. A block is packed by one task and its
sequences are named after it, so a rerun gives the same sequences. Each block
leaves at most a few open sequences, which costs a small share of the room.

Odd rows: sizes that are null or not positive need no room and get no sequence;
a null source or cluster conflicts with nothing; repeated rows are placed each on
their own and count as one cluster if they carry one; an empty table gives none.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.session import run_dir

BLOCK_ROWS = 20_000


class _Open:
    """The open sequences of one block, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.rooms = 0  # bit r is set where a sequence with room r is open
        self.count = 0

    def put(self, room: int, marks: tuple[int, int], sequence: int) -> None:
        if room:
            self.by_room.setdefault(room, {}).setdefault(marks, []).append(sequence)
            self.rooms |= 1 << room

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int, tuple[int, int]]:
        """Remove and return the tightest compatible sequence: number, room and marks.

        ``source`` and ``cluster`` are bits. Sequences with equal room and equal
        marks are alike, so each such set is tested once.
        """
        left = self.rooms >> size
        room = size
        while left:
            step = (left & -left).bit_length() - 1
            room += step
            for marks, sequences in self.by_room[room].items():
                if not (marks[0] & source or marks[1] & cluster):
                    found = sequences.pop()
                    if not sequences:
                        del self.by_room[room][marks]
                        if not self.by_room[room]:
                            del self.by_room[room]
                            self.rooms ^= 1 << room
                    return found, room, marks
            left >>= step + 1
            room += 1
        self.count += 1
        return self.count - 1, self.capacity, (0, 0)


def pack_block(sizes: list[int], sources: list[object], clusters: list[object], capacity: int,
               per_source: int) -> list[tuple[int, int]]:
    """Sequence and offset for each row, with rows given longest first."""
    lanes: dict[object, int] = {}
    seen: dict[object, int] = {}
    for c in clusters:
        seen[c] = seen.get(c, 0) + 1
    bits: dict[object, int] = {}
    out = []
    sequences = _Open(capacity)
    turn: dict[object, int] = {}
    for size, source, cluster in zip(sizes, sources, clusters):
        own = 0
        if source is not None:
            # A source has one mark per place it may take in a sequence; its rows use them in turn.
            turn[source] = lane = (turn.get(source, -1) + 1) % per_source
            own = 1 << lanes.setdefault((source, lane), len(lanes))
        same = 1 << bits.setdefault(cluster, len(bits)) if cluster is not None and seen[cluster] > 1 else 0
        sequence, room, marks = sequences.take(size, own, same)
        out.append((sequence, capacity - room))
        sequences.put(room - size, (marks[0] | own, marks[1] | same), sequence)
    return out


def pack(docs: DataFrame, size: Column, source: Column, cluster: Column, key: str = "doc_id",
         capacity: int = 4096, per_source: int = 4) -> DataFrame:
    """Pieces of documents and their places: ``key``, ``piece`` (from 0), ``begin`` (in
    the document), ``length``, ``sequence`` and ``offset`` (in the sequence)."""
    rows = docs.select(F.col(f"`{key}`").alias("key"), size.cast("long").alias("size"), source.cast("string").alias("source"),
                       cluster.cast("string").alias("cluster"))
    # Sizes may be costly to compute, so they are computed once.
    folder = run_dir(docs.sparkSession, "packing")
    rows.write.parquet(f"{folder}/sizes")
    rows = docs.sparkSession.read.parquet(f"{folder}/sizes").where("size > 0")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", "cluster", "size"), F.lit(blocks)).cast("int"))
    key_type = rows.schema["key"].dataType.simpleString()

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("rest", "descending"), ("key", "ascending"), ("cluster", "ascending"), ("size", "ascending")])
        left = group.filter(pc.greater(group["rest"], 0))
        placed = pack_block(*(left[c].to_pylist() for c in ("rest", "source", "cluster")), capacity, per_source)
        placed += [(-1, 0)] * (len(group) - len(left))  # these rows have full pieces only
        figures = {"row": range(len(group)), "number": [s for s, _ in placed], "offset": [o for _, o in placed]}
        return pa.table({**{c: group[c] for c in ("key", "size", "block")}, **{c: pa.array(v, pa.int64()) for c, v in figures.items()}})

    schema = f"key {key_type}, size long, block int, row long, number long, offset long"
    placed = rows.withColumn("rest", F.col("size") % capacity).groupBy("block").applyInArrow(place, schema)
    pieces = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / capacity))).alias("piece"))
    begin = F.col("piece") * F.lit(capacity).cast("long")
    length = F.least(F.col("size") - begin, F.lit(capacity).cast("long"))
    full = length == capacity
    # Rows may repeat or lack a key, so full pieces are named after the row's place in its block.
    return pieces.select(
        F.col("key").alias(key), "piece", begin.alias("begin"), length.alias("length"),
        F.when(full, F.concat_ws("-", F.lit("full"), "block", "row", "piece")).otherwise(F.concat_ws("-", "block", "number")).alias("sequence"),
        F.when(full, F.lit(0).cast("long")).otherwise(F.col("offset")).alias("offset"))
