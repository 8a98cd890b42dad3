"""Near-duplicate documents: an exact Jaccard join on word shingles with a
token-group matrix.

Two documents link when their sets of five-word shingles are at least 80 % alike.
A document can be linked only if it shares rare shingles with another one, so:

1. Shingle frequencies are counted in a table of fixed size. It only settles an
   order, rare ones first; a wrong count costs time, never a link.
2. Documents that link share several of their first shingles in that order. Each
   of these belongs to a group, named by the smallest set that has it, and a
   document joins the groups of its own. Together they are the matrix of tokens
   and groups. A document with too few shared shingles joins none.
3. For each group the union of its members' shingles is stored, as a bitmap. It bounds
   how much a document can share with the group. A group is opened only for documents
   whose bound reaches the limit; no text moves for the others.
4. In an open group documents are compared, exactly.
5. Links become components.

Equal sets are one set throughout, so copies never meet in pairs. A large group is
cut into blocks, and each pair of blocks is a unit of its own, which bounds memory.

Odd rows: a null, blank or empty text has no shingles and links with nothing; a
text with fewer than five words is one shingle; rows with a null key are compared
like others but never name a component; repeated rows are copies; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.llm.shingles import mixed, shingle_sets
from tremorspark.operators.components import connected_components
from tremorspark.session import run_dir

COUNTER_BITS = 22  # the frequency table has 2 ** 22 counters
CHUNK_BITS = 16
SHARED = 10  # first shingles that linked documents must share, as far as their sets allow
UNION_BYTES = 256  # size of the bitmap that stands for a set or a group's union
BLOCK = 1024  # sets of a group that are compared at a time with those of another block


def _least(n: np.ndarray | int, percent: int):
    """The smallest overlap that a set of ``n`` shingles needs to link."""
    return -(-n * percent // 100)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bitmaps(sets: list[np.ndarray]) -> list[bytes]:
    """Per set one bit for each slot that any of its shingles falls into."""
    marks = np.zeros((len(sets), UNION_BYTES * 8), np.uint8)
    for row, s in zip(marks, sets):
        row[(s & np.uint64(UNION_BYTES * 8 - 1)).astype(np.int64)] = 1
    return [row.tobytes() for row in np.packbits(marks, axis=1)]


def _bits(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, UNION_BYTES)


def _group_unions(members: DataFrame) -> DataFrame:
    """Per ``group`` the slots that two or more of its ``members`` (group, bits) fill.

    A slot that only one member fills holds nothing that it shares with another. Each task
    first merges what it has, so a group that holds most sets is never gathered."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(groups, once, twice) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array(groups), *[pa.array([row.tobytes() for row in part], pa.binary()) for part in (once, twice)]], names=["group", "once", "twice"])

        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, once, twice = batch.column(0).to_numpy(), _bits(batch.column(1)), _bits(batch.column(2))
            if held is not None:
                groups, once, twice = (np.concatenate(pair) for pair in zip(held, (groups, once, twice)))
            order = np.argsort(groups, kind="stable")
            groups, once, twice = groups[order], once[order], twice[order]
            starts = np.flatnonzero(np.insert(groups[1:] != groups[:-1], 0, True))
            filled = np.add.reduceat(np.unpackbits(once, axis=1), starts, axis=0, dtype=np.uint32)
            twice = np.bitwise_or.reduceat(twice, starts, axis=0) | np.packbits(filled > 1, axis=1)
            groups, once = groups[starts], np.packbits(filled > 0, axis=1)
            yield table(groups[:-1], once[:-1], twice[:-1])
            held = groups[-1:], once[-1:], twice[-1:]
        if held is not None:
            yield table(*held)

    schema = "group long, once binary, twice binary"
    partial = members.select("group", F.col("bits").alias("once"), F.lit(bytes(UNION_BYTES)).alias("twice")).mapInArrow(merge, schema)
    return partial.repartition("group").sortWithinPartitions("group").mapInArrow(merge, schema).select("group", F.col("twice").alias("union"))


def _qualifying(members: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``group`` where the set (n, bits) may share enough with the group's ``union``."""
    def qualify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n = batch.column(2).to_numpy()
                alone = np.bitwise_count(_bits(batch.column(3)) & ~_bits(batch.column(4))).sum(axis=1, dtype=np.int64)
                yield batch.select([0, 1]).filter(pa.array(n - alone >= _least(n, percent)))

    return members.select("set", "group", "n", "bits", "union").mapInArrow(qualify, "set long, group long")


def _features(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, id and bitmap; per task, after its documents, the frequency counts."""
    schema = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), ("bits", pa.binary()),
                        ("chunk", pa.int32()), ("counts", pa.binary())])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            sets = shingle_sets(batch.column(2), width)
            filled = [s for s in sets if len(s)]
            if filled:
                slots = np.concatenate(filled) >> np.uint64(64 - COUNTER_BITS)
                counts += np.bincount(slots.astype(np.int64), minlength=len(counts)).astype(np.uint32)
            n = len(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array(_bitmaps(sets), pa.binary()),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
        for chunk, part in enumerate(np.minimum(counts, 0xFFFF).astype("<u2").reshape(-1, 1 << CHUNK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([
                    *[pa.nulls(1, field.type) for field in list(schema)[:5]], pa.array([chunk], pa.int32()), pa.array([part.tobytes()])], schema=schema)

    return docs.mapInArrow(features, "key long, content long, n long, set long, bits binary, chunk int, counts binary")


def _frequency_levels(counted: DataFrame) -> np.ndarray:
    """Per counter the frequency on a logarithmic scale of one byte; a table of fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), "<u2").astype(np.int64)
        for chunk, total in sums.items():
            level = (4 * np.log2(1.0 + total)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([level.tobytes()])], names=["chunk", "levels"])

    chunks = 1 << (COUNTER_BITS - CHUNK_BITS)
    rows = counted.where("chunk is not null").select("chunk", "counts").repartition(chunks, "chunk").mapInArrow(add, "chunk int, levels binary")
    levels = np.zeros((chunks, 1 << CHUNK_BITS), np.uint8)
    for row in rows.collect():
        levels[row["chunk"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _first_shingles(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """``token`` and ``set`` for the rare shingles in which linked sets must overlap."""
    shared_levels = docs.sparkSession.sparkContext.broadcast(levels)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = shared_levels.value, set()
        for batch in batches:
            tokens, ids, needs = [], [], []
            for s in shingle_sets(batch.column(0), width):
                if not len(s) or (own := _set_id(s)) in seen:
                    continue
                seen.add(own)
                order = (table[s >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56)) | (mixed(s) >> np.uint64(8))
                order.sort()
                least = _least(len(s), percent)
                tokens.append(order[:len(s) - least + min(SHARED, least)])
                ids.append(own)
                needs.append(min(SHARED, _least(least, percent)))
            if tokens:
                lengths = [len(t) for t in tokens]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                    pa.array(np.repeat(np.array(needs, np.int32), lengths))], names=["token", "set", "need"])

    return docs.select("text").mapInArrow(first, "token long, set long, need int")


def _links_within(units: np.ndarray, sides: np.ndarray, ids: np.ndarray, sets: list[np.ndarray], percent: int) -> set[tuple[int, int]]:
    """Links among sets of the same unit: each linked set with the smallest it reaches there.

    ``sides``: 0 and 1 for the two blocks of a unit, between which sets are
    compared; 2 where a block is compared with itself.
    """
    sizes = np.array([len(s) for s in sets])
    keep = np.ones(len(sets), bool)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # A shingle counts within its unit only, so many small units are handled together.
    tokens = np.concatenate(sets) ^ mixed(units.astype(np.uint64))[owner]
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    while len(tokens):  # drop sets that share too little with the union of the others
        same = tokens[1:] == tokens[:-1]
        common = np.append(same, False) | np.append(False, same)
        tokens, owner = tokens[common], owner[common]
        enough = np.bincount(owner, minlength=len(sets)) >= _least(sizes, percent)
        if not (keep & ~enough).any():
            break
        keep &= enough
        tokens, owner = tokens[keep[owner]], owner[keep[owner]]
    if not len(tokens):
        return set()
    run_of = np.cumsum(np.insert(tokens[1:] != tokens[:-1], 0, False))
    run_starts = np.append(np.flatnonzero(np.insert(tokens[1:] != tokens[:-1], 0, True)), len(tokens))
    by_set = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_set], np.arange(len(sets) + 1))
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in np.flatnonzero(keep).tolist():
        runs = run_of[by_set[bounds[i]:bounds[i + 1]]]
        others = np.concatenate([owner[a:b] for a, b in zip(run_starts[runs].tolist(), run_starts[runs + 1].tolist())])
        others = others[others > i]
        if not len(others):
            continue
        base = i + 1
        overlap = np.bincount(others - base)
        at = np.flatnonzero(overlap)
        overlap, at = overlap[at], at + base
        linked = at[(100 * overlap >= percent * (sizes[i] + sizes[at] - overlap)) & ((sides[at] != sides[i]) | (sides[at] == 2))]
        for j in linked.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
    # Each group of linked sets hangs on its smallest id, so that groups found in different units meet there.
    roots = np.fromiter(map(root, range(len(sets))), np.int64, len(sets))
    smallest = ids.copy()
    np.minimum.at(smallest, roots, ids)
    return {(int(a), int(b)) for a, b in zip(ids, smallest[roots]) if a != b}


def _compare(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the sets of each unit of ``members`` (unit, side, set, text), sorted by unit."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]] = []

        def links(parts) -> Iterator[pa.RecordBatch]:
            units, sides, ids = (np.concatenate([p[k] for p in parts]) for k in range(3))
            if len(ids) > 1:
                found = list(_links_within(units, sides, ids, [s for p in parts for s in p[3]], percent))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            units, sides, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            sets = shingle_sets(batch.column(3), width)
            cut = int(np.searchsorted(units, units[-1])) if len(units) else 0  # the last unit may go on
            if cut:
                yield from links([*held, (units[:cut], sides[:cut], ids[:cut], sets[:cut])])
                held = []
            elif held and len(units) and held[-1][0][-1] != units[-1]:
                yield from links(held)
                held = []
            held.append((units[cut:], sides[cut:], ids[cut:], sets[cut:]))
        if held:
            yield from links(held)

    return members.mapInArrow(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                              percent: int = 80) -> DataFrame:
    """``key`` (a long), ``n_shingles`` and ``component_id``, the smallest key reachable by links."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.xxhash64(F.col(f"`{text}`")).alias("content"), F.col(f"`{text}`").alias("text"))
    features = stored(_features(rows, width), "features")
    own = features.where("chunk is null").select("key", "n", "set")

    # The matrix: each shared token's group, and so the groups of each set.
    tokens = _first_shingles(rows, _frequency_levels(features), width, percent)
    of_token = Window.partitionBy("token")
    shared = tokens.withColumns({"group": F.min("set").over(of_token), "other": F.max("set").over(of_token)}).where("group != other")
    joined = shared.groupBy("set", "group").agg(F.count("*").alias("tokens"), F.first("need").alias("need"))
    joined = joined.withColumn("all", F.sum("tokens").over(Window.partitionBy("set"))).where("all >= need").select("set", "group")
    # One document stands for each set: the one with the smallest key, if any has a key.
    first_of = features.where("set is not null").groupBy("set").agg(
        F.min(F.struct(F.col("key").isNull(), "key", "content")).alias("first"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    joined = stored(joined.join(first_of.select("set", "n", "bits"), "set"), "matrix")
    unions = stored(_group_unions(joined), "unions")
    joined = stored(_qualifying(joined.join(unions, "group"), percent), "open-groups")

    # Large groups are cut into blocks; every pair of blocks is a unit.
    blocks = joined.groupBy("group").agg(F.count("*").alias("sets")).where("sets > 1").select(
        F.col("group").alias("g"), F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks"))
    placed = joined.join(blocks, F.col("group") == F.col("g")).withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("set", F.xxhash64("group", F.least("block", "with"), F.greatest("block", "with")).alias("unit"),
                           F.when(F.col("block") == F.col("with"), 2).when(F.col("block") < F.col("with"), 0).otherwise(1).alias("side"))
    places = placed.join(first_of.select("set", "first"), "set").groupBy("first", "set").agg(F.collect_list(F.struct("unit", "side")).alias("places"))
    # This table grows with the corpus, so it is never sent whole to every task.
    members = rows.join(places.hint("merge"), F.col("content").eqNullSafe(F.col("first.content")) & F.col("key").eqNullSafe(F.col("first.key")))
    members = members.select(F.explode("places").alias("place"), "set", "text").select("place.unit", "place.side", "set", "text")
    members = members.repartition("unit").sortWithinPartitions("unit")
    links = stored(_compare(members, width, percent), "links")

    parts = connected_components(links, f"{folder}/components")
    named = own.join(parts, F.col("set") == F.col("node"), "left").withColumn("part", F.coalesce("component", "set"))
    smallest = named.groupBy("part").agg(F.min("key").alias("smallest")).withColumnRenamed("part", "p")
    out = named.join(smallest, F.col("part") == F.col("p"), "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                      F.coalesce("smallest", "key").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of its component."""
    kept = near_duplicate_components(docs, key, text, width, percent).where(
        F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_kept")).distinct()
    return docs.join(kept, F.col(f"`{key}`").cast("long").eqNullSafe(F.col("_kept")), "left_semi")
