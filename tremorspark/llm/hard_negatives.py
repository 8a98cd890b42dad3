"""Hard negatives for contrastive training, from exact integer inner products.

For each anchor, its nearest rows of the same label are positives. A row of another label
is a hard negative of an anchor and positive if its score lies between given percentages
of the positive's: close to the anchor, yet not so close that the label may be wrong.

Scores are inner products of vectors rounded down to integers, computed exactly and
several at a time (Kronecker packing): the components of a few rows are made non-negative
and put side by side into one wide integer, each with room for a whole sum. One product of
anchor and wide components then holds the scores of all of them, from which they are cut
out again. The wide integers are doubles, which are exact up to 53 bits; where a single
score needs more, Python's unbounded integers take their place.

Rows are dealt to groups of bounded size, and every group gets all anchors, which pass
through in small batches. So neither all rows nor all anchors are ever in one place, and a
label that many rows share is spread like any other. Two passes are needed: positives
first, then negatives for the scores found.

Odd rows: a row with a null label, a null vector or a component that is null or not finite
takes no part; a shorter vector counts as if filled up with zeros; a score beyond a 64-bit
integer counts as the largest or smallest one; rows that repeat a key are rows of their own, so a
repeated anchor has the other one as a positive, and each gets its own results; a null key
comes after all others and can't be an anchor; an empty table gives an empty result.
Clashing column names do no harm, as only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.session import run_dir

SCALE = 256
#: Rows of a group, held in memory while anchors pass by.
MOST_ROWS = 131_072
#: Small tables are dealt to as many groups as there are cores, but not to smaller ones than this.
LEAST_ROWS = 4_096
#: Rows and anchors that are multiplied at a time.
BLOCK, BATCH = 4_096, 256
EXACT_BITS = 53  # integers that a double holds exactly
WIDE_FIELDS = 8  # scores in one unbounded integer
LARGEST = np.iinfo(np.int64).max


def whole_numbers(vectors: list[np.ndarray], scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of each component, one row per vector, filled up with zeros."""
    width = max(map(len, vectors), default=0)
    values = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        values[i, :len(vector)] = vector
    if not values.size or np.abs(values).max() * scale < 1 << 31:
        return np.floor(values * scale).astype(np.int64)
    exact = [int(x) * scale if abs(x) >= 1 << 40 else int(np.floor(x * scale)) for x in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


class PackedRows:
    """Rows of integers, packed for products with anchors whose components lie within ``low`` and ``high``."""

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self.count, self.dimensions = rows.shape
        self.anchor_low, self.row_low = min(0, low), min(0, int(rows.min(initial=0)))
        most = self.dimensions * (high - self.anchor_low) * (int(rows.max(initial=0)) - self.row_low)
        self.bits = max(1, int(most).bit_length())
        self.exact = self.bits <= EXACT_BITS
        fields = EXACT_BITS // self.bits if self.exact else WIDE_FIELDS
        self.shifts = [self.bits * i for i in range(fields)]
        shifted = (rows if self.exact else rows.astype(object)) - self.row_low
        self.sums = shifted.sum(axis=1)
        filled = np.concatenate([shifted, np.zeros((-self.count % fields, self.dimensions), shifted.dtype)])
        side_by_side = filled.reshape(-1, fields, self.dimensions)
        packed = sum(side_by_side[:, i] << shift for i, shift in enumerate(self.shifts))
        self.packed = packed.T.astype(np.float64 if self.exact else object)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The exact inner product of each anchor with each row."""
        shifted = (anchors if self.exact else anchors.astype(object)) - self.anchor_low
        wide = shifted.astype(self.packed.dtype) @ self.packed
        wide = wide.astype(np.int64) if self.exact else wide
        mask = (1 << self.bits) - 1
        fields = np.stack([(wide >> shift) & mask for shift in self.shifts], axis=2).reshape(len(anchors), -1)[:, :self.count]
        out = fields + self.anchor_low * self.sums + self.row_low * shifted.sum(axis=1)[:, None] \
            + self.dimensions * self.anchor_low * self.row_low
        return out if self.exact else np.clip(out, -LARGEST, LARGEST).astype(np.int64)


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the earlier place first among equal ones."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _vectors(column: pa.Array) -> list[np.ndarray]:
    flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _matches(rows: DataFrame, anchors: DataFrame, groups: int, least: int, most: int, count: int, scale: int) -> DataFrame:
    """Per anchor and wanted score, the best ``count`` rows of each group.

    ``anchors`` has, besides the columns of ``rows``, an array ``wanted`` of positives
    (place, key, score). Null stands for rows of the anchor's own label, an entry for
    rows of other labels that score between ``least`` and ``most`` percent of it.
    """
    names = ["anchor", "anchor_key", "place", "positive_key", "positive_score", "row", "key", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, blocks, span = None, [], None, (0, 0)

        def packed(low: int, high: int) -> list:
            numbers, keys, labels, vectors = (sum((p[k] for p in held), []) for k in range(4))
            out = []
            for at in range(0, len(keys), BLOCK):
                values = whole_numbers(vectors[at:at + BLOCK], scale)
                out.append((np.array(numbers[at:at + BLOCK]), keys[at:at + BLOCK], np.array(labels[at:at + BLOCK]), values.shape[1], PackedRows(values, low, high)))
            return out

        def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal blocks, span
            vectors = whole_numbers(_vectors(batch.column("vector")), scale)
            low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
            if blocks is None or low < span[0] or high > span[1]:  # packed with room for the anchors seen so far
                span = min(2 * low, span[0]), max(2 * high, span[1])
                blocks = packed(*span)
            numbers, keys, labels, wanted = (batch.column(c).to_pylist() for c in ("number", "key", "label", "wanted"))
            found = []
            for row_numbers, row_keys, row_labels, width, block in blocks:
                fitted = np.zeros((len(vectors), width), vectors.dtype)
                fitted[:, :vectors.shape[1]] = vectors[:, :width]
                for i, scores in enumerate(block.scores(fitted)):
                    same = row_labels == labels[i]
                    for place, positive, score in [(None, None, None)] if wanted[i] is None else [w.values() for w in wanted[i]]:
                        if place is None:
                            fits = np.flatnonzero(same & (row_numbers != numbers[i]))
                        else:
                            fits = np.flatnonzero(~same & (scores >= -(-score * least // 100)) & (scores <= score * most // 100))
                        found += [(numbers[i], keys[i], place, positive, score, int(row_numbers[j]), row_keys[j], int(scores[j]))
                                  for j in fits[first_places(scores[fits], count)].tolist()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 8)], names=names)

        for batch in batches:
            starts = [0, *(np.flatnonzero(np.diff(batch.column("group").to_numpy())) + 1).tolist(), len(batch)]
            for begin, end in zip(starts, starts[1:]):
                part = batch.slice(begin, end - begin)
                if end > begin and part.column("group")[0].as_py() != group:
                    group, held, blocks, span = part.column("group")[0].as_py(), [], None, (0, 0)
                is_anchor = part.column("is_anchor").to_numpy(zero_copy_only=False)
                cut = int(np.searchsorted(is_anchor, True))
                if cut:
                    own = part.slice(0, cut)
                    held.append((own.column("number").to_pylist(), own.column("key").to_pylist(), own.column("label").to_pylist(), _vectors(own.column("vector"))))
                for at in range(cut, len(part), BATCH):
                    if held:
                        yield matched(part.slice(at, BATCH))

    nothing = F.lit(None).cast(anchors.schema["wanted"].dataType)
    dealt = rows.select(F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group"), F.lit(False).alias("is_anchor"), *rows.columns, nothing.alias("wanted"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), F.lit(True).alias("is_anchor"), *rows.columns, "wanted")
    ordered = dealt.union(sent).repartitionById(groups, F.col("group").cast("int")).sortWithinPartitions("group", "is_anchor", F.col("key").asc_nulls_last(), "number")
    return ordered.mapInArrow(search, ", ".join(f"`{n}` long" for n in names))


def _first(matches: DataFrame, by: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), F.col("key").asc_nulls_last(), "row")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is true for the rows to mine negatives for. Each one's ``positives`` best
    rows of its label are paired with the ``negatives`` best rows of other labels that
    score between ``least`` and ``most`` percent of the positive. Higher scores come
    first, smaller keys among equal ones.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "hard-negatives")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    usable = F.col(f"`{label}`").isNotNull() & F.col(f"`{vector}`").isNotNull() & ~F.exists(
        F.col(f"`{vector}`"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(vectors.where(usable).select(
        F.monotonically_increasing_id().alias("number"), F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{label}`").cast("long").alias("label"),
        F.col(f"`{vector}`").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen")), "rows")
    total = rows.count()
    groups = max(1, -(-total // MOST_ROWS), min(spark.sparkContext.defaultParallelism, total // LEAST_ROWS))
    chosen, rows = rows.where("chosen and key is not null").drop("chosen"), rows.drop("chosen")

    wanted = "array<struct<place: bigint, key: bigint, score: bigint>>"
    own = _matches(rows, chosen.withColumn("wanted", F.lit(None).cast(wanted)), groups, least, most, positives, scale)
    own = _first(own, ["anchor"], positives).groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").cast("long").alias("place"), "key", "score"))).alias("wanted"))
    own = stored(chosen.join(own, F.col("number") == F.col("anchor")).drop("anchor"), "positives")
    others = _first(_matches(rows, own, groups, least, most, negatives, scale), ["anchor", "place"], negatives)
    return others.select(F.col("anchor_key").alias("anchor_id"), F.col("positive_key").alias("positive_id"), "rank",
                         F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
