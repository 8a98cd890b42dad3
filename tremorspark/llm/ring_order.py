"""Rows in the order of their keys, each beside the one after it, in one shuffle.

Keys are cut into ranges of about equal size, in two steps, so that a few numbers per range
are all that is needed to find a key's range. Each range also gets a copy of the first row
of the next one, marked ``EXTRA``, and the last range that of the first: the order is a ring.
So whatever a row needs to know of the row after it, now or after further columns have been
worked out, is found within its range.

Odd rows: rows without a key come last; among equal keys the text's hash decides, and
rows that are equal in both follow one another; a single row follows itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a range in large tables. One row in so many is sent to every task, without its text.
RANGE_ROWS = 50_000
LEAST_ROWS = 500
RANGE, EXTRA, _KEY, _TIE = "_range", "_extra", "_ring_key", "_ring_tie"
_AFTER_ALL = (1 << 63) - 1


def _place(cuts: Column, key: Column) -> Column:
    return F.size(F.filter(cuts, lambda c: c < key))


def in_ring(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in ranges, with the extra rows. Use ``following`` next, and drop the extra rows in the end."""
    spark = docs.sparkSession
    keyed = docs.withColumns({_KEY: F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(_AFTER_ALL)), _TIE: F.xxhash64(F.col(f"`{text}`"))})
    total = docs.count()
    ranges = max(total // RANGE_ROWS, min(4 * spark.sparkContext.defaultParallelism, total // LEAST_ROWS), 1)
    steps = max(1, round(ranges ** 0.5))
    shares = F.array(*[F.lit(i / steps) for i in range(1, steps)]) if steps > 1 else F.array(F.lit(1.0))
    coarse = keyed.agg(F.percentile_approx(_KEY, shares, 10_000)).first()[0] or []  # about the root of the number of ranges
    coarse = F.array(*map(F.lit, coarse)).cast("array<bigint>")
    fine = keyed.groupBy(_place(coarse, F.col(_KEY)).alias("_coarse")).agg(F.percentile_approx(_KEY, shares, 10_000).alias("_cuts"))
    placed = keyed.withColumn("_at", _place(coarse, F.col(_KEY))).join(F.broadcast(fine), F.col("_at") == F.col("_coarse"))
    placed = placed.withColumn(RANGE, F.col("_at") * (steps + 1) + _place(F.col("_cuts"), F.col(_KEY))).drop("_at", "_coarse", "_cuts")

    firsts = placed.groupBy(RANGE).agg(F.min(F.struct(_KEY, _TIE)).alias("first"))
    before = F.coalesce(F.lag(RANGE).over(Window.orderBy(RANGE)), F.max(RANGE).over(Window.partitionBy()))
    firsts = firsts.select(before.alias("_before"), F.col(f"first.{_KEY}").alias("_k"), F.col(f"first.{_TIE}").alias("_t"))
    extra = keyed.join(F.broadcast(firsts), (F.col(_KEY) == F.col("_k")) & (F.col(_TIE) == F.col("_t"))).withColumn(RANGE, F.col("_before"))
    extra = extra.dropDuplicates([RANGE]).drop("_k", "_t", "_before")
    return placed.withColumn(EXTRA, F.lit(False)).unionByName(extra.withColumn(EXTRA, F.lit(True)))


def following(column: str) -> Column:
    """``column`` of the next row in the ring; null for extra rows."""
    return F.lead(column).over(Window.partitionBy(RANGE).orderBy(EXTRA, _KEY, _TIE))
