"""Mixing sources to target shares by Pareto order sampling.

Each source has a target number of words. A document's expected number of copies
is its source's target over its source's size (times its own importance, if
given). The whole part of that number is certain. The fraction p is a chance:
documents are ranked by u/(1-u) over p/(1-p), u being random, and the first ones
are taken until the source's words come as near to the target as whole documents
allow.

The rank is never sorted as a whole. A histogram of ranks per source finds the
slice in which the target is met, only that slice is ordered, and its last taken
rank becomes the source's limit. So a source that holds most rows costs no more
than any other.

Odd rows: a null source is a source of its own; a text without words has size 0;
rows that are equal in key and source share one draw, so they are taken or left
together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.llm.words import count_words
from tremorspark.session import run_dir

MAX_REPEATS = 3
SLICES = 4096


def source_targets(sizes: DataFrame, cycle: int = 3, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, weigh 1 to ``cycle``, repeating, and
    share the whole size. A target stops at ``max_repeats`` times its source's size
    and the excess goes to the others by weight. That sharing ends at one level L
    with target = min(limit, L * weight), so L is read off running sums over the
    sources ordered by limit over weight.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn(
        "weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % cycle + 1)
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(max_repeats)
    levels = ranked.withColumns({
        "_limit": limit,
        "_total": F.sum("source_size").over(everything),
        "_met": F.coalesce(F.sum(limit).over(before), F.lit(0.0)),
        "_open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)),
    }).withColumn("_level", (F.col("_total") - F.col("_met")) / F.col("_open"))
    # The first source that its limit does not stop sets the level for all after it.
    first = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.struct(
        (F.col("source_size") / F.col("weight")).alias("at"), F.col("_level").alias("level")))).over(everything)
    return levels.withColumn("_shared", first["level"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("_limit"), F.col("_shared") * F.col("weight")), F.col("_limit")).alias("target"))


def _drawn(key: Column, source: Column, size: Column, importance: Column, seed: int) -> dict[str, Column]:
    # 52 random bits, so the draw is never 0 or 1.
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, source), 12)
    return {"_source": source, "_size": size, "_draw": (bits.cast("double") + 0.5) / float(1 << 52),
            "_importance": F.greatest(F.coalesce(importance.cast("double"), F.lit(0.0)), F.lit(0.0))}


def _with_source(rows: DataFrame, figures: DataFrame) -> DataFrame:
    figures = figures.withColumnRenamed("source", "_s")
    return rows.join(figures, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")


def _ranked(rows: DataFrame, max_repeats: int) -> DataFrame:
    """Certain copies, rank and slice of each document; rank 1 means no chance."""
    expected = F.when(F.col("source_importance") > 0, F.least(
        F.lit(float(max_repeats)), F.col("target") * F.col("_importance") / F.col("source_importance"))).otherwise(F.lit(0.0))
    step = rows.withColumn("_expected", expected).withColumn("_certain", F.floor("_expected").cast("int"))
    p = F.col("_expected") - F.col("_certain")
    odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - p) / p
    step = step.withColumn("_rank", F.when(p > 0, odds / (1 + odds)).otherwise(F.lit(1.0)))
    return step.withColumn("_slice", F.floor(F.col("_rank") * SLICES).cast("int"))


def _limits(light: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """Per source, the slice in which its target is met and the last rank taken there."""
    ranked = _ranked(_with_source(light, targets), max_repeats)
    chance = F.when(F.col("_rank") < 1, F.col("_size")).otherwise(F.lit(0))
    slices = ranked.groupBy("_source", "_slice").agg(
        F.sum(F.col("_certain") * F.col("_size")).alias("sure"), F.sum(chance).alias("words"), F.first("target").alias("target"))
    of_source = Window.partitionBy("_source")
    slices = slices.withColumn("left", F.col("target") - F.sum("sure").over(of_source)).withColumn(
        "upto", F.sum("words").over(of_source.orderBy("_slice")))
    # Where all chances together stay below the target, every document with a chance is taken.
    met = slices.groupBy("_source").agg(
        F.coalesce(F.min(F.when(F.col("upto") >= F.col("left"), F.struct("_slice", (F.col("upto") - F.col("words")).alias("before")))),
                   F.struct(F.lit(SLICES).alias("_slice"), F.lit(0).cast("long").alias("before"))).alias("at"),
        F.first("left").alias("left"))
    met = met.select(F.col("_source").alias("source"), F.col("at._slice").alias("at"), F.col("at.before").alias("before"), "left")
    inside = _with_source(ranked, met).where((F.col("_slice") == F.col("at")) & (F.col("_rank") < 1))
    steps = inside.groupBy("_source", "_rank").agg(
        F.sum("_size").alias("words"), F.first("before").alias("before"), F.first("left").alias("left"))
    over = F.col("before") + F.sum("words").over(of_source.orderBy("_rank")) - F.col("left")
    steps = steps.withColumn("over", over)
    nearer = F.abs("over") <= F.abs(F.col("over") - F.col("words"))
    last = steps.where(nearer).groupBy("_source").agg(F.max("_rank").alias("last"))
    return _with_source(met.select(F.col("source").alias("_source"), "at"),
                        last.withColumnRenamed("_source", "source")).withColumnRenamed("_source", "source")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        importance: Column | None = None, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Input columns with these names are replaced. The documents' sizes and the few
    figures per source are written to the shared folder, so texts are counted
    twice at most and Spark knows how small the figures are when it joins them.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "source-mix")
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    figures = _drawn(F.col(f"`{key}`"), F.col(f"`{source}`"), count_words(F.col(f"`{text}`")),
                     F.lit(1.0) if importance is None else importance, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"), *[v.alias(k) for k, v in figures.items()])

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    light = stored(rows.drop("_row"), "sizes")
    sums = stored(light.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.sum(F.col("_size") * F.col("_importance")).alias("source_importance")), "sources")
    shares = source_targets(sums.select("source", "source_size")).withColumnRenamed("source", "_source")
    targets = stored(_with_source(shares, sums.drop("source_size")).withColumnRenamed("_source", "source"), "targets")
    limits = stored(_limits(light, targets, max_repeats), "limits")

    ranked = _with_source(_ranked(_with_source(rows, targets), max_repeats), limits)
    taken = (F.col("_slice") < F.col("at")) | F.coalesce(F.col("_rank") <= F.col("last"), F.lit(False))
    return ranked.select("_row.*", F.col("_size").alias("size"), "source_size", "target",
                         (F.col("_certain") + F.when(taken, 1).otherwise(0)).alias("copies"))


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per copy, with ``columns`` only."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select(*[F.col(f"`{c}`") for c in columns])
