"""How filters of a cleaning chain overlap, for every order in which they could run.

Filters that reject the same rows hide each other's effect: what a step removes depends
on the steps before it. Here each row is reduced to the set of filters it fails, and the
few different sets stand for all rows.

In any order, a row leaves at the first filter it fails. Orders are numbered as in a
dictionary (the Lehmer rank), so all orders with the same beginning have neighbouring
numbers, and a set's removal at a given step covers whole intervals of them. The audit
adds each set's count where an interval begins and takes it off where it ends; running
sums over the numbers then give every order's figures at once, whatever the number of rows.

Odd rows: a null text is an empty one; a null part is the empty string; a row with a null
key comes after all others, so it is a later copy of any row with its text; rows that
repeat a key and its text are no copies of each other; labels that repeat a key count if
any of them is set; an empty table has no parts and gives no rows. Clashing column names do
no harm, as only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.llm.words import words

COUNTS = ("n", "good", "toxic")


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """(failed set as bits, step, first rank, rank after the last) for all orders of ``filters``.

    A beginning of an order removes, at its last step, the sets that hold this step's
    filter and none of the earlier ones.
    """
    out = []

    def extend(step: int, open_filters: Sequence[int], first: int) -> None:
        size = factorial(len(open_filters) - 1)
        for digit, own in enumerate(open_filters):
            begin = first + digit * size
            later = [f for f in open_filters if f != own]
            for k in range(len(later) + 1):
                out.extend((sum(1 << f for f in (own, *others)), step, begin, begin + size) for others in combinations(later, k))
            if later:
                extend(step + 1, later, begin)

    extend(1, range(filters), 0)
    return out


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array of booleans ``_fails``: too short, too repetitive, too many capitals, special symbols."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    step = docs.withColumn("_words", words(whole))
    n_words = F.size("_words")
    capitals = F.char_length(whole) - F.char_length(F.regexp_replace(whole, "[A-Z]+", ""))
    return step.withColumn("_fails", F.array(
        n_words < 200, 100 * F.size(F.array_distinct("_words")) < 50 * n_words,
        100 * capitals > 3 * F.char_length(whole), whole.rlike("[#$%&*|]"))).drop("_words")


def failed_sets(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Rows per ``part`` and set of failed filters (``mask``): ``n``, and of these ``good`` and ``toxic`` ones.

    The last filter removes later copies: a row fails it if a smaller key has the same
    text. Copies are counted together before they meet, so a text's number of copies
    does not matter.
    """
    judged = text_failures(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.col(f"`{part}`").alias("part")))
    flags = F.col("_fails")
    bits = sum((F.when(flags[i], 1 << i).otherwise(0) for i in range(1, 4)), F.when(flags[0], 1).otherwise(0))
    light = judged.select("key", F.coalesce("part", F.lit("")).alias("part"), bits.alias("mask"),
                          F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("same"))
    marks = labels.groupBy(F.col(f"`{key}`").alias("marked")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    light = light.join(marks, F.col("key") == F.col("marked"), "left").fillna(0, ["good", "toxic"])

    alike = ["same", "part", "mask", "good", "toxic"]
    counted = light.groupBy(*alike, "key").agg(F.count("*").alias("n"))
    first = F.struct(F.col("key").isNull().alias("missing"), "key", "n")
    counted = counted.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    smallest = F.min(F.struct("first.missing", "first.key")).over(Window.partitionBy("same"))
    originals = F.when(F.struct("first.missing", "first.key").eqNullSafe(smallest), F.col("first.n")).otherwise(F.lit(0))
    split = counted.withColumn("originals", originals).select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("originals").alias("n")),
        F.struct(F.col("mask").bitwiseOR(16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))).alias("set"))
    return split.groupBy("part", "set.mask").agg(
        F.sum("set.n").alias("n"), F.sum(F.col("set.n") * F.col("good")).alias("good"), F.sum(F.col("set.n") * F.col("toxic")).alias("toxic"))


def audit_orders(sets: DataFrame, names: str) -> DataFrame:
    """Figures of every step of every order of the filters ``names`` (one letter each), per part.

    ``sets`` has ``part``, ``mask`` (bit i: fails the i-th filter), ``n``, ``good`` and
    ``toxic``. The result has one row per part, order and step, with rows ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` among the
    removed, and ``shapley``: what its filter removes, summed over all orders.
    """
    spark, count = sets.sparkSession, len(names)
    orders = ["".join(p) for p in permutations(names)]
    sets = sets.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    intervals = spark.createDataFrame(removal_intervals(count), "failed int, step int, begin int, after int")

    def changed(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS])

    changes = sets.join(F.broadcast(intervals), F.col("mask") == F.col("failed")).select(
        "part", "step", F.explode(F.array(changed("begin", 1), changed("after", -1))).alias("change")).select("part", "step", "change.*")
    parts = sets.groupBy("part").agg(F.sum("n").alias("total"))
    nothing = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(count))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).alias(c) for c in COUNTS])
    steps = changes.unionByName(nothing).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS]).where(f"rank < {len(orders)}")
    upto = Window.partitionBy("part", "step").orderBy("rank")
    steps = steps.select("part", "step", "rank", *[F.sum(c).over(upto).alias(c) for c in COUNTS])

    steps = steps.withColumn("filter_order", F.array(*map(F.lit, orders))[F.col("rank")])
    steps = steps.withColumn("filter", F.col("filter_order").substr(F.col("step"), F.lit(1)))
    failing = sets.select("part", "mask", "n", F.posexplode(F.array(*map(F.lit, names))).alias("bit", "name")) \
        .where(F.expr("(mask & shiftleft(1, bit)) != 0")).groupBy(F.col("part").alias("p"), "name").agg(
            F.sum("n").alias("fails"), F.sum(F.when(F.expr("mask = shiftleft(1, bit)"), F.col("n")).otherwise(0)).alias("only"))
    figures = steps.join(failing, (F.col("part") == F.col("p")) & (F.col("filter") == F.col("name")), "left").join(
        parts.withColumnRenamed("part", "whole"), F.col("part") == F.col("whole"))
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return figures.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.coalesce("fails", F.lit(0)) - F.col("n")).alias("redundant"), F.coalesce("only", F.lit(0)).cast("long").alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"), "filter")
