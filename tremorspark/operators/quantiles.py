"""Exact percentiles, box-plot figures and equal-width histograms.

Exact percentiles are computed from a table of value counts per group rather
than by holding every value of a group in one task: the rows are first reduced to
``(group, value, count)`` with a hash aggregate (map-side partial), then a running
count per group locates the ranks around each percentile. A column may have very many
distinct values, so they are not put in order all at once: a sketch of the distinct values
cuts each group into ranges of about equal size, each range is ordered by itself, and the
ranges' totals are added up. The result is exact, wherever the sketch cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.operators.joins import join_per_key

_V, _N, _CUM, _TOTAL = "_value", "_count", "_cum_end", "_total"


RANGES = 64


def with_running_count(counts: DataFrame, groups: Sequence[str], value: str, n: str, out: str) -> DataFrame:
    """``counts`` (one row per group and value) with the sum of ``n`` up to each value, itself included."""
    cuts = [i / RANGES for i in range(1, RANGES)]
    ranges = counts.groupBy(*groups).agg(F.percentile_approx(value, cuts, 1000).alias("_cuts"))
    cut = join_per_key(counts, ranges, groups) if groups else counts.crossJoin(F.broadcast(ranges))
    cut = cut.withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    totals = cut.groupBy(*groups, "_range").agg(F.sum(n).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*groups).orderBy("_range")) - F.col("_sum")
    totals = totals.withColumn("_before", before).drop("_sum")
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return join_per_key(cut, totals, [*groups, "_range"]).withColumn(out, F.col("_before") + F.sum(n).over(inside)) \
        .drop("_range", "_before")


def value_counts(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """(groups..., _value, _count, _cum_end, _total) for non-null values, with the
    running count in ascending value order."""
    vc = (df.where(F.col(value).isNotNull())
            .groupBy(*groups, F.col(value).alias(_V))
            .agg(F.count(F.lit(1)).alias(_N)))
    totals = vc.groupBy(*groups).agg(F.sum(_N).alias(_TOTAL))
    return join_groups(with_running_count(vc, groups, _V, _N, _CUM), totals, groups)


def _value_at(pos: Column) -> Column:
    """Aggregate over a value-count table: the value at 0-based rank ``pos``."""
    start = F.col(_CUM) - F.col(_N)
    return F.max(F.when((start <= pos) & (pos < F.col(_CUM)), F.col(_V)))


def join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], how: str = "inner",
                extra: Sequence[str] = ()) -> DataFrame:
    """Join on the group columns treating null as a value. Without groups the
    right side must be a single row, which is broadcast."""
    keys = [*groups, *extra]
    if not keys:
        return left.crossJoin(F.broadcast(right))
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _p_name(p: float) -> str:
    return f"_p{int(round(p * 10000))}"


def interpolated_percentiles(vc: DataFrame, groups: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """One row per group with a column per percentile: the value at position
    (n - 1) * p of the sorted values, interpolated linearly between neighbours."""
    aggs = [F.max(_TOTAL).alias(_TOTAL)]
    for p in ps:
        h = (F.col(_TOTAL) - 1) * F.lit(p)
        aggs.append(_value_at(F.floor(h)).alias(_p_name(p) + "_lo"))
        aggs.append(_value_at(F.ceil(h)).alias(_p_name(p) + "_hi"))
    per_group = vc.groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups]
    for p in ps:
        h = (F.col(_TOTAL) - 1) * F.lit(p)
        frac = h - F.floor(h)
        lo, hi = F.col(_p_name(p) + "_lo"), F.col(_p_name(p) + "_hi")
        cols.append((lo + (hi - lo) * frac).alias(_p_name(p)))
    return per_group.select(*cols, F.col(_TOTAL))


def percentile_rows(df: DataFrame, value: str, groups: Sequence[str], ps: Sequence[float],
                    out_value: str, out_p: str = "percentile") -> DataFrame:
    """Long form: one row per group and percentile."""
    wide = interpolated_percentiles(value_counts(df, value, groups), groups, ps)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias(out_p), F.col(_p_name(p)).alias(out_value))
                      for p in ps])
    return wide.select(*groups, F.inline(pairs))


BOX_COLUMNS = ("q1", "median", "q3", "whisker_lo", "whisker_hi", "outlier_count")


def box_stats(df: DataFrame, value: str, groups: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Box-plot figures per group: interpolated quartiles, whiskers at the furthest
    values within ``whis`` IQR of the quartiles, and the count of values beyond."""
    vc = value_counts(df, value, groups)
    quart = interpolated_percentiles(vc, groups, (0.25, 0.5, 0.75)).select(
        *groups,
        F.col(_p_name(0.25)).alias("q1"),
        F.col(_p_name(0.5)).alias("median"),
        F.col(_p_name(0.75)).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    quart = quart.withColumn("_lo_fence", F.col("q1") - F.lit(whis) * iqr) \
                 .withColumn("_hi_fence", F.col("q3") + F.lit(whis) * iqr)
    # One row per group: small, so adaptive execution broadcasts it when it is.
    joined = join_groups(vc, quart, groups)
    v = F.col(_V)
    inside = (v >= F.col("_lo_fence")) & (v <= F.col("_hi_fence"))
    return (joined.groupBy(*groups)
                  .agg(F.first("q1").alias("q1"), F.first("median").alias("median"),
                       F.first("q3").alias("q3"),
                       F.min(F.when(inside, v)).alias("whisker_lo"),
                       F.max(F.when(inside, v)).alias("whisker_hi"),
                       F.sum(F.when(~inside, F.col(_N)).otherwise(0)).cast("long")
                       .alias("outlier_count")))


def histogram(df: DataFrame, value: str, groups: Sequence[str], bins: int) -> DataFrame:
    """Equal-width bins from each group's minimum to its maximum (±0.5 when they
    are equal). Edge k is lo + k * w; a value's bin is the number of inner edges
    at or below it, so bins are half-open except the last. Empty bins are kept.

    Returns (groups..., bin, bin_lo, bin_hi, quake_count).
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias(_V))
    bounds = (vals.groupBy(*groups).agg(F.min(_V).alias("_min"), F.max(_V).alias("_max"))
                  .select(*groups,
                          F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                           .otherwise(F.col("_min")).alias("_lo"),
                          F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                           .otherwise(F.col("_max")).alias("_hi"))
                  .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))))
    # Per-group bounds: broadcast when small, salted otherwise, so a hot group
    # never lands in one task.
    located = join_per_key(vals, bounds, groups) if groups else vals.crossJoin(F.broadcast(bounds))
    lo, w, v = F.col("_lo"), F.col("_w"), F.col(_V)

    def edge(k: Column) -> Column:
        return lo + k * w

    guess = F.least(F.greatest(F.floor((v - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    exact = (F.when((guess > 0) & (v < edge(guess)), guess - 1)
              .when((guess < bins - 1) & (v >= edge(guess + 1)), guess + 1)
              .otherwise(guess))
    counts = located.groupBy(*groups, exact.alias("bin")).agg(F.count(F.lit(1)).alias("quake_count"))
    all_bins = bounds.where(F.col("_lo").isNotNull()).select(*groups, "_lo", "_hi", "_w",
                             F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return (join_groups(all_bins, counts, groups, "left", extra=["bin"])
                    .select(*groups, b.cast("int").alias("bin"),
                            edge(b).alias("bin_lo"),
                            F.when(b == bins - 1, F.col("_hi")).otherwise(edge(b + 1)).alias("bin_hi"),
                            F.coalesce(F.col("quake_count"), F.lit(0)).cast("long").alias("quake_count")))
