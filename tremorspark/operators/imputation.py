"""Filling missing values with a column statistic.

All the statistics a step needs (means and exact medians of several columns)
come from one pass: the columns are stacked into ``(column, value)`` pairs and
reduced to value counts with a hash aggregate (map-side partials), from which
each column's mean (summed exactly) and interpolated median are read. The
result is a one-row table, broadcast back to every partition: its size is fixed,
whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.numeric import exact_sum
from tremorspark.operators.joins import join_per_key
from tremorspark.operators.quantiles import with_running_count

_C, _V, _N = "_column", "_value", "_count"


def column_statistics_row(df: DataFrame, mean_cols: Sequence[str], median_cols: Sequence[str]) -> DataFrame:
    """One row with the mean of each ``mean_cols`` column and the exact median of
    each ``median_cols`` column, under the columns' own names."""
    cols = list(dict.fromkeys([*mean_cols, *median_cols]))
    pairs = F.array(*[F.struct(F.lit(c).alias(_C), F.col(c).cast("double").alias(_V)) for c in cols])
    vc = (df.select(F.inline(pairs)).where(F.col(_V).isNotNull())
            .groupBy(_C, _V).agg(F.count(F.lit(1)).alias(_N)))
    totals = vc.groupBy(_C).agg(F.sum(_N).alias("_total"))
    vc = join_per_key(with_running_count(vc, [_C], _V, _N, "_cum"), totals, [_C])
    h = (F.col("_total") - 1) * F.lit(0.5)
    start = F.col("_cum") - F.col(_N)

    def at(pos):
        return F.max(F.when((start <= pos) & (pos < F.col("_cum")), F.col(_V)))

    per_col = vc.groupBy(_C).agg(
        (exact_sum(_V, F.col(_N)) / F.sum(_N).cast("double")).alias("_mean"),
        at(F.floor(h)).alias("_lo"), at(F.ceil(h)).alias("_hi"), F.max("_total").alias("_total"))
    h2 = (F.col("_total") - 1) * F.lit(0.5)
    per_col = per_col.withColumn(
        "_median", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (h2 - F.floor(h2)))
    out = []
    for c in mean_cols:
        out.append(F.max(F.when(F.col(_C) == c, F.col("_mean"))).alias(c))
    for c in median_cols:
        if c not in mean_cols:
            out.append(F.max(F.when(F.col(_C) == c, F.col("_median"))).alias(c))
    return per_col.agg(*out)


def impute(df: DataFrame, mean_cols: Sequence[str] = (), median_cols: Sequence[str] = ()) -> DataFrame:
    """Nulls in ``mean_cols`` become the column mean and nulls in ``median_cols``
    the column's exact interpolated median, all computed over ``df``."""
    cols = [*mean_cols, *median_cols]
    if not cols:
        return df
    stats = column_statistics_row(df, mean_cols, median_cols)
    renamed = stats.select(*[F.col(c).alias(f"_fill_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(renamed))
    return (joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in cols})
                  .drop(*[f"_fill_{c}" for c in cols]))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls in each column become that column's mean."""
    return impute(df, mean_cols=columns)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls in each column become that column's exact (interpolated) median."""
    return impute(df, median_cols=columns)
