"""Summary statistics of the catalog: per-source, per-region and whole-catalog
measures used by the analysis notebooks, expressed as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.numeric import exact_mean, ratio, rnd
from tremorspark.operators import quantiles

# In the analysis, a strong report has magnitude 5 or more (unrelated to the
# magnitude class label), and a shallow one a depth of at most 70 km.
STRONG_MAGNITUDE = 5.0
SHALLOW_DEPTH_KM = 70.0


def strong_predicate(mag_limit: float = STRONG_MAGNITUDE) -> Column:
    return F.col("magnitude") >= mag_limit


def strong_depth_means(cat: DataFrame, mag_limit: float = STRONG_MAGNITUDE) -> DataFrame:
    """Mean depth (1 decimal) of strong reports per source, plus an overall row
    whose source is null; one pass with a rollup."""
    strong = cat.where((F.col("magnitude") >= mag_limit) & F.col("depth").isNotNull())
    return (strong.rollup("source")
                  .agg(rnd(exact_mean("depth"), 1).alias("avg_depth"))
                  .orderBy(F.col("source").asc_nulls_last()))


def weak_ratio_by_source(cat: DataFrame) -> DataFrame:
    """Share of each source's reports whose category is 'weak' in any case
    (2 decimals); null categories count in the denominator only."""
    weak = F.count_if(F.lower(F.col("category")) == "weak")
    return (cat.groupBy("source")
               .agg(rnd(ratio(weak, F.count(F.lit(1))), 2).alias("weak_ratio"))
               .orderBy("source"))


def strong_counts_by_source(cat: DataFrame, mag_limit: float = STRONG_MAGNITUDE) -> DataFrame:
    """Reports with magnitude >= 5 per source; sources with none are absent."""
    return (cat.where(F.col("magnitude") >= mag_limit)
               .groupBy("source").agg(F.count(F.lit(1)).alias("strong_count"))
               .orderBy("source"))


def top_regions(df: DataFrame, k: int = 20, region: str = "region",
                magnitude: str = "magnitude", depth: str = "depth") -> DataFrame:
    """The k regions (exact text) with most reports, with mean and maximum
    magnitude and depth; ties broken by region in binary order."""
    return (df.where(F.col(region).isNotNull())
              .groupBy(F.col(region).alias("region"))
              .agg(F.count(F.lit(1)).alias("num_quakes"),
                   exact_mean(magnitude).alias("avg_magnitude"),
                   F.max(magnitude).alias("max_magnitude"),
                   exact_mean(depth).alias("avg_depth"),
                   F.max(depth).alias("max_depth"))
              .orderBy(F.col("num_quakes").desc(), F.col("region"))
              .limit(k))


def month_category_stats(df: DataFrame, month: str = "month", category: str = "category",
                         magnitude: str = "magnitude", depth: str = "depth",
                         dense_labels: Sequence[str] | None = None) -> DataFrame:
    """Count of magnitudes and mean magnitude and depth (2 decimals) per month
    name and category, both exact text; rows missing either key are left out.

    With ``dense_labels`` every month present gets a row for every label, with a
    count of 0 and null means where the pair has no report (as a grouping on an
    ordered categorical would show it).
    """
    stats = (df.where(F.col(month).isNotNull() & F.col(category).isNotNull())
               .groupBy(F.col(month).alias("month"), F.col(category).alias("category"))
               .agg(F.count(magnitude).alias("quake_count"),
                    rnd(exact_mean(magnitude), 2).alias("avg_magnitude"),
                    rnd(exact_mean(depth), 2).alias("avg_depth")))
    if dense_labels:
        labels = F.array(*[F.lit(label) for label in dense_labels])
        grid = (df.where(F.col(month).isNotNull()).select(F.col(month).alias("month")).distinct()
                  .select("month", F.explode(labels).alias("category")))
        stats = (grid.join(stats, ["month", "category"], "left")
                     .withColumn("quake_count", F.coalesce(F.col("quake_count"), F.lit(0)).cast("long")))
    return stats.orderBy("month", "category")


def value_counts(df: DataFrame, column: str, keep_null: bool, out: str = "quake_count") -> DataFrame:
    """Rows per exact value of ``column``, most frequent first."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return (src.groupBy(column).agg(F.count(F.lit(1)).alias(out))
               .orderBy(F.col(out).desc(), F.col(column).asc_nulls_first()))


def region_counts(cat: DataFrame) -> DataFrame:
    """Reports per non-null region (exact text), most frequent first."""
    return value_counts(cat, "region", keep_null=False)


def category_counts(cat: DataFrame) -> DataFrame:
    """Reports per category value (exact text), null category included."""
    return value_counts(cat, "category", keep_null=True)


def region_profile(df: DataFrame) -> DataFrame:
    """Per region (exact text): magnitude count, mean and maximum; depth mean and
    maximum; mean latitude and longitude; all to 2 decimals."""
    return (df.where(F.col("region").isNotNull())
              .groupBy("region")
              .agg(F.count("magnitude").alias("mag_count"),
                   rnd(exact_mean("magnitude"), 2).alias("mag_mean"),
                   rnd(F.max("magnitude"), 2).alias("mag_max"),
                   rnd(exact_mean("depth"), 2).alias("depth_mean"),
                   rnd(F.max("depth"), 2).alias("depth_max"),
                   rnd(exact_mean("latitude"), 2).alias("lat_mean"),
                   rnd(exact_mean("longitude"), 2).alias("lon_mean"))
              .orderBy("region"))


def region_means(df: DataFrame) -> DataFrame:
    """Mean magnitude and depth per region (2 decimals), strongest first."""
    return (df.where(F.col("region").isNotNull())
              .groupBy("region")
              .agg(rnd(exact_mean("magnitude"), 2).alias("magnitude"),
                   rnd(exact_mean("depth"), 2).alias("depth"))
              .orderBy(F.col("magnitude").desc_nulls_last(), F.col("region")))


def region_maxima(df: DataFrame) -> DataFrame:
    """Largest magnitude and depth per region, strongest first."""
    return (df.where(F.col("region").isNotNull())
              .groupBy("region")
              .agg(F.max("magnitude").alias("magnitude"), F.max("depth").alias("depth"))
              .orderBy(F.col("magnitude").desc_nulls_last(), F.col("region")))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def distinct_months(cat: DataFrame) -> DataFrame:
    return distinct_values(cat, "month")


def column_statistics(df: DataFrame, column: str = "magnitude") -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of one column."""
    return df.agg(exact_mean(column).alias("mean"),
                  F.stddev_samp(column).alias("std"),
                  F.min(column).alias("min"),
                  F.max(column).alias("max"))


def magnitude_distance_summary(cat: DataFrame) -> DataFrame:
    """Mean and population standard deviation of magnitude, and mean distance to
    Tokyo; each ignores only its own nulls."""
    return cat.agg(exact_mean("magnitude").alias("mean_mag"),
                   F.stddev_pop("magnitude").alias("std_mag"),
                   exact_mean("dist_to_Tokyo").alias("mean_distance"))


def magnitude_moments(cat: DataFrame) -> DataFrame:
    """Per source: mean, population variance and standard deviation of magnitude,
    as three rows, 2 decimals."""
    stats = (cat.where(F.col("magnitude").isNotNull())
                .groupBy("source")
                .agg(exact_mean("magnitude").alias("mean"),
                     F.var_pop("magnitude").alias("variance"),
                     F.stddev_pop("magnitude").alias("std")))
    pairs = F.array(*[F.struct(F.lit(name).alias("statistic"), rnd(F.col(name), 2).alias("magnitude"))
                      for name in ("mean", "variance", "std")])
    return stats.select("source", F.inline(pairs)).orderBy("source", "statistic")


QUARTILES = (0.25, 0.5, 0.75)


def magnitude_quartiles(cat: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of magnitude per source, 2 decimals."""
    rows = quantiles.percentile_rows(cat, "magnitude", ["source"], QUARTILES, "magnitude")
    return rows.select("source", "percentile", rnd("magnitude", 2).alias("magnitude")) \
               .orderBy("source", "percentile")


def approx_magnitude_quartiles(cat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of magnitude per source from a mergeable quantile
    sketch, for columns with too many distinct values for the exact form. The
    value returned has a rank within n / accuracy of ceil(p * n)."""
    qs = (cat.where(F.col("magnitude").isNotNull())
             .groupBy("source")
             .agg(F.percentile_approx("magnitude", list(QUARTILES), accuracy).alias("q")))
    pairs = F.array(*[F.struct(F.lit(p).alias("percentile"), F.col("q")[i].alias("magnitude"))
                      for i, p in enumerate(QUARTILES)])
    return qs.select("source", F.inline(pairs)).orderBy("source", "percentile")


def date_coverage(cat: DataFrame) -> DataFrame:
    """First and last calendar date of each source's reports."""
    return (cat.groupBy("source")
               .agg(F.min(F.to_date("time")).alias("start_date"),
                    F.max(F.to_date("time")).alias("end_date"))
               .orderBy("source"))


def strong_depth_box_stats(cat: DataFrame, mag_limit: float = STRONG_MAGNITUDE) -> DataFrame:
    """Box-plot figures of depth for strong reports per source, plus an overall
    row with null source."""
    strong = cat.where(strong_predicate(mag_limit) & F.col("depth").isNotNull())
    # Each report counts for its source and once more for the overall row.
    groups = F.array(F.struct(F.lit(False).alias("overall"), "source"), F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("source")))
    rows = strong.select("depth", F.inline(groups))
    return quantiles.box_stats(rows, "depth", ["overall", "source"]) \
        .orderBy("overall", F.col("source").asc_nulls_last()).select("source", *quantiles.BOX_COLUMNS)
