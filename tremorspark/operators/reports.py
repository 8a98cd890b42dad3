"""The named catalog reports.

Thirteen reports feed the charts (magnitude histograms, daily activity, scatter
plots, box plots, heat maps, rings around Tokyo, regional tables, top events and
outliers); a few more are the documented example queries. Every report is a
function of the catalog DataFrame and is expressed with built-in operators, so
Catalyst prunes the scan to the columns a report needs and pushes its filters
into the Parquet reader.

Reports that compare regions (or sources) ignoring case and accents group in two
stages, see ``tremorspark.operators.grouping``. Rounded means use an exact
decimal sum so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorspark.functions import classify
from tremorspark.functions.numeric import exact_mean, exact_sum, ratio, rnd
from tremorspark.operators.grouping import group_folded
from tremorspark.sources.schemas import CATALOG_COLUMNS


def magnitudes_by_source(cat: DataFrame) -> DataFrame:
    """Source and magnitude of every report that has a magnitude."""
    return cat.where(F.col("magnitude").isNotNull()).select("source", "magnitude")


def daily_activity(cat: DataFrame) -> DataFrame:
    """Reports with a magnitude per UTC day: count and mean magnitude (2 decimals)."""
    return (cat.where(F.col("magnitude").isNotNull())
               .groupBy(F.to_date("time").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_quakes"),
                    rnd(exact_mean("magnitude"), 2)
                    .alias("avg_magnitude"))
               .orderBy("day"))


def depth_magnitude_series(cat: DataFrame) -> DataFrame:
    """Depth against magnitude for reports having both, strongest first."""
    return (cat.where(F.col("depth").isNotNull() & F.col("magnitude").isNotNull())
               .orderBy(F.col("magnitude").desc(), F.col("id"))
               .select("depth", "magnitude", "region", "source"))


def magnitude_timeline(cat: DataFrame) -> DataFrame:
    """Time and magnitude of every report with a magnitude, oldest first."""
    return (cat.where(F.col("magnitude").isNotNull())
               .orderBy("time", "id")
               .select("time", "magnitude", "region", "source"))


def depth_zones(cat: DataFrame) -> DataFrame:
    """Each report with depth and magnitude labelled by depth zone, in zone order."""
    zone = classify.depth_zone("depth")
    return (cat.where(F.col("depth").isNotNull() & F.col("magnitude").isNotNull())
               .select(zone.alias("depth_zone"), "magnitude", "id")
               .orderBy(classify.depth_zone_order("depth_zone"), "id")
               .select("depth_zone", "magnitude"))


def grid_density(cat: DataFrame, cell_digits: int = 1) -> DataFrame:
    """Reports per 0.1-degree cell (half-even rounding), busiest cells first."""
    return (cat.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .groupBy(rnd("latitude", cell_digits).alias("lat"),
                        rnd("longitude", cell_digits).alias("lon"))
               .agg(F.count(F.lit(1)).alias("quake_count"))
               .orderBy(F.col("quake_count").desc(), "lat", "lon"))


def _zoned(cat: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (cat.where(classify.in_zone_box(lat, lon))
               .select(classify.lat_zone_index(lat).alias("lat_zone"),
                       classify.lon_zone_index(lon).alias("lon_zone")))


def zone_density(cat: DataFrame) -> DataFrame:
    """Reports in the labelled 4 by 4 zone grid over the Japan box."""
    counts = _zoned(cat).groupBy("lat_zone", "lon_zone").agg(F.count(F.lit(1)).alias("quake_count"))
    return (counts.orderBy("lat_zone", "lon_zone")
                  .select(classify.zone_label(F.col("lat_zone"), classify.LAT_ZONES).alias("lat_range"),
                          classify.zone_label(F.col("lon_zone"), classify.LON_ZONES).alias("lon_range"),
                          "quake_count"))


def distance_ring(dist: str = "dist_to_Tokyo", width_km: float = 50.0):
    return (F.floor(F.col(dist) / F.lit(width_km)) * F.lit(width_km)).cast("double")


def distance_bands(cat: DataFrame, width_km: float = 50.0) -> DataFrame:
    """Reports per 50 km ring of stored distance from Tokyo: count, mean magnitude
    (2 decimals) and mean depth (1 decimal)."""
    return (cat.where(F.col("dist_to_Tokyo").isNotNull())
               .groupBy(distance_ring("dist_to_Tokyo", width_km).alias("distance_range"))
               .agg(F.count(F.lit(1)).alias("quake_count"),
                    rnd(exact_mean("magnitude"), 2)
                    .alias("avg_magnitude"),
                    rnd(exact_mean("depth"), 1).alias("avg_depth"))
               .orderBy("distance_range"))


def month_region_counts(cat: DataFrame) -> DataFrame:
    """Reports per month name and region (regions ignoring case and accents);
    month alphabetically, then count descending."""
    out = group_folded(cat, ["region"], ["month"],
                       partial={"n": F.count(F.lit(1))},
                       merge={"total_quakes": F.sum("n")})
    return (out.select("month", "region", "total_quakes")
               .orderBy(F.col("month").asc_nulls_first(), F.col("total_quakes").desc(),
                        F.col("region")))


def region_source_magnitude(cat: DataFrame) -> DataFrame:
    """Mean magnitude (2 decimals) and count per region and source, both compared
    ignoring case (and accents), highest mean first."""
    out = group_folded(cat.where(F.col("magnitude").isNotNull()), ["region", "source"], [],
                       partial={"n": F.count(F.lit(1)), "s": exact_sum("magnitude")},
                       merge={"total_quakes": F.sum("n"), "s": F.sum("s")})
    return (out.select("region", "source",
                       rnd(ratio(F.col("s"), F.col("total_quakes")), 2).alias("avg_magnitude"),
                       "total_quakes")
               .orderBy(F.col("avg_magnitude").desc(), F.col("total_quakes").desc(),
                        F.col("region"), F.col("source")))


def top_strongest(cat: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest reports; later time breaks ties, then the lower id."""
    return (cat.where(F.col("magnitude").isNotNull())
               .orderBy(F.col("magnitude").desc(), F.col("time").desc(), F.col("id"))
               .limit(k)
               .select("time", "region", "source", "magnitude", "depth"))


def region_depth_extremes(cat: DataFrame) -> DataFrame:
    """Shallowest and deepest depth per region (ignoring case and accents),
    deepest regions first."""
    out = group_folded(cat.where(F.col("depth").isNotNull()), ["region"], [],
                       partial={"lo": F.min("depth"), "hi": F.max("depth")},
                       merge={"min_depth": F.min("lo"), "max_depth": F.max("hi")})
    return out.orderBy(F.col("max_depth").desc(), F.col("region"))


# Plausible ranges: a report outside any of them is an outlier.
OUTLIER_BOUNDS = {
    "latitude": (20.0, 50.0),
    "longitude": (120.0, 155.0),
    "depth": (0.0, 700.0),
    "magnitude": (0.0, 10.0),
}


def outlier_predicate(bounds: dict[str, tuple[float, float]] = OUTLIER_BOUNDS):
    """Any bounded column outside its range, as comparisons the Parquet reader
    can evaluate (use with ``read_catalog(where=...)``)."""
    cond = F.lit(False)
    for c, (lo, hi) in bounds.items():
        cond = cond | (F.col(c) < lo) | (F.col(c) > hi)
    return cond


def find_outliers(cat: DataFrame, bounds: dict[str, tuple[float, float]] = OUTLIER_BOUNDS) -> DataFrame:
    """Reports with a coordinate, depth or magnitude outside its plausible range
    (bounds inclusive; a null alone is never an outlier)."""
    cond = F.lit(False)
    for c, (lo, hi) in bounds.items():
        cond = cond | F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))
    return cat.where(cond).select(*CATALOG_COLUMNS)


def daily_counts(cat: DataFrame) -> DataFrame:
    """All reports per UTC day."""
    return (cat.groupBy(F.to_date("time").alias("day"))
               .agg(F.count(F.lit(1)).alias("total_quakes"))
               .orderBy("day"))


def region_month_number_counts(cat: DataFrame) -> DataFrame:
    """Reports per region (ignoring case and accents) and calendar month number."""
    out = group_folded(cat, ["region"], [F.month("time").alias("month_number")],
                       partial={"n": F.count(F.lit(1))},
                       merge={"quake_count": F.sum("n")})
    return (out.select("region", F.col("month_number").cast("int").alias("month_number"),
                       "quake_count")
               .orderBy(F.col("region"), F.col("month_number")))


def source_magnitude(cat: DataFrame) -> DataFrame:
    """Mean magnitude per source (exact text), not rounded."""
    return (cat.groupBy("source")
               .agg(exact_mean("magnitude").alias("avg_magnitude"))
               .orderBy("source"))


# The thirteen reports exported by ``export_reports``, in export order.
NAMED_REPORTS = {
    "magnitudes_by_source": magnitudes_by_source,
    "daily_activity": daily_activity,
    "depth_magnitude_series": depth_magnitude_series,
    "magnitude_timeline": magnitude_timeline,
    "depth_zones": depth_zones,
    "grid_density": grid_density,
    "zone_density": zone_density,
    "distance_bands": distance_bands,
    "month_region_counts": month_region_counts,
    "region_source_magnitude": region_source_magnitude,
    "top_strongest": top_strongest,
    "region_depth_extremes": region_depth_extremes,
    "find_outliers": find_outliers,
}
