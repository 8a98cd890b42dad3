"""Chart-ready tables: histogram bins, box-plot figures and pivoted counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorspark.functions import classify
from tremorspark.operators import quantiles
from tremorspark.operators.reports import distance_ring

DEPTH_BINS = 30
MAGNITUDE_BINS = 15


def depth_histogram(cat: DataFrame, bins: int = DEPTH_BINS) -> DataFrame:
    """Equal-width depth bins from the minimum to the maximum depth."""
    return quantiles.histogram(cat, "depth", [], bins).orderBy("bin")


def magnitude_histograms(cat: DataFrame, bins: int = MAGNITUDE_BINS) -> DataFrame:
    """Equal-width magnitude bins per source, each over the source's own range."""
    return quantiles.histogram(cat, "magnitude", ["source"], bins).orderBy("source", "bin")


def depth_zone_box_stats(cat: DataFrame) -> DataFrame:
    """Box-plot figures of magnitude per depth zone, in zone order."""
    zoned = (cat.where(F.col("depth").isNotNull() & F.col("magnitude").isNotNull())
                .select(classify.depth_zone("depth").alias("depth_zone"), "magnitude"))
    return (quantiles.box_stats(zoned, "magnitude", ["depth_zone"])
                     .select("depth_zone", *quantiles.BOX_COLUMNS)
                     .orderBy(classify.depth_zone_order("depth_zone")))


def density_matrix(spark: SparkSession, cat: DataFrame) -> DataFrame:
    """The 4 by 4 zone counts as a latitude-by-longitude matrix; every latitude
    zone is present and empty cells are 0."""
    lat, lon = F.col("latitude"), F.col("longitude")
    zoned = (cat.where(classify.in_zone_box(lat, lon))
                .select(classify.lat_zone_index(lat).alias("lat_zone"),
                        classify.lon_zone_index(lon).alias("lon_zone")))
    wide = zoned.groupBy("lat_zone").pivot("lon_zone", [1, 2, 3, 4]).count()
    rows = spark.range(1, len(classify.LAT_ZONES) + 1).select(
        F.col("id").cast("int").alias("lat_zone"),
        classify.zone_label(F.col("id").cast("int"), classify.LAT_ZONES).alias("lat_range"))
    return (F.broadcast(rows).join(wide, "lat_zone", "left")
             .select("lat_range", *[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"lon_{i}")
                                    for i in range(1, 5)])
             .orderBy("lat_range"))


# Rings are at most half the Earth's circumference from Tokyo, so there are at
# most 401 rings of 50 km: the pivot below has a proven column bound.
MAX_RING_KM = 20050.0


def _ring_name(ring: int) -> str:
    return "km_below_0" if ring < 0 else f"km_beyond_{MAX_RING_KM:.0f}" if ring > MAX_RING_KM else f"km_{ring}"


def distance_strip(cat: DataFrame, width_km: float = 50.0) -> DataFrame:
    """One row of report counts with one column per distance ring present,
    named ``km_<ring start>``, in ring order. Reports at impossible distances are
    counted in ``km_below_0`` and ``km_beyond_20050``."""
    rings = (cat.where(F.col("dist_to_Tokyo").isNotNull())
                .select(distance_ring("dist_to_Tokyo", width_km).alias("ring"))
                .select(F.when(F.col("ring") < 0, -1).when(F.col("ring") > MAX_RING_KM, int(MAX_RING_KM) + 1)
                         .otherwise(F.col("ring").try_cast("long")).cast("long").alias("ring"))
                .groupBy("ring").agg(F.count(F.lit(1)).alias("n")))
    present = sorted(r["ring"] for r in rings.select("ring").collect())
    if not present:
        return rings.limit(0).select(F.lit(None).cast("long").alias("km_none"))
    wide = rings.groupBy().pivot("ring", present).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(_ring_name(v))
                         for v in present])
