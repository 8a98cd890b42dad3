"""Making agencies comparable: one magnitude scale and one naming of regions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.geo import EARTH_RADIUS_KM, haversine_km
from tremorspark.functions.numeric import rnd
from tremorspark.operators.cells import cell_of, reached_cells
from tremorspark.operators.matching import pair_reports

SCALE = (0.0, 10.0)  # magnitudes outside are faulty
GLOBE_KM = math.pi * EARTH_RADIUS_KM * 1.01  # beyond any distance
GROWTH = 4


def uniform_magnitudes(cat: DataFrame, target: str = "USGS", max_seconds: int = 60, max_km: float = 100.0) -> DataFrame:
    """Each report's magnitude on the scale of the ``target`` source.

    Per other source a straight line is fitted through the pairs of its reports with
    those of the target. Magnitudes outside ``SCALE`` are neither fitted nor converted,
    nor are those of a source whose pairs hold fewer than two different magnitudes."""
    target = target.upper()
    pairs = pair_reports(cat, max_seconds, max_km, carry=("magnitude",))
    is_a = F.upper("a.source") == target
    pairs = pairs.where(is_a | (F.upper("b.source") == target)).select(
        F.when(is_a, F.col("b")).otherwise(F.col("a")).alias("own"), F.when(is_a, F.col("a")).otherwise(F.col("b")).alias("aim"))
    x, y = F.col("own.magnitude"), F.col("aim.magnitude")
    lines = pairs.where(x.between(*SCALE) & y.between(*SCALE)).groupBy(F.upper("own.source").alias("_source")).agg(
        F.regr_slope(y, x).alias("_slope"), F.avg(x).alias("_x"), F.avg(y).alias("_y"), F.min(x).alias("_low"), F.max(x).alias("_high"))
    lines = lines.where("_low < _high").drop("_low", "_high")
    converted = F.when(F.upper("source") == target, F.col("magnitude")).otherwise(
        F.col("_y") + F.col("_slope") * (F.col("magnitude") - F.col("_x")))
    return cat.join(lines, F.upper("source") == F.col("_source"), "left").select(
        "id", "source", "magnitude", F.when(F.col("magnitude").between(*SCALE), converted).alias("uniform_magnitude"))


def _first_radius(places: DataFrame) -> float:
    """A radius in km within which a report sees a few places, by how densely they lie."""
    degree = places.groupBy(F.floor("latitude"), F.floor("longitude")).count()
    density = degree.agg(F.avg("count")).first()[0] or 1.0
    return max(0.05, 100.0 / math.sqrt(density))


def common_regions(cat: DataFrame, folder: str, agency: str = "GEOFON") -> DataFrame:
    """Each report with the region of the nearest place that ``agency`` names.

    Its own reports with a region are the named places and keep theirs. All others look
    within a radius that suits the places' density; those that find none look again
    within a larger one. So a report meets only places nearby, however many there are in
    all. Reports without a position neither give nor get a name. Each search is a table in
    ``folder``."""
    spark = cat.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named: Column = F.coalesce((F.upper("source") == agency.upper()) & F.col("region").rlike(r"[^\s\p{Z}]"), F.lit(False))
    rows = stored(cat.select("id", "region", "latitude", "longitude", named.alias("named")), "reports")
    # Of places at one position only the smallest id can win.
    places = stored(rows.where("named and latitude is not null and longitude is not null").groupBy("latitude", "longitude").agg(
        F.min(F.struct("id", "region")).alias("place")), "places")
    own = rows.where("named").select("id", "region", F.col("region").alias("common_region"), F.col("id").alias("named_by"),
                                     F.lit(0.0).alias("distance_km"))
    others = rows.where("not named").drop("named")
    empty = F.lit(None)
    unplaced = others.where("latitude is null or longitude is null")
    left, radius, number, found = others.where("latitude is not null and longitude is not null"), _first_radius(places), 0, own
    none_named = places.isEmpty()
    while not none_named and not left.isEmpty():
        cell = F.lit(2 * radius)
        targets = reached_cells(places, F.lit(radius), cell).select(
            F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"), "place", F.col("band").alias("p_band"), F.col("slot").alias("p_slot"))
        km = haversine_km(F.col("latitude"), F.col("longitude"), F.col("p_lat"), F.col("p_lon"))
        near = cell_of(left, cell).join(targets, (F.col("band") == F.col("p_band")) & (F.col("slot") == F.col("p_slot")))
        # Places a little beyond the radius may round to the same distance, so the last metres don't settle anything.
        near = near.withColumn("km", km).where(F.col("km") <= radius).groupBy("id").agg(
            F.min(F.struct(rnd("km", 2).alias("km"), F.col("place.id").alias("by"), "place.region")).alias("best"))
        near = near.where(F.col("best.km") < radius - 0.02).withColumnRenamed("id", "_id")
        state = stored(left.join(near, F.col("id") == F.col("_id"), "left").drop("_id"), f"search-{number}")
        found = found.union(state.where("best is not null").select("id", "region", "best.region", "best.by", "best.km"))
        left, number = state.where("best is null").drop("best"), number + 1
        radius = min(radius * GROWTH, GLOBE_KM)
    for rest in (unplaced, left) if none_named else (unplaced,):
        found = found.union(rest.select("id", "region", empty.cast("string"), empty.cast("long"), empty.cast("double")))
    return found
