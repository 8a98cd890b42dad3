"""Pairing reports of one quake across agencies, joining them into quakes, comparing
the agencies, and ranking regions by risk.

Pairs are found with an equi-join on cells of time, latitude and longitude instead of
comparing every report with every other. Each report lies in one cell, and looks for
partners in all cells that its limits reach; cells are wider than the limits, so these
are few. Longitude cells are counted around the globe per latitude band, so that they
keep their width in km and the date line needs no special care. The join is on cell
keys, so it shuffles by cell and adaptive execution can split any cell that turns out
large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.functions.geo import EARTH_RADIUS_KM, TOKYO, haversine_km
from tremorspark.functions.numeric import exact_mean, ratio, rnd
from tremorspark.functions.text import fold
from tremorspark.operators.components import components_by_block
from tremorspark.operators.grouping import group_folded
from tremorspark.operators.reports import OUTLIER_BOUNDS

# Seconds are counted from this zoneless instant, so no session time zone is involved.
EPOCH_TEXT = "1970-01-01 00:00:00"

# A cell's extent in time and space, as a multiple of the limits.
CELL_LIMITS = 3

# Chains of pairs are first followed within spans of time this many times the limit, so few pairs lie across two spans.
SPAN_LIMITS = 60


def _longitude_cells(band, band_degrees: float, cell_km: float):
    """How many longitude cells a latitude band has."""
    middle = F.radians((band + 0.5) * F.lit(band_degrees))
    return F.greatest(F.floor(F.cos(middle) * F.lit(2 * math.pi * EARTH_RADIUS_KM / cell_km)), F.lit(1))


def _near_reports(cat: DataFrame, max_seconds: int, max_km: float, carry: Sequence[str] = ()) -> DataFrame:
    """Each pair of ``pair_reports`` once: the earlier ``report`` and its second ``t``, the later ``report_b``
    and ``t_b``, and the distance ``km``. Reports look for later partners only, so they reach fewer cells."""
    reach = math.degrees(max_km / EARTH_RADIUS_KM) * 1.001
    band_degrees, cell_seconds = reach * CELL_LIMITS, max_seconds * CELL_LIMITS or 1
    lat, lon, t = F.col("lat"), F.col("lon"), F.col("t")
    base = (cat.where(F.col("time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select(F.struct("id", "source", *carry).alias("report"),
                       F.timestamp_diff("SECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col("time")).alias("t"),
                       F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))

    def cell(value, size):
        return F.floor(value / F.lit(size)).cast("long")

    def around(longitude, cells):
        return F.floor(longitude / F.lit(360.0) * cells).cast("long")

    placed = base.withColumns({"bucket": cell(t, cell_seconds), "band": cell(lat, band_degrees)})
    cells = _longitude_cells(F.col("band"), band_degrees, max_km * CELL_LIMITS)
    placed = placed.select("bucket", "band", F.pmod(around(lon, cells), cells).alias("slot"),
                           *[F.col(c).alias(f"{c}_b") for c in ("report", "t", "lat", "lon")])

    # The widest longitude gap within reach; near a pole it is the whole circle.
    sine = F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat))
    width = F.when(F.abs(lat) + reach < 90.0, F.degrees(F.asin(sine)) * 1.001).otherwise(F.lit(180.0))
    probe = base.withColumns({
        "width": width,
        "bucket": F.explode(F.sequence(cell(t, cell_seconds), cell(t + max_seconds, cell_seconds)))})
    probe = probe.withColumn("band", F.explode(F.sequence(cell(lat - reach, band_degrees), cell(lat + reach, band_degrees))))
    probe = probe.withColumn("cells", cells)
    first, last = around(lon - F.col("width"), F.col("cells")), around(lon + F.col("width"), F.col("cells"))
    probe = probe.withColumn("slot", F.explode(F.sequence(first, F.least(last, first + F.col("cells") - 1))))
    probe = probe.withColumn("slot", F.pmod("slot", "cells")).drop("width", "cells")

    own, other, gap = F.col("report.id"), F.col("report_b.id"), F.col("t_b") - t
    near = probe.join(placed, ["bucket", "band", "slot"]).where(
        gap.between(0, max_seconds) & (own != other) & ((gap > 0) | (own < other))
        & (F.col("report.source") != F.col("report_b.source")))
    near = near.withColumn("km", haversine_km(lat, lon, F.col("lat_b"), F.col("lon_b"))).where(F.col("km") <= max_km)
    return near.where(fold("report.source") != fold("report_b.source")).select("report", "t", "report_b", "t_b", "km")


def pair_reports(cat: DataFrame, max_seconds: int = 60, max_km: float = 100.0, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of reports from different sources (ignoring case) within ``max_seconds``
    and ``max_km`` of each other: structs ``a`` and ``b`` (a.id < b.id) with id, source
    and the ``carry`` columns, the time gap in seconds and the distance in km (2 decimals).

    Reports without a source, time or position have no partner."""
    first, second = F.col("report"), F.col("report_b")
    in_order = F.col("report.id") < F.col("report_b.id")
    return _near_reports(cat, max_seconds, max_km, carry).select(
        F.when(in_order, first).otherwise(second).alias("a"), F.when(in_order, second).otherwise(first).alias("b"),
        (F.col("t_b") - F.col("t")).cast("long").alias("time_diff_s"), rnd(F.col("km"), 2).alias("distance_km"))


def cross_agency_match(cat: DataFrame, max_seconds: int = 60, max_km: float = 100.0) -> DataFrame:
    """The pairs of ``pair_reports`` as ids and sources, with time gap and distance."""
    return pair_reports(cat, max_seconds, max_km).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b"), "time_diff_s", "distance_km")


# Whose values describe a quake: the order of sources for quakes with a magnitude of at
# least 5, and for all others. Any other source comes last.
STRONG_QUAKE = 5.0
STRONG_ORDER = ("DATASET", "EMSC", "USGS", "GEOFON")
OTHER_ORDER = ("EMSC", "DATASET", "USGS", "GEOFON")


def quake_events(cat: DataFrame, folder: str, max_seconds: int = 60, max_km: float = 100.0) -> DataFrame:
    """One row per quake: reports joined by pairs, or chains of pairs, are one quake.

    ``event_id`` is the quake's smallest report id; the values come from the report of
    the preferred source, the smallest id among equals. Reports need distinct ids.
    Pairs are found and joined without storing them all, since they grow faster than the
    reports where these lie dense. Working tables go to ``folder``."""
    span = max_seconds * SPAN_LIMITS or 1
    first, last = [F.floor(F.col(t) / F.lit(span)).cast("long") for t in ("t", "t_b")]
    links = _near_reports(cat, max_seconds, max_km).select(
        F.when(first == last, first).alias("block"), F.col("report.id").alias("a"), F.col("report_b.id").alias("b"))
    quakes = components_by_block(links, folder)
    reports = cat.join(quakes, F.col("id") == F.col("node"), "left").withColumn("event_id", F.coalesce("component", "id"))
    copied = ("source", "time", "latitude", "longitude", "depth", "magnitude", "region")

    def preferred(order: Sequence[str]):
        place = F.array_position(F.array(*[F.lit(s) for s in order]), F.upper("source"))
        rank = F.when(place > 0, place).otherwise(len(order) + 1)
        return F.min(F.struct(rank.alias("rank"), F.col("id").alias("report_id"), *copied))

    grouped = reports.groupBy("event_id").agg(
        F.max("magnitude").alias("largest"), preferred(STRONG_ORDER).alias("strong"), preferred(OTHER_ORDER).alias("other"),
        F.count("*").alias("report_count"), F.size(F.collect_set(F.upper("source"))).cast("long").alias("agency_count"))
    chosen = grouped.withColumn("best", F.when(F.col("largest") >= STRONG_QUAKE, F.col("strong")).otherwise(F.col("other")))
    return chosen.select("event_id", "best.report_id", *[f"best.{c}" for c in copied], "report_count", "agency_count")


def _source_pairs(cat: DataFrame) -> DataFrame:
    """Every ordered pair of different sources with the first one's reports; sources in upper case."""
    counts = cat.where("source is not null").groupBy(F.upper("source").alias("source")).agg(F.count("*").alias("reports"))
    everyone = counts.agg(F.collect_list("source").alias("everyone"))  # one row: the agencies
    return counts.join(F.broadcast(everyone)).select(
        "source", "reports", F.explode(F.array_remove("everyone", F.col("source"))).alias("other_source"))


def source_agreement(cat: DataFrame, max_seconds: int = 60, max_km: float = 100.0) -> DataFrame:
    """Per ordered pair of sources: how many reports of the first have a partner from
    the other, and the means of both sides' values over their pairs."""
    pairs = pair_reports(cat, max_seconds, max_km, carry=("magnitude", "depth"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("own"), F.col("a").alias("other")))),
                        "time_diff_s", "distance_km")

    def mean_of(side: str, value: str):
        return exact_mean(F.when(F.col(f"own.{value}").isNotNull() & F.col(f"other.{value}").isNotNull(), F.col(f"{side}.{value}")))

    shared = both.groupBy(F.upper("own.source").alias("_source"), F.upper("other.source").alias("_other")).agg(
        F.count_distinct("own.id").alias("matched"), F.count("*").alias("pairs"),
        mean_of("own", "magnitude").alias("magnitude"), mean_of("other", "magnitude").alias("other_magnitude"),
        mean_of("own", "depth").alias("depth"), mean_of("other", "depth").alias("other_depth"),
        exact_mean("distance_km").alias("distance_km"), exact_mean(F.col("time_diff_s").cast("double")).alias("time_diff_s"))
    matched = F.coalesce("matched", F.lit(0))
    return _source_pairs(cat).join(
        shared, (F.col("source") == F.col("_source")) & (F.col("other_source") == F.col("_other")), "left").select(
        "source", "other_source", "reports", matched.alias("matched"), ratio(matched, F.col("reports")).alias("matched_share"),
        F.coalesce("pairs", F.lit(0)).alias("pairs"), "magnitude", "other_magnitude", "depth", "other_depth",
        "distance_km", "time_diff_s")


def catalog_gaps(cat: DataFrame) -> DataFrame:
    """Days and 0.1-degree cells in which ``source`` has reports and ``missing_source``
    has none. Reports without a source, time or position count nowhere."""
    sources = cat.where("source is not null").select(F.upper("source").alias("s")).distinct()
    everyone = sources.agg(F.collect_list("s").alias("everyone"))  # one row: the agencies
    counts = cat.where("source is not null and time is not null and latitude is not null and longitude is not null").groupBy(
        F.to_date("time").alias("day"), rnd("latitude", 1).alias("lat"), rnd("longitude", 1).alias("lon"),
        F.upper("source").alias("source")).agg(F.count("*").alias("report_count"))
    cells = counts.groupBy("day", "lat", "lon").agg(F.collect_list(F.struct("source", "report_count")).alias("present"))
    missing = F.array_except("everyone", "present.source")
    return (cells.join(F.broadcast(everyone)).withColumn("missing_source", F.explode(missing))
                 .select("day", "lat", "lon", "missing_source", F.inline("present"))
                 .select("day", "lat", "lon", "source", "missing_source", "report_count"))


# Risk near Tokyo: a report's weight grows tenfold for every two magnitude
# units (ground-motion amplitude scales with 10^(M/2)) and falls with its
# hypocentral distance from Tokyo; a region's score is the sum of its weights.
RISK_BASE_MAGNITUDE = 5.0
RISK_DISTANCE_SCALE_KM = 100.0


def risk_index(cat: DataFrame, strong_magnitude: float = 5.0) -> DataFrame:
    """Regions (ignoring case and accents) ranked by an earthquake risk score for
    Tokyo, scaled so the riskiest region scores 100. Reports outside the
    plausible ranges of ``find_outliers`` are left out.

    Columns: rank, region, reports, strong_reports, max_magnitude, nearest_km,
    risk_score.
    """
    plausible = F.lit(True)
    for c, (lo, hi) in OUTLIER_BOUNDS.items():
        plausible = plausible & F.coalesce(F.col(c).between(lo, hi), F.lit(True))
    rows = cat.where(F.col("magnitude").isNotNull() & plausible)
    epicentral = F.coalesce(F.col("dist_to_Tokyo"),
                            haversine_km(F.col("latitude"), F.col("longitude"),
                                         F.lit(TOKYO[0]), F.lit(TOKYO[1])))
    hypocentral = F.sqrt(epicentral * epicentral
                         + F.pow(F.coalesce(F.greatest(F.col("depth"), F.lit(0.0)), F.lit(0.0)), 2))
    weight = (F.pow(F.lit(10.0), (F.col("magnitude") - RISK_BASE_MAGNITUDE) / 2)
              / (1 + hypocentral / RISK_DISTANCE_SCALE_KM))
    scored = rows.withColumn("_w", weight).withColumn("_hypo", hypocentral)
    per_region = group_folded(
        scored, ["region"], [],
        partial={"n": F.count(F.lit(1)),
                 "strong": F.count_if(F.col("magnitude") >= strong_magnitude),
                 "mx": F.max("magnitude"), "near": F.min("_hypo"), "w": F.sum("_w")},
        merge={"reports": F.sum("n"), "strong_reports": F.sum("strong"),
               "max_magnitude": F.max("mx"), "nearest_km": F.min("near"), "score": F.sum("w")})
    top = per_region.agg(F.max("score").alias("_top"))
    scaled = (per_region.crossJoin(F.broadcast(top))
                        .withColumn("risk_score", rnd(F.lit(100.0) * F.col("score") / F.col("_top"), 2)))
    # One row per region: numbering them in one partition is cheap.
    order = Window.orderBy(F.col("score").desc(), F.col("region").asc_nulls_last())
    return (scaled.withColumn("rank", F.row_number().over(order).cast("int"))
                  .select("rank", "region", "reports", "strong_reports", "max_magnitude",
                          rnd(F.col("nearest_km"), 2).alias("nearest_km"), "risk_score")
                  .orderBy("rank"))
