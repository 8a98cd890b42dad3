"""Per-source cleaning jobs: the agency feed, the two agency listings and the
hand-kept report file, each turned into its cleaned layout.

Each cleaner is a chain of column expressions plus at most one aggregate (a
distinct, or a one-row statistic for imputation), so it scales with the input
and never moves rows to the Spark driver. Counts the cleaners report (duplicates
removed, rows outside the country) are collected with ``Observation`` while the
result is being written, without a second pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tremorspark.functions import classify, geo, text, timeparse
from tremorspark.functions.numeric import exact_mean, plain_decimal
from tremorspark.operators import cleaning, imputation
from tremorspark.sources import schemas as S


def observe(df: DataFrame, **metrics) -> tuple[DataFrame, Observation]:
    """Attach named metrics computed while ``df`` is evaluated; read them with
    ``observation.get`` after an action."""
    obs = Observation(f"tremorspark-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()]), obs


def outside_country(place: str, keyword: str = "JAPAN"):
    """True where the place does not contain the keyword (case-sensitive); a
    null place never matches."""
    return F.coalesce(~F.col(place).contains(keyword), F.lit(True))


def keep_country_rows(df: DataFrame, place: str, keyword: str = "JAPAN") -> tuple[DataFrame, Observation]:
    """Rows whose place contains the keyword (case-sensitive). The rest are
    labelled outside the country, removed and counted in ``outside_country``."""
    outside = outside_country(place, keyword)
    watched, obs = observe(df, outside_country=F.count_if(outside), rows_in=F.count(F.lit(1)))
    return watched.where(~outside), obs


# --------------------------------------------------------------- agency feed

def type_feed(raw: DataFrame) -> DataFrame:
    """The landed feed typed: feed times parsed to zoneless UTC with
    milliseconds, numeric columns as doubles, text unchanged, fetch time kept."""
    cols = []
    for c in S.FEED_COLUMNS:
        if c in S.FEED_TIMES:
            cols.append(timeparse.parse_first(F.col(c), (timeparse.ISO_T,)).alias(c))
        elif c in S.FEED_NUMERIC:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols, F.col("fetched_at"))


USGS_KEPT = S.FEED_COLUMNS[:19]   # 'time' to 'magNst'


def clean_usgs(raw: DataFrame) -> DataFrame:
    """The feed's 19 first columns plus Month, Category, region (from the offset
    place text), source and distance to the feed's Tokyo point."""
    typed = type_feed(raw).select(*USGS_KEPT)
    return typed.select(
        *USGS_KEPT,
        timeparse.month_name("time").alias("Month"),
        classify.classify_magnitude("mag", classify.USGS_CLASSES).alias("Category"),
        text.region_from_offset("place").alias("region"),
        F.lit("USGS").alias("source"),
        geo.distance_to_point("latitude", "longitude", geo.TOKYO_FEED).alias("dist_to_tokyo_km"))


# --------------------------------------------------------------- second agency listing

GEOFON_KEYS = ("DateTime_UTC", "Magnitude", "Place")


def type_geofon(listing: DataFrame) -> DataFrame:
    """The listing with numbers and times typed; unreadable text becomes null."""
    return listing.select(
        plain_decimal("Magnitude").alias("Magnitude"),
        F.col("Region").alias("Place"),
        timeparse.parse_with("DateTime_UTC", timeparse.LISTING_FORMAT).alias("DateTime_UTC"),
        plain_decimal("Depth_km").alias("Depth_km"),
        plain_decimal("Latitude").alias("Latitude"),
        plain_decimal("Longitude").alias("Longitude"),
        F.col("Event_ID"))


def clean_geofon(listing: DataFrame) -> DataFrame:
    """Typed listing without rows missing time, magnitude or place; missing
    depths take the median depth; month, class, region, source and distance."""
    kept = type_geofon(listing).na.drop(subset=list(GEOFON_KEYS))
    filled = imputation.impute_median(kept, ["Depth_km"])
    return filled.select(
        "Magnitude", "Place", "DateTime_UTC", "Depth_km", "Latitude", "Longitude",
        geo.distance_to_point("Latitude", "Longitude", geo.TOKYO).alias("Dist_to_Tokyo_km"),
        "Event_ID",
        timeparse.month_name("DateTime_UTC").alias("Month"),
        classify.classify_magnitude("Magnitude", classify.GEOFON_CLASSES).alias("Category"),
        text.region_from_prefix("Place", trim=True).alias("Region"),
        F.lit("GEOFON").alias("Data_source"))


# --------------------------------------------------------------- third agency listing

def clean_emsc(listing: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Exact duplicates and places outside the country removed (both counted),
    then typed with month, class, place, region, source and distance.

    Returns the cleaned rows and two observations: ``rows_in`` before removing
    duplicates, and ``rows_in``/``outside_country`` after."""
    watched, before = observe(listing, rows_in=F.count(F.lit(1)))
    unique = watched.select(*S.EMSC_LISTING_COLUMNS).distinct()
    kept, after = keep_country_rows(unique, "region")
    out = kept.select(
        timeparse.parse_with("date_time_UTC", timeparse.LISTING_FORMAT).alias("date_time_UTC"),
        F.col("region").alias("place"),
        plain_decimal("latitude_deg").alias("latitude_deg"),
        plain_decimal("longitude_deg").alias("longitude_deg"),
        plain_decimal("depth_km").alias("depth_km"),
        plain_decimal("magnitude_value").alias("magnitude_value"),
        F.col("magnitude_type"))
    out = out.select(
        "date_time_UTC",
        timeparse.month_name("date_time_UTC").alias("Month"),
        "latitude_deg", "longitude_deg",
        geo.distance_to_point("latitude_deg", "longitude_deg", geo.TOKYO).alias("dist_to_Tokyo_km"),
        "depth_km", "magnitude_value", "magnitude_type",
        classify.classify_magnitude("magnitude_value", classify.EMSC_CLASSES).alias("Category"),
        "place",
        text.region_from_prefix("place", trim=False).alias("region"),
        F.lit("EMSC").alias("data_source"))
    return out, before, after


# --------------------------------------------------------------- hand-kept file

def clean_messy(messy: DataFrame) -> DataFrame:
    """Notes and status dropped, then repeated rows; times, magnitudes and depths
    repaired; rows with two or more invalid fields dropped; coordinates filled
    with their mean, depth and magnitude with their median; class, region,
    distance and source added."""
    unique = messy.drop("notes", "status").distinct()
    repaired = unique.select(
        timeparse.parse_mixed_time("time").alias("Datetime"),
        "latitude", "longitude",
        cleaning.normalize_depth("depth").alias("Depth"),
        cleaning.repair_magnitude("mag").alias("Magnitude"),
        F.col("place").alias("Place"))
    valid = repaired.where(
        cleaning.invalid_count("latitude", "longitude", "Magnitude", "Depth") < 2)
    typed = valid.select("Datetime",
                         plain_decimal("latitude").alias("Latitude"),
                         plain_decimal("longitude").alias("Longitude"),
                         "Depth", "Magnitude", "Place")
    filled = imputation.impute(typed, mean_cols=["Latitude", "Longitude"],
                               median_cols=["Depth", "Magnitude"])
    return filled.select(
        "Datetime",
        timeparse.month_name("Datetime").alias("Month"),
        "Latitude", "Longitude",
        geo.distance_to_point("Latitude", "Longitude", geo.TOKYO).alias("dist_to_Tokyo_km"),
        "Depth", "Magnitude", "Place",
        classify.classify_magnitude("Magnitude", classify.DATASET_CLASSES).alias("Category"),
        text.region_from_free_text("Place").alias("Region"),
        F.lit("DATASET").alias("data_source"))


# --------------------------------------------------------------- removed rows

def cleaning_report(emsc: DataFrame, geofon: DataFrame, messy: DataFrame) -> DataFrame:
    """How many rows each removal step of the cleaners drops, per source and step.

    Each input is reduced to one row of counts, repeats first, so a row repeated many
    times costs one partial row per task."""
    def distinct_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    def step(source: str, number: int, reason: str, before, after):
        return F.struct(F.lit(source).alias("source"), F.lit(number).alias("step"), F.lit(reason).alias("reason"),
                        before.alias("rows_before"), (before - after).alias("removed"), after.alias("rows_after"))

    every, unique, kept = F.coalesce("every", F.lit(0)), F.col("unique_rows"), F.col("kept")
    counts = [F.sum("copies").alias("every"), F.count("*").alias("unique_rows")]
    in_emsc = distinct_rows(emsc.select(*S.EMSC_LISTING_COLUMNS)).agg(
        *counts, F.count_if(~outside_country("region")).alias("kept"))
    invalid = cleaning.invalid_count("latitude", "longitude", cleaning.repair_magnitude("mag"), cleaning.normalize_depth("depth"))
    in_messy = distinct_rows(messy.drop("notes", "status")).agg(*counts, F.count_if(invalid < 2).alias("kept"))
    complete = F.lit(True)
    for c in GEOFON_KEYS:
        complete = complete & F.col(c).isNotNull()
    in_geofon = type_geofon(geofon).agg(F.count("*").alias("every"), F.count_if(complete).alias("kept"))
    return (in_emsc.select(F.inline(F.array(step("EMSC", 1, "duplicate", every, unique), step("EMSC", 2, "outside Japan", unique, kept))))
            .union(in_geofon.select(F.inline(F.array(step("GEOFON", 1, "missing key", every, kept)))))
            .union(in_messy.select(F.inline(F.array(step("DATASET", 1, "duplicate", every, unique), step("DATASET", 2, "invalid", unique, kept))))))


def month_classes(cleaned: DataFrame) -> DataFrame:
    """The second agency's cleaned rows by month name and magnitude class, with a row for
    every class of each month present: count and plain means of magnitude and depth."""
    def cell(number: int, label: str):
        here = F.col("Category") == label
        return F.struct(F.lit(number).alias("place"), F.lit(label).alias("Category"),
                        exact_mean(F.when(here, F.col("Magnitude"))).alias("mean_magnitude"),
                        exact_mean(F.when(here, F.col("Depth_km"))).alias("mean_depth_km"), F.count_if(here).alias("count"))

    cells = F.array(*[cell(i, label) for i, label in enumerate(classify.GEOFON_CLASSES.labels)])
    return (cleaned.groupBy("Month").agg(cells.alias("cells")).select("Month", F.inline("cells"))
                   .orderBy("Month", "place").drop("place"))
