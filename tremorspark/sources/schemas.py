"""Fixed schemas of the catalog and of the raw layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# The catalog: one row per agency report. The natural key is
# (source, time, latitude, longitude).
CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("month", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("dist_to_Tokyo", T.DoubleType()),
])
CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)
CATALOG_ROW_SCHEMA = T.StructType([f for f in CATALOG_SCHEMA.fields if f.name != "id"])
CATALOG_ROW_COLUMNS = CATALOG_COLUMNS[1:]          # everything but the id
NATURAL_KEY = ("source", "time", "latitude", "longitude")
NUMERIC_CATALOG_COLUMNS = ("latitude", "longitude", "depth", "magnitude", "dist_to_Tokyo")

# Column limits of the catalog table.
SOURCE_MAX_CHARS = 20
REGION_MAX_CHARS = 100
LABEL_MAX_CHARS = 20

# The agency feed as landed: 22 feed columns in feed order plus the fetch time.
# Times arrive as ISO text and are typed by ``ingest_usgs_feed``.
FEED_COLUMNS = (
    "time", "latitude", "longitude", "depth", "mag", "magType", "nst", "gap", "dmin", "rms",
    "net", "id", "updated", "place", "type", "horizontalError", "depthError", "magError",
    "magNst", "status", "locationSource", "magSource",
)
FEED_NUMERIC = (
    "latitude", "longitude", "depth", "mag", "nst", "gap", "dmin", "rms",
    "horizontalError", "depthError", "magError", "magNst",
)
FEED_TIMES = ("time", "updated")
RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in FEED_NUMERIC else T.StringType()) for c in FEED_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampType())])

# Saved web pages, one row per fetched page.
PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

# Extracted listings, all text.
EMSC_LISTING_COLUMNS = ("date_time_UTC", "latitude_deg", "longitude_deg", "depth_km",
                        "magnitude_value", "magnitude_type", "region")
GEOFON_LISTING_COLUMNS = ("Magnitude", "Region", "DateTime_UTC", "Depth_km", "Latitude",
                          "Longitude", "Event_ID")
MESSY_COLUMNS = ("time", "latitude", "longitude", "depth", "mag", "place", "status", "notes")


def all_strings(columns: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


EMSC_LISTING_SCHEMA = all_strings(EMSC_LISTING_COLUMNS)
GEOFON_LISTING_SCHEMA = all_strings(GEOFON_LISTING_COLUMNS)
MESSY_SCHEMA = all_strings(MESSY_COLUMNS)

# Landed CSV files, one row per data line, cells in header order.
LANDED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampType()),
])
