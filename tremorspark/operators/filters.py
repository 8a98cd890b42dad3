"""Row selections over the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.operators.statistics import SHALLOW_DEPTH_KM, STRONG_MAGNITUDE
from tremorspark.sources.schemas import CATALOG_COLUMNS

# The default search box over Japan: latitude 24 to 46, longitude 123 to 146.
JAPAN_BOX = ((24.0, 46.0), (123.0, 146.0))


def search_predicate(start: dt.datetime | str, end: dt.datetime | str,
                     box: tuple[tuple[float, float], tuple[float, float]] = JAPAN_BOX,
                     min_mag: float = 0.0) -> Column:
    """start <= time < end, inside the box (bounds inclusive), magnitude >= min_mag."""
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box
    start_ts = F.lit(str(start)).cast("timestamp_ntz")
    end_ts = F.lit(str(end)).cast("timestamp_ntz")
    return ((F.col("time") >= start_ts) & (F.col("time") < end_ts)
            & F.col("latitude").between(lat_lo, lat_hi)
            & F.col("longitude").between(lon_lo, lon_hi)
            & (F.col("magnitude") >= min_mag))


def strong_shallow_predicate(mag_limit: float = STRONG_MAGNITUDE,
                             depth_limit: float = SHALLOW_DEPTH_KM) -> Column:
    return (F.col("magnitude") >= mag_limit) & (F.col("depth") <= depth_limit)


def search_events(cat: DataFrame, start: dt.datetime | str, end: dt.datetime | str,
                  box: tuple[tuple[float, float], tuple[float, float]] = JAPAN_BOX,
                  min_mag: float = 0.0, limit: int | None = None) -> DataFrame:
    """Reports with start <= time < end, inside the box (bounds inclusive) and
    magnitude >= min_mag; with a limit, the newest ``limit`` of them.

    The predicate is made of plain comparisons; passing ``search_predicate`` to
    ``read_catalog(where=...)`` as well lets the Parquet reader skip row groups
    whose statistics fall outside the window.
    """
    out = cat.where(search_predicate(start, end, box, min_mag))
    if limit is not None:
        out = out.orderBy(F.col("time").desc(), F.col("id")).limit(limit)
    return out.select(*CATALOG_COLUMNS)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return df.na.drop(how="any")


def strong_shallow_events(cat: DataFrame, mag_limit: float = STRONG_MAGNITUDE,
                          depth_limit: float = SHALLOW_DEPTH_KM) -> DataFrame:
    """Reports with magnitude >= 5 and depth <= 70 km (negative depths included)."""
    return cat.where(strong_shallow_predicate(mag_limit, depth_limit)).select(*CATALOG_COLUMNS)


def top_dangerous(cat: DataFrame, k: int = 10, mag_limit: float = STRONG_MAGNITUDE,
                  depth_limit: float = SHALLOW_DEPTH_KM) -> DataFrame:
    """The k most dangerous strong shallow reports, ranked 1..k: strongest first,
    shallower first among equals, then the lower id.

    The top k are chosen with a bounded top-k (each partition keeps k rows);
    only those k rows are then numbered.
    """
    order = [F.col("magnitude").desc(), F.col("depth").asc(), F.col("id").asc()]
    top = strong_shallow_events(cat, mag_limit, depth_limit).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "time", "region", "magnitude", "depth", "source", "dist_to_Tokyo") \
                 .orderBy("rank")
