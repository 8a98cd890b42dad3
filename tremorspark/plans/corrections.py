"""What each known fault of the inherited cleaning rules does to the raw rows.

The cleaning jobs keep the rules as they were handed down, so that old and new results can
be compared. Six of these rules are known to be wrong for some rows:

* ``depth_sign``: a negative depth counts as a positive one;
* ``depth_limit``: the depth limit is applied before miles and metres are converted;
* ``coordinate_range``: negative coordinates are invalid, those beyond the globe are not;
* ``coordinate_sign``: western longitudes and southern latitudes come out positive;
* ``country``: places count as Japanese only if they say so in capitals;
* ``offset_region``: any place with the word "of" loses its first four words.

Each row gets the value of the old rule and that of the corrected one, side by side, in one
pass over its table. Nulls are equal; repeated rows are rows of their own; an empty table
has no rows to change, but its rules are still listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.text import region_from_offset
from tremorspark.operators.cleaning import coordinate_invalid, normalize_depth
from tremorspark.plans.cleaners import outside_country
from tremorspark.sources.pages import listed_event_rows, split_coordinates

RULES = ("depth_sign", "depth_limit", "coordinate_range", "coordinate_sign", "country", "offset_region")
MOST_LATITUDE, MOST_LONGITUDE = 90.0, 180.0
#: Places of the country that listings name without it.
COUNTRY_PLACES = ("Kuroshio Islands", "Sea of Tsukimi")


def _compared(rows: DataFrame, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """``rule``, the raw ``row`` as JSON, its ``old`` and ``corrected`` value as text, and whether they differ."""
    raw = F.to_json(F.struct(*[F.col(c) for c in rows.columns if not c.startswith("_")]))
    # The values are columns of their own first, so that each is computed once.
    both = {f"_{kind}_{rule}": value for rule, values in rules.items() for kind, value in zip(("old", "new"), values)}
    values = [F.struct(F.lit(rule).alias("rule"), F.col(f"_old_{rule}").cast("string").alias("old"),
                       F.col(f"_new_{rule}").cast("string").alias("corrected"),
                       (~F.col(f"_old_{rule}").eqNullSafe(F.col(f"_new_{rule}"))).alias("changed")) for rule in rules]
    found = rows.withColumns(both).select(raw.alias("row"), F.explode(F.array(*values)).alias("value"))
    return found.select("value.rule", "row", "value.old", "value.corrected", "value.changed")


def _validity(latitude: Column, longitude: Column) -> Column:
    state = lambda invalid: F.when(invalid, "invalid").otherwise("valid")
    return F.concat(F.lit("latitude "), state(latitude), F.lit(", longitude "), state(longitude))


def in_country(place: Column | str) -> Column:
    """True where the place names the country or one of its listed places, in any case."""
    text, found = F.lower(place), F.lit(False)
    for name in ("japan", *COUNTRY_PLACES):
        found = found | text.contains(name.lower())
    return F.coalesce(found, F.lit(False))


def compare_rules(messy: DataFrame, geofon_pages: DataFrame, emsc_listing: DataFrame, feed: DataFrame) -> DataFrame:
    """Every examined row with its value by the old and by the corrected rule."""
    old_depth = normalize_depth("depth")
    hand_kept = _compared(messy, {
        "depth_sign": (old_depth, normalize_depth("depth", reject_negative=True)),
        "depth_limit": (old_depth, normalize_depth("depth", limit_converted=True)),
        "coordinate_range": (
            _validity(coordinate_invalid("latitude"), coordinate_invalid("longitude")),
            _validity(coordinate_invalid("latitude", MOST_LATITUDE), coordinate_invalid("longitude", MOST_LONGITUDE)))})
    position = lambda signed: F.struct(*[c.alias(name) for c, name in zip(split_coordinates(F.col("_title"), signed), ("longitude", "latitude"))])
    events = _compared(listed_event_rows(geofon_pages), {"coordinate_sign": (position(False), position(True))})
    places = _compared(emsc_listing, {"country": (~outside_country("region"), in_country("region"))})
    offsets = _compared(feed, {"offset_region": (region_from_offset("place"), region_from_offset("place", distance_only=True))})
    return hand_kept.union(events).union(places).union(offsets)
