"""Labelling rules: magnitude classes, depth zones and the fixed latitude and
longitude zones over the Japan box."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MagnitudeClasses:
    """Magnitude class rule of one agency.

    Below ``weak_below`` is weak. Up to ``moderate_upper`` is moderate, where the
    bound itself is moderate when ``upper_inclusive`` and strong otherwise.
    ``missing`` is the label for a missing magnitude (None keeps it null).
    """

    labels: tuple[str, str, str] = ("Weak", "Moderate", "Strong")
    weak_below: float = 4.0
    moderate_upper: float = 6.0
    upper_inclusive: bool = True
    missing: str | None = None


# Class rules of the four sources: 6.0 is Moderate for the feed, the hand-kept
# file and the third agency (lower-case labels, missing magnitude 'strong'), and
# Strong for the second agency.
USGS_CLASSES = MagnitudeClasses()
GEOFON_CLASSES = MagnitudeClasses(upper_inclusive=False)
EMSC_CLASSES = MagnitudeClasses(labels=("weak", "moderate", "strong"), missing="strong")
DATASET_CLASSES = MagnitudeClasses()


def classify_magnitude(c: Column | str, rule: MagnitudeClasses = USGS_CLASSES) -> Column:
    m = F.col(c) if isinstance(c, str) else c
    weak, moderate, strong = rule.labels
    in_moderate = (m <= rule.moderate_upper) if rule.upper_inclusive else (m < rule.moderate_upper)
    missing = F.lit(rule.missing) if rule.missing is not None else F.lit(None).cast("string")
    return (F.when(m.isNull(), missing)
            .when(m < rule.weak_below, weak)
            .when(in_moderate, moderate)
            .otherwise(strong))


# Depth zones of the box-plot report, in display order. Labels use en dashes.
DEPTH_ZONES = (
    "Shallow (0–70 km)",
    "Intermediate (70–300 km)",
    "Deep (300–700 km)",
    "Out of range",
)


def depth_zone(c: Column | str) -> Column:
    """Shallow below 70 km (negatives included), intermediate below 300, deep up
    to and including 700, otherwise out of range."""
    d = F.col(c) if isinstance(c, str) else c
    return (F.when(d < 70, DEPTH_ZONES[0])
            .when(d < 300, DEPTH_ZONES[1])
            .when(d <= 700, DEPTH_ZONES[2])
            .otherwise(DEPTH_ZONES[3]))


def depth_zone_order(c: Column | str) -> Column:
    """Position (1-based) of a depth-zone label in display order."""
    z = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(x) for x in DEPTH_ZONES]), z)


# The fixed 4 by 4 zone grid over the Japan box: latitude 24 to 43.1 and
# longitude 123 to 145, both inclusive. Labels use en dashes and degree signs.
ZONE_BOX = ((24.0, 43.1), (123.0, 145.0))
LAT_ZONES = (
    "Lat 1 (24–28.8°N)",
    "Lat 2 (28.8–33.6°N)",
    "Lat 3 (33.6–38.4°N)",
    "Lat 4 (38.4–43.1°N)",
)
LAT_CUTS = (28.8, 33.6, 38.4)
LON_ZONES = (
    "Lon 1 (123–128.5°E)",
    "Lon 2 (128.5–134°E)",
    "Lon 3 (134–139.5°E)",
    "Lon 4 (139.5–145°E)",
)
LON_CUTS = (128.5, 134.0, 139.5)


def _zone_index(v: Column, cuts: tuple[float, ...]) -> Column:
    out = F.when(v < cuts[0], 1)
    for i, cut in enumerate(cuts[1:], start=2):
        out = out.when(v < cut, i)
    return out.otherwise(len(cuts) + 1)


def in_zone_box(lat: Column, lon: Column) -> Column:
    (lat_lo, lat_hi), (lon_lo, lon_hi) = ZONE_BOX
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def lat_zone_index(lat: Column) -> Column:
    return _zone_index(lat, LAT_CUTS)


def lon_zone_index(lon: Column) -> Column:
    return _zone_index(lon, LON_CUTS)


def zone_label(index: Column, labels: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index)
