"""Cells on the globe, for joins of rows that lie near each other.

The globe is cut into latitude bands, and each band into longitude cells of about the
same width in km. A row lies in one cell (``cell_of``) and looks for others in all
cells that its radius reaches (``reached_cells``), so nearness becomes an equi-join on
``band`` and ``slot``. The exact distance is checked afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.geo import EARTH_RADIUS_KM

#: Reaches are widened by this factor, so that rounding never loses a cell.
MARGIN = 1.001


def _degrees(km: Column) -> Column:
    return F.degrees(km / F.lit(EARTH_RADIUS_KM))


def _slots(band: Column, cell_km: Column) -> Column:
    """How many longitude cells a latitude band has."""
    middle = F.radians((band + 0.5) * _degrees(cell_km))
    return F.greatest(F.floor(F.cos(middle) * F.lit(2 * math.pi * EARTH_RADIUS_KM) / cell_km), F.lit(1))


def _slot(longitude: Column, slots: Column) -> Column:
    return F.floor(longitude / F.lit(360.0) * slots).cast("long")


def cell_of(rows: DataFrame, cell_km: Column, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """``rows`` with the ``band`` and ``slot`` of the cell each lies in; null without a position."""
    placed = rows.withColumn("band", F.floor(F.col(latitude) / _degrees(cell_km)).cast("long"))
    slots = _slots(F.col("band"), cell_km)
    return placed.withColumn("slot", F.pmod(_slot(F.col(longitude), slots), slots))


def reached_cells(rows: DataFrame, radius_km: Column, cell_km: Column, latitude: str = "latitude",
                  longitude: str = "longitude") -> DataFrame:
    """``rows`` once per cell within ``radius_km``, named by ``band`` and ``slot``. Rows without a position reach none."""
    lat, lon = F.col(latitude), F.col(longitude)
    reach = F.least(_degrees(radius_km) * MARGIN, F.lit(180.0))
    # The widest longitude gap within reach; near a pole it is the whole circle.
    width = F.when(F.abs(lat) + reach < 90.0, F.degrees(F.asin(F.sin(F.radians(reach)) / F.cos(F.radians(lat)))) * MARGIN)

    def band(value: Column) -> Column:
        return F.floor(value / _degrees(cell_km)).cast("long")

    spread = rows.withColumn("_width", F.coalesce(width, F.lit(180.0))).withColumn(
        "band", F.explode(F.sequence(band(F.greatest(lat - reach, F.lit(-90.0))), band(F.least(lat + reach, F.lit(90.0))))))
    spread = spread.withColumn("_slots", _slots(F.col("band"), cell_km))
    first, last = _slot(lon - F.col("_width"), F.col("_slots")), _slot(lon + F.col("_width"), F.col("_slots"))
    spread = spread.withColumn("slot", F.explode(F.sequence(first, F.least(last, first + F.col("_slots") - 1))))
    return spread.withColumn("slot", F.pmod("slot", "_slots")).drop("_width", "_slots")
