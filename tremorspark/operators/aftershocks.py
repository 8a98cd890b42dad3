"""Mainshocks and their aftershocks, and what follows from them.

A quake is an aftershock if it lies in the window, in time and distance, of a stronger
mainshock. Windows grow with magnitude. Whether a quake is a mainshock depends on those
listed before it (stronger first), which a loop over all quakes would settle one by one.
Here whole classes of magnitude are settled, the strongest first. Most quakes lie in the
window of a much stronger mainshock, so they are looked up there and need no more. Those
left in a class are settled in rounds: quakes that no open quake listed earlier holds are
mainshocks, and all that these hold are aftershocks. Mainshocks never hold each other, so
few of them share a place: they are kept as one row per cell, and each quake meets one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorspark.functions import classify
from tremorspark.functions.geo import TOKYO_FEED, distance_to_point, haversine_km
from tremorspark.functions.numeric import exact_mean, exact_sum, rnd
from tremorspark.operators.cells import cell_of, reached_cells
from tremorspark.operators.reports import outlier_predicate

DAY = 86_400_000_000  # in microseconds
LARGEST_CLASS = 9
STRONG, SHALLOW_KM = 5.0, 70.0


def window_km(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def window_days(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), F.when(magnitude >= 6.5, 0.032 * magnitude + 2.7389).otherwise(0.5409 * magnitude - 0.547))


def plausible(quakes: DataFrame) -> DataFrame:
    """Quakes with no value outside its plausible range; a missing value is not outside."""
    return quakes.where(~F.coalesce(outlier_predicate(), F.lit(False)))


def _magnitude_class(magnitude: Column) -> Column:
    """Windows of one class are of similar size and share a grid."""
    return F.least(F.greatest(F.floor(magnitude), F.lit(0)), F.lit(LARGEST_CLASS)).cast("int")


def _time_cell(micros: Column, number: int) -> Column:
    return F.floor(micros / F.ceil(window_days(F.lit(number + 1.0)) * F.lit(float(DAY)))).cast("long")


def _cell_km(number: int) -> Column:
    return 2 * window_km(F.lit(number + 1.0))


CELL = ("cell", "band", "slot")


def _placed(quakes: DataFrame, number: int) -> DataFrame:
    """``quakes`` with the cell each lies in, on the grid of one class."""
    return cell_of(quakes, _cell_km(number)).withColumn("cell", _time_cell(F.col("micros"), number))


def _reached(holders: DataFrame, number: int) -> DataFrame:
    """``holders`` of one class once per cell that their windows reach: ``holder`` and the cell as h_cell, h_band and h_slot."""
    km, days = window_km(F.col("magnitude")), window_days(F.col("magnitude"))
    reach = reached_cells(holders, km, _cell_km(number)).withColumn("cell", F.explode(F.sequence(
        _time_cell(F.col("micros"), number), _time_cell(F.col("micros") + days * float(DAY), number))))
    holder = F.struct("event_id", "magnitude", "micros", "latitude", "longitude", days.alias("days"), km.alias("km"))
    return reach.select(holder.alias("holder"), *[F.col(c).alias(f"h_{c}") for c in CELL])


def _days_after(holder: Column) -> Column:
    return (F.col("micros") - holder["micros"]) / F.lit(float(DAY))


def _km_apart(holder: Column) -> Column:
    return haversine_km(holder["latitude"], holder["longitude"], F.col("latitude"), F.col("longitude"))


def _holds(holder: Column) -> Column:
    """Whether ``holder`` is listed before the quake and has it in its window."""
    earlier = (holder["magnitude"] > F.col("magnitude")) | (
        (holder["magnitude"] == F.col("magnitude"))
        & ((holder["micros"] < F.col("micros")) | (holder["event_id"] < F.col("event_id"))))
    return (F.col("micros") >= holder["micros"]) & (_days_after(holder) <= holder["days"]) & earlier \
        & (_km_apart(holder) <= holder["km"])


def _held(quakes: DataFrame, holders: DataFrame, number: int) -> DataFrame:
    """Ids of the ``quakes`` that any of ``holders`` holds."""
    same_cell = [F.col(c) == F.col(f"h_{c}") for c in CELL]
    return _placed(quakes, number).join(_reached(holders, number), [*same_cell, _holds(F.col("holder"))], "left_semi").select("event_id")


def _with_first(quakes: DataFrame, cells: DataFrame, number: int) -> DataFrame:
    """``quakes`` whose ``first`` is filled, where it was null, from the first-listed mainshock in ``cells`` that holds them."""
    found = F.transform(F.filter("holders", _holds), lambda h: F.struct(
        (-h["magnitude"]).alias("rank"), h["micros"].alias("micros"), h["event_id"].alias("mainshock_id"),
        _days_after(h).alias("days_after"), _km_apart(h).alias("distance_km")))
    joined = _placed(quakes, number).join(cells, [F.col(c) == F.col(f"h_{c}") for c in CELL], "left")
    return joined.withColumn("first", F.coalesce("first", F.array_min(found))).select(*quakes.columns)


def aftershock_sequences(quakes: DataFrame, folder: str) -> DataFrame:
    """Each quake with the mainshock it belongs to, its own for a mainshock.

    ``quakes`` are rows of ``matching.quake_events``. Those without a magnitude or with
    implausible values take no part; one without a time or position is a mainshock of
    its own. Each step is a table in ``folder``."""
    spark = quakes.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def mainshocks_among(left: DataFrame, number: int) -> DataFrame | None:
        """Those of one class's open quakes that no mainshock holds; None if there are none."""
        found, step = None, 0
        while not left.isEmpty():
            waiting = _held(left, left, number).distinct().withColumn("waits", F.lit(True))
            state = stored(left.join(waiting, "event_id", "left"), f"round-{number}-{step}")
            settled = state.where("waits is null").drop("waits")
            waiting = state.where("waits").drop("waits")
            found, step = settled if found is None else found.union(settled), step + 1
            if waiting.isEmpty():
                break
            left = stored(waiting.join(_held(waiting, settled, number).distinct(), "event_id", "left_anti"), f"open-{number}-{step}")
        return found

    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("time"))
    rows = stored(plausible(quakes).where("magnitude is not null").select(
        "event_id", "magnitude", "latitude", "longitude", micros.alias("micros"), _magnitude_class(F.col("magnitude")).alias("class")), "quakes")
    unheld = F.lit(None).cast("struct<rank: double, micros: bigint, mainshock_id: bigint, days_after: double, distance_km: double>")
    judged, stronger = rows.limit(0).drop("class").withColumn("first", unheld), {}
    for number in sorted((r[0] for r in rows.select("class").distinct().collect()), reverse=True):  # ten at most
        own = rows.where(F.col("class") == number).drop("class").withColumn("first", unheld)
        for other, cells in stronger.items():
            own = _with_first(own, cells, other)
        own = stored(own, f"class-{number}")
        left = own.where("first is null")
        mainshocks = mainshocks_among(left.drop("first"), number)
        if mainshocks is not None:
            cells = _reached(mainshocks, number).groupBy(*[f"h_{c}" for c in CELL]).agg(F.collect_list("holder").alias("holders"))
            stronger[number] = stored(cells, f"cells-{number}")
            own = own.where("first is not null").union(_with_first(left, stronger[number], number))
        judged = judged.union(own)
    return judged.select(
        "event_id", F.coalesce("first.mainshock_id", "event_id").alias("mainshock_id"), "magnitude",
        F.coalesce("first.days_after", F.lit(0.0)).alias("days_after"), F.coalesce("first.distance_km", F.lit(0.0)).alias("distance_km"))


def recurrence_rates(quakes: DataFrame, sequences: DataFrame, years: float, strong: float = STRONG) -> DataFrame:
    """Per zone of the Japan box, how many mainshocks of ``strong`` and above to expect in a year.

    Small quakes are often missed, so a zone's catalog counts as complete from its most
    frequent magnitude on. From there on counts fall tenfold per 1 / ``b_value`` units."""
    lat, lon = F.col("latitude"), F.col("longitude")
    mainshocks = sequences.where("event_id = mainshock_id").select("event_id")
    zoned = quakes.join(mainshocks, "event_id", "left_semi").where(classify.in_zone_box(lat, lon))
    counts = zoned.groupBy(classify.lat_zone_index(lat).alias("lat_zone"), classify.lon_zone_index(lon).alias("lon_zone"),
                           rnd("magnitude", 1).alias("m")).agg(F.count("*").alias("n"))
    zone = Window.partitionBy("lat_zone", "lon_zone")  # at most one row per tenth of a magnitude
    counts = counts.withColumn("complete_from", F.max(F.struct("n", "m")).over(zone)["m"])
    complete = F.col("m") >= F.col("complete_from")
    used_n = F.when(complete, F.col("n"))
    zones = counts.groupBy("lat_zone", "lon_zone", "complete_from").agg(
        F.sum("n").alias("mainshocks"), F.sum(used_n).alias("used"),
        exact_sum(F.when(complete, F.col("m")), F.col("n")).alias("total"))
    b_value = F.lit(math.log10(math.e)) / (F.col("total") / F.col("used") - F.col("complete_from") + 0.05)
    rate = F.col("used") / F.lit(years or None) * F.pow(F.lit(10.0), -F.col("b_value") * (strong - F.col("complete_from")))
    return zones.withColumn("b_value", b_value).select(
        classify.zone_label(F.col("lat_zone"), classify.LAT_ZONES).alias("lat_range"),
        classify.zone_label(F.col("lon_zone"), classify.LON_ZONES).alias("lon_range"),
        "mainshocks", "complete_from", "used", "b_value", rate.cast("double").alias("strong_per_year"))


def monthly_bulletin(quakes: DataFrame) -> DataFrame:
    """Each month's quakes, from the first month with one to the last, months without any included."""
    m = F.col("magnitude")
    strong = m >= STRONG
    dangerous = strong & (F.col("depth") <= SHALLOW_KM)
    km = distance_to_point("latitude", "longitude", TOKYO_FEED, digits=None)
    months = plausible(quakes).where("time is not null").groupBy(F.trunc("time", "month").alias("month")).agg(
        F.count("*").alias("quakes"), F.count_if(strong).alias("strong"), exact_mean(F.when(strong, F.col("depth"))).alias("strong_mean_depth"),
        F.count_if(dangerous).alias("dangerous"), F.min(F.when(dangerous, km)).alias("nearest_dangerous_km"),
        F.max(F.when(m.isNotNull(), F.struct("magnitude", "time", (-F.col("event_id")).alias("id")))).alias("strongest"))
    span = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    every = span.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    full = every.join(months, "month", "left")

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    in_order = Window.orderBy("month")  # one row per month
    return full.select(
        "month", count("quakes").alias("quakes"), (count("quakes") - F.lag(count("quakes")).over(in_order)).alias("change"),
        count("strong").alias("strong"), "strong_mean_depth", count("dangerous").alias("dangerous"), "nearest_dangerous_km",
        (-F.col("strongest.id")).alias("strongest_id"))
