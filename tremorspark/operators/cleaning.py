"""Repairing hand-typed and scraped values, column by column.

Every rule is a native column expression, so cleaning a column runs inside the
scan's code-generated stage with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.functions.numeric import PLAIN_DECIMAL, plain_decimal, rnd, strip_ws

# Digit words accepted in hand-typed magnitudes ('four.nine', 'five point three').
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

# Unit conversions to kilometres for hand-typed depths: one mile in km, and the
# largest depth accepted (checked on the number before converting).
KM_PER_MILE = 1.60934
METRES_PER_KM = 1000.0
MAX_DEPTH_KM = 700.0

# Texts that count as a missing coordinate in the hand-kept file.
MISSING_TOKENS = ("", "nan", "none", "unknown", "n/a")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit_map() -> Column:
    return F.create_map(*[x for i, w in enumerate(DIGIT_WORDS) for x in (F.lit(w), F.lit(str(i)))])


def repair_magnitude(c: Column | str) -> Column:
    """Hand-typed magnitude text to a number.

    The text is lower-cased and trimmed, 'point' becomes '.', spaces are removed.
    A plain decimal is taken as is; 'w1.w2' with two digit words gives w1.w2; a
    single digit word gives its digit; anything else is null.
    """
    s = F.replace(F.replace(F.lower(strip_ws(_col(c))), F.lit("point"), F.lit(".")),
                  F.lit(" "), F.lit(""))
    words = _digit_map()
    parts = F.split(s, r"\.", 2)
    left = F.try_element_at(words, F.element_at(parts, 1))
    right = F.try_element_at(words, F.try_element_at(parts, F.lit(2)))
    two_words = F.when((F.size(parts) == 2) & left.isNotNull() & right.isNotNull(),
                       F.concat(left, F.lit("."), right).try_cast("double"))
    one_word = F.try_element_at(words, s).try_cast("double")
    number = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    return F.coalesce(number, two_words, one_word)


def normalize_depth(c: Column | str, reject_negative: bool = False, limit_converted: bool = False) -> Column:
    """Hand-typed depth text with units to kilometres, 2 decimals.

    The number is formed from the digits and dots only (so a sign is lost:
    '-50' gives 50). Values above 700 are rejected before conversion. Units are
    tested in order: 'km' or 'kilometer' (as is), 'meter' (/1000), 'mile'
    (*1.60934). With ``reject_negative`` a negative text gives null; with
    ``limit_converted`` the 700 limit applies after conversion.
    """
    v = F.lower(strip_ws(_col(c)))
    digits = F.regexp_replace(v, r"[^0-9.]", "")
    num = F.when(digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), digits.try_cast("double"))
    km = (F.when(v.contains("km") | v.contains("kilometer"), num)
           .when(v.contains("meter"), num / F.lit(METRES_PER_KM))
           .when(v.contains("mile"), num * F.lit(KM_PER_MILE))
           .otherwise(num))
    ok = (km if limit_converted else num) <= MAX_DEPTH_KM
    if reject_negative:
        ok = ok & ~v.startswith("-")
    return rnd(F.when(ok, km), 2)


def coordinate_invalid(c: Column | str, most: float | None = None) -> Column:
    """A hand-typed coordinate is invalid when missing, a missing-value token, not
    a plain decimal, or negative; with ``most``, beyond it on either side instead."""
    t = F.lower(strip_ws(_col(c)))
    value = plain_decimal(t)
    return (t.isNull() | t.isin(*MISSING_TOKENS) | value.isNull() | (value < 0 if most is None else F.abs(value) > most))


def number_invalid(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | (c < 0)


def invalid_count(lat: Column | str, lon: Column | str, magnitude: Column | str,
                  depth_km: Column | str) -> Column:
    """How many of latitude, longitude (raw text) and repaired magnitude and depth
    are missing or invalid."""
    flags = [coordinate_invalid(lat), coordinate_invalid(lon),
             number_invalid(magnitude), number_invalid(depth_km)]
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total


def filter_invalid_rows(messy: DataFrame, max_invalid: int = 1) -> DataFrame:
    """Hand-kept rows with at most ``max_invalid`` invalid fields, raw columns kept
    plus ``invalid_count``."""
    counted = messy.withColumn(
        "invalid_count",
        invalid_count("latitude", "longitude", repair_magnitude("mag"), normalize_depth("depth")))
    return counted.where(F.col("invalid_count") <= max_invalid)
