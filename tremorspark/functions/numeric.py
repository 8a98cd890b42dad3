"""Numeric helpers: safe text-to-number parsing, half-even rounding, exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. Anything else
# (words, 'nan', 'inf', exponents) is rejected before casting, because ANSI casts
# throw and ``try_cast`` would still accept 'nan' and 'Infinity'.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (any Unicode space, tab or line break) at both ends."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")


def plain_decimal(c: Column | str) -> Column:
    """Parse text as a plain decimal number after trimming; null otherwise."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it is skipped like any missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def rnd(c: Column | str, digits: int) -> Column:
    """Round half-to-even on the value scaled by 10**digits, computed in double.

    4.925 gives 4.92 and a latitude of 37.25 goes to 37.2, which is what NumPy's
    rounding does; Spark's ``round`` rounds half up and ``bround`` works on the
    decimal representation, so neither matches.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# Exact sums work in millionths: a value's nearest number of millionths is split into
# whole units and the remaining millionths, both summed as 64-bit integers. What is
# left of the value, 0 for all with up to six decimals, is summed as it is; for values
# too large for the integers that is the whole value.
SUM_SCALE = 1_000_000
SUM_LIMIT = 1e9


def exact_sum(c: Column | str, times: Column | None = None) -> Column:
    """Sum of a double column, each value counted ``times`` times; null when there is none.

    Values with up to six decimals are summed exactly, so the result does not depend
    on the order in which partitions are combined. All others count in full."""
    c = _col(c)
    times = F.lit(1) if times is None else times
    scaled = F.when(F.abs(c) < SUM_LIMIT, F.rint(c * F.lit(float(SUM_SCALE)))).otherwise(F.lit(0.0)).cast("long")
    whole = F.floor(scaled / F.lit(SUM_SCALE))
    part = F.pmod(scaled, F.lit(SUM_SCALE))
    exact = (F.sum(whole * times).cast("decimal(38,6)")
             + F.sum(part * times).cast("decimal(38,0)") / F.lit(SUM_SCALE))
    return exact.cast("double") + F.sum((c - scaled / F.lit(float(SUM_SCALE))) * times)


def exact_mean(c: Column | str) -> Column:
    """Arithmetic mean of the non-null values, summed exactly; null when none."""
    c = _col(c)
    return ratio(exact_sum(c), F.count(c))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null (no ANSI division error)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
