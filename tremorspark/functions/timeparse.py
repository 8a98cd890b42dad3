"""Parsing report times written in several formats.

Every parser returns a zoneless ``timestamp_ntz`` holding UTC wall-clock time.
Texts without a zone are read as UTC and offsets are converted to UTC. The
session time zone must be UTC (see ``tremorspark.session.utc_session``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorspark.functions.numeric import strip_ws

# ISO-like date-times: 'T' or space between date and time, optional fraction,
# optional 'Z' or numeric offset.
ISO_T = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
ISO_SPACE = "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"
ISO_FORMATS = (ISO_T, ISO_SPACE)

# Other layouts met in hand-kept files.
MONTH_NAME = "MMM d, yyyy, HH:mm:ss"          # 'Sep 17, 2025, 14:10:05'
MONTH_FIRST = "M/d/yyyy HH:mm:ss"             # tried before the day-first form
DAY_FIRST = "d/M/yyyy HH:mm:ss"               # '22/09/2025 11:05:21'
TWELVE_HOUR = "yyyy-MM-dd hh:mm a"            # '2025-09-27 03:30 PM'

# The order in which mixed hand-kept times are tried.
MIXED_FORMATS = ISO_FORMATS + (MONTH_NAME, MONTH_FIRST, DAY_FIRST, TWELVE_HOUR)

# One fixed layout per agency listing.
LISTING_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A quick shape test per layout: text that cannot match is not handed to the
# date parser at all, which saves the parser's failure path (it raises and
# catches an exception per failed attempt) when several layouts are tried.
FORMAT_SHAPES = {
    ISO_T: r"^\d{4}-\d{2}-\d{2}T",
    ISO_SPACE: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    LISTING_FORMAT: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    MONTH_NAME: r"^[A-Za-z]{3} \d",
    MONTH_FIRST: r"^\d{1,2}/\d{1,2}/\d{4} ",
    DAY_FIRST: r"^\d{1,2}/\d{1,2}/\d{4} ",
    TWELVE_HOUR: r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2} [AaPp][Mm]$",
}


def parse_with(c: Column | str, fmt: str) -> Column:
    """Parse with one pattern; null when the text does not match."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    shape = FORMAT_SHAPES.get(fmt)
    return parsed if shape is None else F.when(c.rlike(shape), parsed)


def parse_first(c: Column | str, formats: Sequence[str]) -> Column:
    """Parse with the first pattern that matches, trying them in order."""
    c = _col(c)
    return F.coalesce(*[parse_with(c, f) for f in formats])


def parse_mixed_time(c: Column | str) -> Column:
    """Hand-kept time text: trimmed, '.Z' repaired to 'Z', any listed format,
    kept to milliseconds."""
    s = F.replace(strip_ws(_col(c)), F.lit(".Z"), F.lit("Z"))
    return F.date_trunc("millisecond", parse_first(s, MIXED_FORMATS)).cast("timestamp_ntz")


def parse_iso_time(c: Column | str) -> Column:
    """ISO-like text with optional fraction and zone; fraction kept."""
    return parse_first(strip_ws(_col(c)), ISO_FORMATS)


def round_to_second(c: Column | str) -> Column:
    """Round a timestamp to the nearest whole second (23:59:59.999 becomes the
    next day), as a zoneless timestamp."""
    shifted = _col(c) + F.expr("INTERVAL 500 MILLISECONDS")
    return F.date_trunc("second", shifted).cast("timestamp_ntz")


def month_name(c: Column | str) -> Column:
    """Full English month name of a timestamp."""
    return F.date_format(_col(c), "MMMM")
