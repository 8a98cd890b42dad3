"""Words of a text as Spark expressions.

A word is a run of characters other than the six ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def without_outer_blanks(text: Column) -> Column:
    """``text`` without blanks at either end; null counts as empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))


def words(text: Column) -> Column:
    """The words of ``text`` in order, an empty array where it has none."""
    inner = without_outer_blanks(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{BLANKS}]+"))


def count_words(text: Column) -> Column:
    """Number of words, as a long."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{BLANKS}]+")).cast("long")
