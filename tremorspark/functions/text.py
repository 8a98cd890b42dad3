"""Text rules for place names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorspark.functions.numeric import PLAIN_DECIMAL, strip_ws

# Collation used wherever region or source names compare ignoring case and
# accents ('Kuroshio Islands' = 'KUROSHIO ISLANDS', 'Ōmine' = 'Omine').
FOLD_COLLATION = "UNICODE_CI_AI"

# Words the hand-kept file uses as filler around a place name (case-sensitive).
PLACE_FILLER_WORDS = ("Prefecture", "region", "central")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """The same text under a case- and accent-insensitive collation; use it as a
    grouping or join key, never as output."""
    return F.collate(_col(c), FOLD_COLLATION)


# Stand-in inserted after each non-letter so that ``initcap``, which starts a
# word only after a space, also starts one after any other non-letter.
_WORD_MARK = "\u0001 "


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter and
    lower-case the others ('fukaura-chō' -> 'Fukaura-Chō').

    A marker and a space are put after every non-letter, ``initcap`` capitalises
    the letter after each space, and the markers are removed again; all three
    are code-generated built-ins.
    """
    marked = F.regexp_replace(_col(c), r"(\P{L})", "$1" + _WORD_MARK)
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def before_first_comma(c: Column | str) -> Column:
    """Text before the first comma, or all of it when there is none."""
    return F.substring_index(_col(c), ",", 1)


def region_from_prefix(c: Column | str, trim: bool) -> Column:
    """Region as the place text before its first comma, optionally trimmed."""
    r = before_first_comma(c)
    return strip_ws(r) if trim else r


def region_from_offset(c: Column | str, distance_only: bool = False) -> Column:
    """Region of feed places such as '51 km SW of Town, Japan'.

    Take the text before the first comma and split it on white space. When one
    token is exactly 'of', the region is the tokens from the fifth on (an empty
    string if there are fewer); otherwise it is the text before the comma as is.
    With ``distance_only``, tokens are dropped only after a distance ('51 km').
    """
    head = before_first_comma(c)
    stripped = strip_ws(head)
    tokens = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"[\s\p{Z}]+"))
    offset_form = F.array_join(F.slice(tokens, 5, F.greatest(F.size(tokens), F.lit(1))), " ")
    dropped = F.array_contains(tokens, "of")
    if distance_only:
        dropped = dropped & F.get(tokens, F.lit(0)).rlike(PLAIN_DECIMAL) & (F.get(tokens, F.lit(1)) == "km")
    return F.when(dropped, offset_form).otherwise(head)


def region_from_free_text(c: Column | str) -> Column:
    """Region of hand-typed places: filler words removed, a trailing part naming
    Japan dropped, trimmed and title-cased ('central tokyo' -> 'Tokyo')."""
    s = _col(c)
    for word in PLACE_FILLER_WORDS:
        s = F.replace(s, F.lit(word), F.lit(""))
    parts = F.split(s, ",", -1)
    last = F.element_at(parts, -1)
    drop_last = F.lower(strip_ws(last)).contains("japan") & (F.size(parts) > 1)
    kept = F.when(drop_last, F.array_join(F.slice(parts, 1, F.size(parts) - 1), ",")).otherwise(s)
    return title_case(strip_ws(kept))
