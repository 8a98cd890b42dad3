"""Rule-based quality filter: a table of thresholds compiled into one projection.

``measure`` adds the figures, ``verdicts`` turns the rows of a threshold table
into boolean columns, and ``apply_rules`` does both. Everything is built from
Spark's own functions, row by row, so no row is shuffled and every other column
passes through untouched.

Odd rows: a null or blank text has no words and fails; repeated rows are judged
alike; an empty table gives an empty result. Input columns that carry the name of
an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorspark.llm.words import BLANKS, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of the languages in ``STOP_WORD_LANGUAGES``.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "with", "for", "be", "have",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "est", "pour",
    "der", "die", "das", "und", "zu", "den", "von", "nicht", "ein", "eine", "mit", "ist",
    "el", "los", "las", "del", "y", "por", "con", "una", "para", "es",
)

STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``, both included; a null one passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Applied to a text before all others; a text that fails one is never kept.
BASE_RULES = (
    Rule("enough_words", "n_words", least=50),
    Rule("few_repeated_words", "repeated_word_percent", most=50),
)

#: The quality verdict. Ratios are shares between 0 and 1.
QUALITY_RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("few_symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "n_stop_words", least=2),
    Rule("few_bullet_lines", "bullet_line_share", most=0.9),
    Rule("few_cut_lines", "ellipsis_line_share", most=0.3),
    Rule("few_repeated_lines", "repeated_line_share", most=0.5),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _count_of(chars: str, text: Column) -> Column:
    """Number of characters of ``text`` that are in ``chars``."""
    return (F.char_length(text) - F.char_length(F.translate(text, chars, ""))).cast("long")


def _covered(starts: Column) -> Column:
    """Words covered by the three-word windows that begin at the ascending ``starts``."""
    seen = F.aggregate(
        starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
        lambda acc, at: F.struct(at.alias("last"), (acc["covered"] + F.least(F.lit(3), at - acc["last"])).alias("covered")))
    return seen["covered"].cast("long")


def measure(docs: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """``docs`` with one column per figure that a rule can name.

    Stop words are counted in texts whose ``language`` column names a language that the
    list covers, and are null elsewhere; without such a column, in all texts.

    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text. Windows are compared by a 64-bit hash. Each step that
    later ones use more than once is a column of its own, so it is computed once.
    """
    whole = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    step = docs.withColumn("_text", F.col(text)).withColumns({"_words": words(F.col("_text")), "_lines": lines})
    step = step.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    pick = lambda i: F.get(F.col("_hashes"), i)
    step = step.withColumn("_windows", F.when(
        F.size("_hashes") >= 3,
        F.transform(F.sequence(F.lit(0), F.size("_hashes") - 3),
                    lambda i: F.xxhash64(pick(i), pick(i + 1), pick(i + 2)))).otherwise(F.array().cast("array<bigint>")))
    # Only texts with a repeated window are sorted: equal windows are then neighbours.
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    neighbour = lambda i: F.get(F.col("_sorted"), i)["h"]
    step = step.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, i: F.coalesce(w["h"] == neighbour(i + 1), F.lit(False))
                 | (F.coalesce(w["h"] == neighbour(i - 1), F.lit(False)))), lambda w: w["i"])))
    n_words, n_lines = F.size("_words").cast("long"), F.size("_lines")
    blank_free = F.translate(whole, BLANKS, "")
    starts = lambda marks: lambda line: F.ltrim(line).substr(1, 1).isin(*marks)
    figures = step.withColumns({
        "n_words": n_words,
        "word_chars": F.char_length(blank_free).cast("long"),
        "n_symbols": _count_of(SYMBOLS, whole),
        "n_dup_lines": (n_lines - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_covered(F.col("_starts")), F.lit(0).cast("long")),
        "n_stop_words": F.when(F.lit(True) if language is None else F.col(f"`{language}`").isin(*STOP_WORD_LANGUAGES),
                               F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long")),
        "bullet_line_share": _ratio(F.size(F.filter("_lines", starts("-*•"))), n_lines),
        "ellipsis_line_share": _ratio(F.size(F.filter("_lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))), n_lines),
    })
    return figures.withColumns({
        "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": _ratio(F.col("n_symbols"), F.col("n_words")),
        "repeated_line_share": _ratio(F.col("n_dup_lines"), n_lines),
        "repeated_word_percent": _ratio(100 * F.col("n_repeat_words"), F.col("n_words")),
    }).drop("_text", "_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def passes(rules: Sequence[Rule]) -> Column:
    """One expression that is true where every rule holds."""
    held = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            held = held & F.coalesce(F.col(rule.measure) >= F.lit(rule.least), F.lit(True))
        if rule.most is not None:
            held = held & F.coalesce(F.col(rule.measure) <= F.lit(rule.most), F.lit(True))
    return held


def apply_rules(docs: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES,
                quality: Sequence[Rule] = QUALITY_RULES, language: str | None = None) -> DataFrame:
    """``docs`` with its figures, ``base_failed`` and ``kept``."""
    judged = measure(docs, text, language).withColumn("base_failed", ~passes(base))
    return judged.withColumn("kept", ~F.col("base_failed") & passes(quality))


def keep_good(docs: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """The rows of ``docs`` that every rule keeps, with their own columns only."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(text).alias("_judged"),
                        F.lit(None).cast("string").alias("_language") if language is None else F.col(f"`{language}`").alias("_language"))
    # The running number is always 0 or more. Spark does not move a filter below it, which
    # would repeat the steps of every figure inside the filter.
    judged = apply_rules(named, "_judged", language=None if language is None else "_language").withColumn("_row_number", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_row_number") >= 0)).select("_row.*")
