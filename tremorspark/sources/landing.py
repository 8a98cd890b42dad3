"""Scanning a landing folder of CSV files into landed lines.

Files dropped in a landing folder have different layouts (headers), so they are not read
with one CSV schema. They are read as text, in splits: a large file is shared out among
many tasks. What a line means depends on all lines before it, since a quoted value may
hold line breaks, so two facts are carried from split to split of a file: how many lines
lie before it, and whether it begins inside a quoted value.

A line is a small function: begun outside a quoted value, it ends inside or outside; begun
inside, likewise. Functions of this sort either fix the outcome or turn it or leave it, so
the state before any line follows from the last line that fixed it and the number of turns
since. That takes running sums within a split and over the splits of a file, and no task
ever needs a whole file. Lines that belong to one value are then put together.

The result has the landed-lines layout used by the loaders: ``file_path, line_no, header,
cells, landed_at``. ``line_no`` is the line of the file on which the row begins, so the
first one after the header is 2; ``landed_at`` is the file's modification time. An empty
field and the usual words for a missing value (``MISSING``) are null, a quoted empty field
("") is an empty string.

Odd files: blank lines count but give no rows; a quote that is never closed is an ordinary
character, so the lines after it are rows of their own; a file with nothing but a header,
or without any text, gives no rows; a row shorter than the header ends in nulls, and
fields beyond the header are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorspark.sources.schemas import FEED_COLUMNS, MESSY_COLUMNS, RAW_FEED_SCHEMA

#: Words that stand for a missing value in agencies' files.
MISSING = ("NaN", "nan", "N/A", "n/a", "NA", "NULL", "null", "None", "<NA>", "#N/A")

# A quoted text with doubled quotes inside. It never steps back, so its length does not matter.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One field after its comma.
_FIELD = f",({_QUOTED}|[^,]*)"


def _fields(line: Column, missing: Sequence[str] = ()) -> Column:
    """All fields of a CSV line; an empty field or a word of ``missing`` is null, a quoted empty one an empty string."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(found, lambda f: F.when(f.isin("", *missing), F.lit(None)).when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _ends_inside(line: Column) -> Column:
    """Whether a line that begins a row ends within a quoted value."""
    return F.regexp_replace(line, f"(^\ufeff?|,){_QUOTED}", "$1.").rlike('(^\ufeff?|,)"')


def _with_states(rows: DataFrame, part: Sequence[str], order: str, out: Column, inside: Column) -> DataFrame:
    """``rows`` with ``_fixed`` and ``_turned``: the state before each one within its part.

    ``out`` and ``inside`` say whether a row ends inside a quoted value after beginning
    outside or inside one. ``_fixed`` is the state if an earlier row settles it, else
    null; then ``_turned`` says whether it is the opposite of the part's first state.
    """
    upto = Window.partitionBy(*part).orderBy(order)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    turn = (out & ~inside).cast("int")
    rows = rows.withColumns({"_out": out, "_turn": turn, "_turns": F.sum(turn).over(upto)})
    settled = F.last(F.when(out == inside, F.struct("_out", "_turns")), ignorenulls=True).over(before)
    rows = rows.withColumn("_last", settled)
    turns = F.col("_turns") - F.col("_turn")
    return rows.withColumns({"_fixed": F.col("_last._out") != ((turns - F.col("_last._turns")) % 2 == 1), "_turned": turns % 2 == 1}) \
        .drop("_out", "_turn", "_turns", "_last")


#: What names a file. Times come first, as they sort faster than paths.
FILE = ["landed_at", "file_path"]


def _lines(spark: SparkSession, paths: Sequence[str] | str, pattern: str, recursive: bool) -> DataFrame:
    """Every line of every file, with its split and place in it.

    Files are told apart by ``FILE``, path and time. So all who read these lines need the same columns, and Spark
    scans the files once for all of them."""
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern)
                 .option("recursiveFileLookup", "true" if recursive else "false").text(distinct_roots(paths)))
    quoted = F.col("value").contains('"')
    lines = text.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"), "value",
        F.when(quoted, _ends_inside(F.col("value"))).otherwise(False).alias("out"),
        F.when(quoted, _ends_inside(F.concat(F.lit('"'), "value"))).otherwise(True).alias("inside"))
    return lines.withColumn("place", F.row_number().over(Window.partitionBy(*FILE, "split").orderBy("at")))


def scan_file_set(spark: SparkSession, paths: Sequence[str] | str, pattern: str = "*.csv",
                  recursive: bool = True) -> DataFrame:
    """Every row of every landed file as text: ``file_path``, ``landed_at``, ``line_no``,
    ``line`` and ``header``, the fields of the file's first row (a leading byte-order mark removed).

    Files are matched by name with ``pattern``; a path inside another given folder is
    dropped, so each file is read once.
    """
    split = [*FILE, "split"]
    lines = _with_states(_lines(spark, paths, pattern, recursive), split, "at", F.col("out"), F.col("inside"))

    # What each split does to the state, for either way it may begin.
    outside, within = F.coalesce("_fixed", "_turned"), F.coalesce("_fixed", ~F.col("_turned"))
    after = lambda state: F.when(state, F.col("inside")).otherwise(F.col("out"))
    first_row = F.max(F.when(~outside, F.col("place"))).over(Window.partitionBy(*split).orderBy("at")) == 1
    facts = lines.withColumn("_first_row", first_row & (F.col("split") == 0)).groupBy(*split).agg(
        F.count("*").alias("lines"), F.max_by(after(outside), "at").alias("out"), F.max_by(after(within), "at").alias("inside"),
        F.max(F.when(~outside, F.col("place"))).alias("last_outside"), F.max(F.when(~within, F.col("place"))).alias("last_inside"),
        F.sort_array(F.collect_list(F.when(F.col("_first_row"), F.struct("at", "value")))).alias("first_row"))
    facts = _with_states(facts, FILE, "split", F.col("out"), F.col("inside"))
    begun = F.coalesce("_fixed", "_turned")
    file = Window.partitionBy(*FILE)
    earlier = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    facts = facts.withColumns({"begun": begun, "lines_before": F.coalesce(F.sum("lines").over(earlier), F.lit(0))})
    facts = facts.withColumns({
        "last_row": F.col("lines_before") + F.when(F.col("begun"), F.col("last_inside")).otherwise(F.col("last_outside")),
        "open": F.when(F.col("begun"), F.col("inside")).otherwise(F.col("out"))})
    header_line = F.regexp_replace(F.array_join(F.max("first_row.value").over(file), "\n"), "^\ufeff|\r$", "")
    facts = facts.withColumn("header_line", header_line).select(
        *[F.col(c).alias(f"_{c}") for c in split], "begun", "lines_before",
        F.last("last_row", ignorenulls=True).over(earlier).alias("row_before"),
        F.when(F.max_by("open", "split").over(file), F.max("last_row").over(file)).alias("never_closed"),
        # An unnamed column keeps its place under an empty name.
        F.transform(_fields(F.col("header_line")), lambda name: F.coalesce(name, F.lit(""))).alias("header"))

    lines = lines.join(facts, [F.col(c) == F.col(f"_{c}") for c in split])
    state = F.when(F.col("begun"), within).otherwise(outside)
    lines = lines.withColumns({"line_no": F.col("lines_before") + F.col("place"), "state": state})
    begins = F.last(F.when(~F.col("state"), F.col("line_no")), ignorenulls=True).over(Window.partitionBy(*split).orderBy("at"))
    lines = lines.withColumn("row", F.coalesce(begins, "row_before"))
    alone = F.col("row").eqNullSafe(F.col("never_closed")) | (~F.col("state") & ~after(F.col("state")))
    kept = [*FILE, "header"]
    whole = lines.where(alone).select(*kept, "line_no", "value")
    parts = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "value"))), lambda p: p["value"])
    joined = lines.where(~alone).groupBy(*kept, "row").agg(F.array_join(parts, "\n").alias("value")).withColumnRenamed("row", "line_no")
    rows = whole.unionByName(joined)
    bare = F.regexp_replace("value", "\r$", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(bare, "^\ufeff", "")).otherwise(bare)
    return rows.select(*kept, "line_no", line.alias("line"))


def distinct_roots(paths: Sequence[str] | str) -> list[str]:
    """The given paths without repeats and without paths lying inside another."""
    if isinstance(paths, str):
        paths = [paths]
    cleaned = sorted({p.rstrip("/") for p in paths})
    roots: list[str] = []
    for p in cleaned:
        if not any(p == r or p.startswith(r + "/") for r in roots):
            roots.append(p)
    return roots


def scan_landing_csv(spark: SparkSession, paths: Sequence[str] | str, pattern: str = "*.csv",
                     recursive: bool = True, missing: Sequence[str] = MISSING) -> DataFrame:
    """Landed lines of every CSV file under ``paths``."""
    rows = scan_file_set(spark, paths, pattern, recursive).where((F.col("line_no") > 1) & (F.col("line") != ""))
    width = F.size("header")
    cells = F.slice(F.concat(_fields(F.col("line"), missing), F.array_repeat(F.lit(None).cast("string"), width)), F.lit(1), width)
    return rows.select("file_path", F.col("line_no").cast("long").alias("line_no"), "header", cells.alias("cells"), "landed_at")


# What counts as a missing value in a hand-kept file, case and spaces included.
HAND_KEPT_MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                     "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_hand_kept_csv(spark: SparkSession, paths: Sequence[str] | str, pattern: str = "*.csv") -> DataFrame:
    """The hand-kept report files, all columns as text; the usual marks for a missing value are null, quoted or not."""
    rows = scan_landing_csv(spark, paths, pattern, missing=())
    cells = [F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1) for name in MESSY_COLUMNS]
    return rows.select(*[F.when(~c.isin(*HAND_KEPT_MISSING), c).alias(name) for name, c in zip(MESSY_COLUMNS, cells)])


def read_feed_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Agency feed responses saved as CSV files, read with the feed's fixed
    22-column schema (never inferred); the fetch time is the file's time. The usual
    words for a missing value are null in text columns too."""
    schema = T.StructType([f for f in RAW_FEED_SCHEMA.fields if f.name in FEED_COLUMNS])
    if isinstance(paths, str):
        paths = [paths]
    raw = (spark.read.schema(schema).option("header", "true").option("escape", '"')
                .option("mode", "PERMISSIVE").csv(list(paths)))
    known = [F.when(~F.col(f.name).isin(*MISSING), F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
             for f in schema.fields]
    return raw.select(*known, F.col("_metadata.file_modification_time").alias("fetched_at"))
