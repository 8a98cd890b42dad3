"""Headed CSV sinks and scans that round-trip exactly.

Writing doubles quotes inside values, keeps leading and trailing spaces, writes
null as an empty field and times as 'yyyy-MM-dd HH:mm:ss'. Output is UTF-8 part
files, one per task, so an export is written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of headed CSV part files."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


# Read-side stand-in for a quoted empty field (""), so that an empty string and
# a null (an empty field) stay apart when a file is read back.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a fixed schema: empty fields
    are null and quoted empty fields are empty strings. Quoted values may span
    lines, so each file is read whole by one task; exports are split into many
    part files, which keeps that parallel."""
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS)
                .option("emptyValue", _EMPTY_MARK)
                .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
