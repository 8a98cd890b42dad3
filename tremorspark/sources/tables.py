"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorspark.functions.numeric import nan_to_null
from tremorspark.sources import schemas as S

# Stored table name -> fixed schema. Tables are read with these schemas rather
# than with inferred ones, so a damaged file cannot silently change types.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "quake_catalog": S.CATALOG_SCHEMA,
    "usgs_feed": S.RAW_FEED_SCHEMA,
    "geofon_pages": S.PAGES_SCHEMA,
    "emsc_pages": S.PAGES_SCHEMA,
    "emsc_listing": S.EMSC_LISTING_SCHEMA,
    "geofon_listing": S.GEOFON_LISTING_SCHEMA,
    "messy_reports": S.MESSY_SCHEMA,
    "landed_rows": S.LANDED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of ``data_dir`` with its fixed schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def clean_catalog_numbers(df: DataFrame) -> DataFrame:
    """NaN in a numeric catalog column counts as missing everywhere."""
    return df.select(*[
        nan_to_null(c).alias(c) if c in S.NUMERIC_CATALOG_COLUMNS else F.col(c)
        for c in df.columns])


def read_catalog(spark: SparkSession, *paths: str, where: Column | None = None,
                 schema: T.StructType = S.CATALOG_SCHEMA) -> DataFrame:
    """Read catalog Parquet files (a snapshot plus any appended segments).

    ``where`` is applied to the stored columns before NaN becomes null, so its
    comparisons reach the Parquet reader and skip row groups. The caller applies
    its own filter again afterwards: the two differ only on NaN values, which
    the caller's filter sees as null.
    """
    raw = spark.read.schema(schema).parquet(*paths)
    if where is not None:
        raw = raw.where(where)
    return clean_catalog_numbers(raw)


def catalog(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The stored catalog of ``data_dir``."""
    return read_catalog(spark, table_path(data_dir, "quake_catalog"), where=where)
