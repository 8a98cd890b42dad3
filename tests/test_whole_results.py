"""Rows and values that are easily cut stay in the result."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tremorspark.functions.numeric import exact_mean
from tremorspark.operators.distributions import distance_strip
from tremorspark.plans import jobs
from tremorspark.sources.landing import scan_landing_csv
from tremorspark.sources.schemas import CATALOG_SCHEMA


def _folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


@pytest.mark.parametrize("values", [(4.0, 1e13), (1e-7, 3e-7), (4.9, 5.1, 4.9), (-2.5, None, 1e300)])
def test_means_count_every_value_in_full(spark, values):
    mean = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_mean("v")).first()[0]
    known = [v for v in values if v is not None]
    assert mean == pytest.approx(sum(known) / len(known), rel=1e-12)


def test_impossible_distances_are_counted(spark):
    row = distance_strip(spark.createDataFrame([(10.0,), (25_000.0,), (-5.0,)], "dist_to_Tokyo double")).first().asDict()
    assert row == {"km_below_0": 1, "km_0": 1, "km_beyond_20050": 1}


def test_csv_scan_keeps_unnamed_and_many_columns(spark):
    folder = _folder(spark)
    os.makedirs(folder)
    names = ["", *(f"c{i}" for i in range(69))]
    with open(f"{folder}/wide.csv", "w", encoding="utf-8") as file:
        file.write(",".join(names) + "\n" + ",".join(str(i) for i in range(70)) + '\n"a ""b"", c",,""\n')
    first, second = scan_landing_csv(spark, folder).orderBy("line_no").collect()
    assert first["header"] == names and first["cells"] == [str(i) for i in range(70)]
    assert second["cells"] == ['a "b", c', None, "", *[None] * 67]


def test_checks_see_the_table_as_stored(spark):
    folder = _folder(spark)
    spark.range(3).select("id", F.lit(1.0).alias("longitude")).write.parquet(f"{folder}/quake_catalog.parquet")
    spark.range(3).select(F.lit("x").alias("place"), "id").write.parquet(f"{folder}/messy_reports.parquet")
    assert {r["check"]: r["passed"] for r in jobs.validate_integrity(spark, folder).collect()} == {
        "has_latitude": False, "has_longitude": True, "not_empty": True}
    assert [r["column"] for r in jobs.profile_table(spark, folder).collect()] == ["place", "id"]
