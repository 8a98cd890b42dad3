"""Value repair rules on hand-built rows, including odd and boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremorspark.functions import classify, geo, text, timeparse
from tremorspark.functions.numeric import plain_decimal, rnd
from tremorspark.operators import cleaning
from tremorspark.session import utc_session


def _one_column(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_magnitude_words(spark):
    values = ["four.nine", "five", "five point three", "4 point 5", " 5.1 ", "ten", "four.9",
              "?", "nan", None, "FIVE.ZERO", "-1.5", "5.", "zero"]
    got = _one_column(spark, values, cleaning.repair_magnitude)
    assert got == [4.9, 5.0, 5.3, 4.5, 5.1, None, None, None, None, None, 5.0, -1.5, 5.0, 0.0]


def test_depth_units(spark):
    values = ["25 miles", "10 meters", "10 m", "2000 meters", "500 miles", "800", "-999", "-50",
              "5 kilometers", "17 km", None, "", "abc", "700", " 12.27 "]
    got = _one_column(spark, values, cleaning.normalize_depth)
    assert got == [40.23, 0.01, 10.0, None, 804.67, None, None, 50.0, 5.0, 17.0, None, None,
                   None, 700.0, 12.27]


def test_depth_units_strict(spark):
    got = _one_column(spark, ["-50", "2000 meters", "500 miles"],
                      lambda c: cleaning.normalize_depth(c, reject_negative=True, limit_converted=True))
    assert got == [None, 2.0, None]


def test_mixed_times(spark):
    utc_session(spark)
    values = ["2025-09-15T12:45:30.123Z", "2025-10-08T14:20:10.Z", "Sep 17, 2025, 14:10:05",
              "22/09/2025 11:05:21", "05/09/2025 11:05:21", "2025-09-27 03:30 PM",
              "2025-09-14 10:16:03+09:00", "  2025-10-18 23:59:59.999 ", "unknown", "", None]
    got = _one_column(spark, values, timeparse.parse_mixed_time)
    assert got == [
        dt.datetime(2025, 9, 15, 12, 45, 30, 123000),
        dt.datetime(2025, 10, 8, 14, 20, 10),
        dt.datetime(2025, 9, 17, 14, 10, 5),
        dt.datetime(2025, 9, 22, 11, 5, 21),
        dt.datetime(2025, 5, 9, 11, 5, 21),
        dt.datetime(2025, 9, 27, 15, 30),
        dt.datetime(2025, 9, 14, 1, 16, 3),
        dt.datetime(2025, 10, 18, 23, 59, 59, 999000),
        None, None, None]


def test_round_to_second_crosses_midnight(spark):
    utc_session(spark)
    df = spark.createDataFrame([("2025-10-18 23:59:59.999",), ("2025-10-18 10:00:00.499",)], "t string")
    got = [r[0] for r in df.select(timeparse.round_to_second(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == [dt.datetime(2025, 10, 19, 0, 0, 0), dt.datetime(2025, 10, 18, 10, 0, 0)]


def test_month_names(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 1),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(timeparse.month_name("t")).collect()] == ["September", None]


def test_free_text_regions(spark):
    values = ["  X, Japan  ", "central tokyo", "off east coast of Y, Japan", "A, B Islands",
              "fukaura-chō", "Kuroshio Islands Prefecture", "hotaru gulf region", None,
              "KUROSHIO ISLANDS", "a, b, JAPAN\t"]
    got = _one_column(spark, values, text.region_from_free_text)
    assert got == ["X", "Tokyo", "Off East Coast Of Y", "A, B Islands", "Fukaura-Chō",
                   "Kuroshio Islands", "Hotaru Gulf", None, "Kuroshio Islands", "A, B"]


def test_offset_regions(spark):
    values = ["51 km SW of Kōhama, Japan", "Kuroshio Islands, Japan region", "Sea of Tsukimi",
              "Hidaka Shelf", None, "10 km of", " padded , Japan"]
    got = _one_column(spark, values, text.region_from_offset)
    assert got == ["Kōhama", "Kuroshio Islands", "", "Hidaka Shelf", None, "", " padded "]


def test_title_case(spark):
    got = _one_column(spark, ["o'neil", "x1y", "ÉCOLE du nord", ""], text.title_case)
    assert got == ["O'Neil", "X1Y", "École Du Nord", ""]


def test_plain_decimal_rejects_words_and_specials(spark):
    got = _one_column(spark, ["1.5", " -2 ", "nan", "inf", "1e3", "N/A", "", None], plain_decimal)
    assert got == [1.5, -2.0, None, None, None, None, None, None]


def test_half_even_rounding(spark):
    # 2.675 * 100 is exactly 267.5 in double arithmetic, so it goes to the even 268.
    got = _one_column(spark, [4.925, 37.25, 4.875, 0.005, 2.675], lambda c: rnd(c, 2), "double")
    assert got == [4.92, 37.25, 4.88, 0.0, 2.68]
    got1 = _one_column(spark, [37.25, 29.65], lambda c: rnd(c, 1), "double")
    assert got1 == [37.2, 29.6]


def test_distance_examples(spark):
    df = spark.createDataFrame([(35.0, 138.0), (36.5, 140.0), (35.6895, 139.6917)], "lat double, lon double")
    got = [r[0] for r in df.select(geo.distance_to_point("lat", "lon", geo.TOKYO_FEED)).collect()]
    assert got == [171.52, 94.28, 0.0]


def test_distance_is_symmetric(spark):
    df = spark.createDataFrame([(35.0, 138.0, 36.5, 140.0)], "a double, b double, c double, d double")
    row = df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
                    geo.haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()
    assert row[0] == pytest.approx(row[1], abs=1e-9)


@pytest.mark.parametrize("rule,expected", [
    (classify.USGS_CLASSES, ["Weak", "Moderate", "Moderate", "Strong", None]),
    (classify.GEOFON_CLASSES, ["Weak", "Moderate", "Strong", "Strong", None]),
    (classify.EMSC_CLASSES, ["weak", "moderate", "moderate", "strong", "strong"]),
])
def test_magnitude_classes(spark, rule, expected):
    got = _one_column(spark, [3.9, 4.0, 6.0, 6.1, None],
                      lambda c: classify.classify_magnitude(c, rule), "double")
    assert got == expected


def test_depth_zones(spark):
    got = _one_column(spark, [-1.0, 70.0, 300.0, 700.0, 701.0], classify.depth_zone, "double")
    assert got == ["Shallow (0–70 km)", "Intermediate (70–300 km)", "Deep (300–700 km)",
                   "Deep (300–700 km)", "Out of range"]


def test_invalid_count(spark):
    # Made-up rows: latitude, longitude, magnitude text, depth text.
    rows = [("35.1", "139.2", "5.0", "10 km"),
            ("N/A", "139.2", "5.0", "10 km"),
            ("N/A", "abc", "5.0", "10 km"),
            ("-34.9", "139.2", "?", "10 km"),
            ("35.1", None, "ten", "2000 meters")]
    df = spark.createDataFrame(rows, "latitude string, longitude string, mag string, depth string")
    got = [r[0] for r in df.select(cleaning.invalid_count(
        "latitude", "longitude", cleaning.repair_magnitude("mag"),
        cleaning.normalize_depth("depth"))).collect()]
    assert got == [0, 1, 2, 2, 3]
