"""Column reshaping on small hand-built tables."""

import datetime as dt

from tremorspark.operators import projection


def test_reshape_columns(spark):
    df = spark.createDataFrame([(1, "a", 2.0, "x")], "mag int, place string, depth double, notes string")
    out = projection.reshape_columns(df, drop=["notes"], rename={"mag": "Magnitude"},
                                     title_case_names=True, order=["Depth"])
    assert out.columns == ["Depth", "Magnitude", "Place"]
    assert tuple(out.first()) == (2.0, 1, "a")


def test_coalesce_aliases_keeps_case_variants_apart(spark):
    df = spark.createDataFrame([("A", None, "x"), (None, "b", "y"), (None, None, "z")],
                               "Region string, region string, other string")
    got = [tuple(r) for r in projection.coalesce_aliases(df).collect()]
    assert got == [("A", "x"), ("b", "y"), (None, "z")]


def test_conform_schema(spark):
    # A made-up cleaned table in the second agency's layout.
    df = spark.createDataFrame(
        [("4.5", "Kuroshio Islands, Japan", "2025-09-15 12:00:00", "10", "29.6", "129.7", "Kuroshio Islands", "GEOFON")],
        "Magnitude string, Place string, DateTime_UTC string, Depth_km string, Latitude string, "
        "Longitude string, Region string, Data_source string")
    row = projection.conform_schema(df).first()
    assert row.asDict() == {
        "source": "GEOFON", "time": dt.datetime(2025, 9, 15, 12, 0), "month": None, "category": None,
        "latitude": 29.6, "longitude": 129.7, "depth": 10.0, "magnitude": 4.5,
        "region": "Kuroshio Islands", "dist_to_Tokyo": None}


def test_coerce_numeric_and_labels(spark):
    df = spark.createDataFrame([("5.1", "abc", "Weak", "USGS")], "a string, b string, category string, source string")
    row = projection.normalize_labels(projection.coerce_numeric(df, ["a", "b"])).first()
    assert (row["a"], row["b"], row["category"]) == (5.1, None, "weak")
    assert projection.drop_missing_keys(df, ["a"]).count() == 1
    assert projection.tag_source(df, "EMSC").first()["source"] == "EMSC"
