"""Joins with a table of one row per key match null keys and read nothing from memory."""

import uuid

from tremorspark.operators.joins import join_per_key


def test_null_keys_match(spark):
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2), ("none", 3)], "k string, v int")
    small = spark.createDataFrame([("hot", 10), ("cold", 20), (None, 30)], "k string, w int")
    assert join_per_key(big, small, ["k"]).count() == 302
    assert join_per_key(big, small, ["k"], how="left").count() == 303


def test_rows_that_land_between_two_reads_are_joined(spark):
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    for file, rows in (("a", 3), ("b", 5)):
        spark.createDataFrame([(file, i) for i in range(rows)], "f string, n int").write.mode("append").parquet(folder)
        lines = spark.read.parquet(folder)
        assert join_per_key(lines, lines.groupBy("f").count(), ["f"]).count() == lines.count()
