"""Statistics on small hand-built catalogs, and exact quantile, histogram and
box-plot figures checked against a brute-force NumPy computation."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.catalog_rows import catalog_df
from tremorspark.operators import filters, quantiles, statistics


def test_column_statistics(spark):
    cat = catalog_df(spark, [{"magnitude": m} for m in (4.5, 5.0, 6.0, 7.0)] + [{"magnitude": None}])
    row = statistics.column_statistics(cat, "magnitude").first()
    assert row["mean"] == 5.625
    assert row["std"] == pytest.approx(1.108678, abs=1e-6)
    assert (row["min"], row["max"]) == (4.5, 7.0)


def test_column_statistics_without_values(spark):
    cat = catalog_df(spark, [{"magnitude": None}])
    row = statistics.column_statistics(cat, "magnitude").first()
    assert tuple(row) == (None, None, None, None)


def test_moments_and_quartiles(spark):
    cat = catalog_df(spark, [{"source": "EMSC", "magnitude": m} for m in (4.5, 5.0, 6.0, 7.0)])
    moments = {r["statistic"]: r["magnitude"] for r in statistics.magnitude_moments(cat).collect()}
    assert moments == {"mean": 5.62, "variance": 0.92, "std": 0.96}
    quart = {r["percentile"]: r["magnitude"] for r in statistics.magnitude_quartiles(cat).collect()}
    assert quart == {0.25: 4.88, 0.5: 5.5, 0.75: 6.25}


def test_magnitude_distance_summary(spark):
    cat = catalog_df(spark, [{"magnitude": 4.5, "dist_to_Tokyo": 171.52},
                             {"magnitude": 5.1, "dist_to_Tokyo": 94.28}])
    row = statistics.magnitude_distance_summary(cat).first()
    assert row["mean_mag"] == pytest.approx(4.8)
    assert row["std_mag"] == pytest.approx(0.3)
    assert row["mean_distance"] == pytest.approx(132.9)


def test_drop_incomplete_rows(spark):
    df = spark.createDataFrame([(35.0, 138.0, 4.5), (None, 140.0, 5.1), (37.2, None, None)],
                               "latitude double, longitude double, mag double")
    assert [tuple(r) for r in filters.drop_incomplete_rows(df).collect()] == [(35.0, 138.0, 4.5)]


def _random_values(seed, n, groups):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(groups)
        v = None if rnd.random() < 0.05 else round(rnd.choice([rnd.uniform(2, 7), 4.0, 4.5]), 1)
        rows.append((g, v))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_numpy(spark, seed):
    rows = _random_values(seed, 400, ["A", "B", "C", None])
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["percentile"]): r["v"]
           for r in quantiles.percentile_rows(df, "v", ["g"], (0.1, 0.25, 0.5, 0.75, 0.9), "v").collect()}
    for (g, p), value in got.items():
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert value == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-9)


@pytest.mark.parametrize("seed", [4, 5])
def test_histogram_matches_numpy(spark, seed):
    rows = _random_values(seed, 500, ["A", "B"]) + [("C", 3.3), ("C", 3.3)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = quantiles.histogram(df, "v", ["g"], 15).collect()
    for g in ("A", "B", "C"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        lo, hi = vals.min(), vals.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(vals, bins=15, range=(lo, hi))
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["bin"])
        assert [r["quake_count"] for r in mine] == counts.tolist()
        assert sum(r["quake_count"] for r in mine) == len(vals)
        assert mine[0]["bin_lo"] == pytest.approx(edges[0])
        assert mine[-1]["bin_hi"] == pytest.approx(edges[-1])


def test_box_stats_match_brute_force(spark):
    rows = _random_values(9, 300, ["A", "B"]) + [("A", 20.0), ("A", -5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in quantiles.box_stats(df, "v", ["g"]).collect()}
    for g in ("A", "B"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        q1, med, q3 = np.percentile(vals, [25, 50, 75])
        iqr = q3 - q1
        inside = vals[(vals >= q1 - 1.5 * iqr) & (vals <= q3 + 1.5 * iqr)]
        r = got[g]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["whisker_lo"], r["whisker_hi"]) == (inside.min(), inside.max())
        assert r["outlier_count"] == len(vals) - len(inside)


def test_approx_quartiles_rank_bound(spark):
    rows = [{"source": s, "magnitude": round(2 + (i * 37 % 50) / 10, 1)}
            for s, n in (("A", 60), ("B", 3000)) for i in range(n)]
    cat = catalog_df(spark, rows)
    got = statistics.approx_magnitude_quartiles(cat).collect()
    for r in got:
        vals = sorted(x["magnitude"] for x in rows if x["source"] == r["source"])
        n = len(vals)
        target = int(np.ceil(r["percentile"] * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["magnitude"]]
        assert ranks, "value must come from the data"
        if n <= 100:
            assert vals[target - 1] == r["magnitude"]
        else:
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from tremorspark.sources.tables import catalog
    cat = catalog(spark, small_dir)
    a = statistics.magnitude_quartiles(cat.repartition(1)).collect()
    b = statistics.magnitude_quartiles(cat.repartition(13)).collect()
    assert a == b
    c = statistics.region_profile(cat.repartition(3, F.col("id"))).collect()
    d = statistics.region_profile(cat.coalesce(1)).collect()
    assert c == d


def test_month_category_stats_dense_grid(spark):
    cat = catalog_df(spark, [{"month": "May", "category": "Weak", "magnitude": 3.0, "depth": 10.0},
                             {"month": "May", "category": "Weak", "magnitude": 3.5, "depth": None},
                             {"month": "June", "category": "Strong", "magnitude": 6.5, "depth": 20.0}])
    got = {(r["month"], r["category"]): (r["quake_count"], r["avg_magnitude"], r["avg_depth"])
           for r in statistics.month_category_stats(cat, dense_labels=["Weak", "Moderate", "Strong"]).collect()}
    assert got == {("May", "Weak"): (2, 3.25, 10.0), ("May", "Moderate"): (0, None, None),
                   ("May", "Strong"): (0, None, None), ("June", "Weak"): (0, None, None),
                   ("June", "Moderate"): (0, None, None), ("June", "Strong"): (1, 6.5, 20.0)}


def test_running_counts_over_many_distinct_values(spark):
    rnd = random.Random(4)
    rows = [(g, rnd.choice([rnd.uniform(0, 1), rnd.expovariate(1e-9), 7.0, -0.5])) for g in ("a", "b", None) for _ in range(3000)]
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    found = quantiles.with_running_count(counts, ["g"], "v", "n", "upto").collect()
    for group in ("a", "b", None):
        upto = 0
        for r in sorted((r for r in found if r["g"] == group), key=lambda r: r["v"]):
            upto += r["n"]
            assert r["upto"] == upto
        assert upto == 3000
