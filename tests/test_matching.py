"""Cross-agency pairing against a brute-force comparison of every pair."""

import datetime as dt
import math
import random

import pytest

from tests.catalog_rows import catalog_df
from tremorspark.operators import matching


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 6371 * 2 * math.asin(math.sqrt(a))


def _brute_force(rows, max_s, max_km):
    out = set()
    for a in rows:
        for b in rows:
            if a["id"] >= b["id"] or a["source"].lower() == b["source"].lower():
                continue
            gap = abs((a["time"] - b["time"]).total_seconds())
            if gap <= max_s and _haversine(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= max_km:
                out.add((a["id"], b["id"]))
    return out


def test_pairs_match_brute_force(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 9, 1, 0, 0, 0)
    rows = []
    for i in range(1, 401):
        rows.append({"id": i, "source": rnd.choice(["USGS", "GEOFON", "EMSC", "emsc", "DATASET"]),
                     "time": t0 + dt.timedelta(seconds=rnd.randint(0, 3600)),
                     "latitude": round(rnd.uniform(34.0, 37.0), 4),
                     "longitude": round(rnd.uniform(138.0, 141.0), 4)})
    # Boundary cases: exactly 60 s apart, and just inside 100 km along a meridian.
    rows.append({"id": 1001, "source": "USGS", "time": t0, "latitude": 30.0, "longitude": 130.0})
    rows.append({"id": 1002, "source": "GEOFON", "time": t0 + dt.timedelta(seconds=60),
                 "latitude": 30.0, "longitude": 130.0})
    rows.append({"id": 1003, "source": "EMSC", "time": t0, "latitude": 30.0 + 0.8993, "longitude": 130.0})
    rows.append({"id": 1004, "source": "usgs", "time": t0, "latitude": 30.0, "longitude": 130.0})
    cat = catalog_df(spark, rows).repartition(6)
    got = matching.cross_agency_match(cat, 60, 100.0).collect()
    pairs = {(r["id_a"], r["id_b"]) for r in got}
    assert len(pairs) == len(got), "each pair must appear once"
    assert pairs == _brute_force(rows, 60, 100.0)
    assert (1001, 1002) in pairs and (1001, 1004) not in pairs
    by_pair = {(r["id_a"], r["id_b"]): r for r in got}
    assert by_pair[(1001, 1002)]["time_diff_s"] == 60
    assert by_pair[(1001, 1003)]["distance_km"] == pytest.approx(100.0, abs=0.01)


def test_pairs_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from tremorspark.sources.tables import catalog
    cat = catalog(spark, small_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in matching.cross_agency_match(cat).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
