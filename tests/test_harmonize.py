"""One magnitude scale and one naming of regions, against plain loops."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.catalog_rows import catalog_df
from tests.test_matching import _brute_force, _haversine
from tremorspark.operators import harmonize

T0 = dt.datetime(2025, 9, 1)


def test_magnitudes_follow_the_line_through_all_pairs(spark):
    rnd = random.Random(2)
    rows = [{"id": i, "source": rnd.choice(["USGS", "usgs", "EMSC", "emsc", "GEOFON"]), "time": T0 + dt.timedelta(seconds=rnd.randint(0, 3000)),
             "magnitude": rnd.choice([None, 12.5, -0.5, *[round(rnd.uniform(2, 6), 1) for _ in range(9)]])} for i in range(1, 200)]
    rows += [{"id": 900, "source": "alone", "time": T0, "magnitude": 4.0}, {"id": 901, "source": None, "time": T0, "magnitude": 4.0}]
    by_id = {r["id"]: r for r in rows}
    placed = [r | {"latitude": 35.0, "longitude": 139.0} for r in rows if r["source"]]
    points = {}
    for pair in _brute_force(placed, 60, 100.0):
        one, other = sorted((by_id[i] for i in pair), key=lambda r: r["source"].upper() == "USGS")
        if other["source"].upper() == "USGS" and all(r["magnitude"] is not None and 0 <= r["magnitude"] <= 10 for r in (one, other)):
            points.setdefault(one["source"].upper(), []).append((one["magnitude"], other["magnitude"]))
    for r in harmonize.uniform_magnitudes(catalog_df(spark, rows)).collect():
        source, m = (r["source"] or "").upper(), r["magnitude"]
        if m is None or not 0 <= m <= 10 or source in ("", "ALONE"):
            assert r["uniform_magnitude"] is None
        else:
            want = m if source == "USGS" else np.polyval(np.polyfit(*zip(*points[source]), 1), m)
            assert r["uniform_magnitude"] == pytest.approx(want, abs=1e-9)


def test_regions_come_from_the_nearest_named_place(spark, tmp_path):
    rnd = random.Random(4)
    rows = [{"id": i, "source": rnd.choice(["GEOFON", "geofon", "USGS", "EMSC", None]), "region": rnd.choice([None, " ", "\t", f"Region {i % 7}"]),
             "latitude": round(rnd.gauss(36, 0.5), 2), "longitude": round(rnd.gauss(140, 0.5), 2)} for i in range(1, 300)]
    rows += [{"id": 900, "source": "USGS", "latitude": -40.0, "longitude": -40.0}, {"id": 901, "source": "USGS", "latitude": None},
             {"id": 902, "source": "GEOFON", "latitude": None, "region": "Nowhere"}, {"id": 903, "latitude": 89.9, "longitude": -179.0}]
    places = [r for r in rows if (r["source"] if "source" in r else "USGS") in ("GEOFON", "geofon") and (r.get("region") or "").strip()]
    got = {r["id"]: r for r in harmonize.common_regions(catalog_df(spark, rows), str(tmp_path / "a")).collect()}
    assert len(got) == len(rows)
    for r in rows:
        found = tuple(got[r["id"]])[2:]
        if r in places:
            assert found == (r["region"], r["id"], 0.0)
        elif r["latitude"] is None:
            assert found == (None, None, None)
        else:
            km, by, region = min((round(_haversine(r["latitude"], r.get("longitude", 139.0), p["latitude"], p["longitude"]), 2), p["id"], p["region"])
                                 for p in places if p["latitude"] is not None)
            assert found == (region, by, pytest.approx(km, abs=1e-6))
    nameless = harmonize.common_regions(catalog_df(spark, [r for r in rows if r not in places]), str(tmp_path / "b")).collect()
    assert len(nameless) == len(rows) - len(places) and all(r["common_region"] is None for r in nameless)
