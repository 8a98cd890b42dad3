"""Mainshocks, monthly bulletins and recurrence rates against plain loops."""

import datetime as dt
import math
import random

import pytest

from tests.test_matching import _haversine
from tremorspark.operators import aftershocks

T0 = dt.datetime(2024, 1, 31)
QUAKE = "event_id long, time timestamp_ntz, latitude double, longitude double, depth double, magnitude double"


def _quakes(n=500, seed=5):
    """Made-up quakes in two swarms, with ties in magnitude, time and place."""
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        lat, lon = rnd.choice([(35.0, 139.0), (38.0, 142.0), (41.0, 144.0)])
        rows.append((i, T0 + dt.timedelta(hours=rnd.randint(0, 9000)), round(lat + rnd.gauss(0, 0.4), 2), round(lon + rnd.gauss(0, 0.4), 2),
                     rnd.choice([None, 10.0, 70.0, 90.0]), rnd.choice([None, *[round(2 + rnd.expovariate(1.2), 1) for _ in range(9)]])))
    rows += [(n + 1, T0, None, 139.0, 1.0, 8.0), (n + 2, T0, 35.0, 139.0, 1.0, 12.5), (n + 3, T0, 35.0, 139.0, 1.0, 7.0),
             (n + 4, T0, 35.0, 139.0, 1.0, 7.0), (n + 5, T0 - dt.timedelta(days=99), 35.0, 139.0, 1.0, 6.9)]
    return rows


def _in_order(rows):
    """Each quake joins the first earlier mainshock whose window holds it, one by one."""
    taken, mainshocks = {}, []
    kept = [r for r in rows if r[5] is not None and 0 <= r[5] <= 10]
    for q in sorted(kept, key=lambda r: (-r[5], r[1], r[0])):
        for m in mainshocks:
            days = (q[1] - m[1]).total_seconds() / 86400
            limit = 10 ** (0.032 * m[5] + 2.7389) if m[5] >= 6.5 else 10 ** (0.5409 * m[5] - 0.547)
            if None in (q[2], m[2]) or not 0 <= days <= limit:
                continue
            km = _haversine(m[2], m[3], q[2], q[3])
            if km <= 10 ** (0.1238 * m[5] + 0.983):
                taken[q[0]] = (m[0], days, km)
                break
        else:
            mainshocks.append(q)
            taken[q[0]] = (q[0], 0.0, 0.0)
    return taken


def test_sequences_equal_a_loop_over_all_quakes(spark, tmp_path):
    rows = _quakes()
    got = aftershocks.aftershock_sequences(spark.createDataFrame(rows, QUAKE), str(tmp_path)).collect()
    want = _in_order(rows)
    assert len(got) == len(want) and 50 < len({w[0] for w in want.values()}) < len(want) - 50
    for r in got:
        assert r["mainshock_id"] == want[r["event_id"]][0]
        assert (r["days_after"], r["distance_km"]) == pytest.approx(want[r["event_id"]][1:], abs=1e-6)


def test_quakes_are_not_dealt_out_to_find_few_mainshocks(spark, tmp_path, capsys):
    rows = [(i, T0 + dt.timedelta(hours=i), 35.0, 139.0, 10.0, 7.5 if i == 1 else 2.0 + i % 3) for i in range(1, 200)]
    sequences = aftershocks.aftershock_sequences(spark.createDataFrame(rows, QUAKE), str(tmp_path))
    assert {r["mainshock_id"] for r in sequences.collect()} == {1}
    sequences.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_no_quakes_give_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], QUAKE)
    sequences = aftershocks.aftershock_sequences(none, str(tmp_path))
    assert sequences.count() == aftershocks.monthly_bulletin(none).count() == aftershocks.recurrence_rates(none, sequences, 0.0).count() == 0


def test_recurrence_rates_of_one_zone(spark):
    magnitudes = [3.0, 3.0, 4.0, 4.0, 5.0, 2.0]
    quakes = spark.createDataFrame([(i, T0, 35.0, 138.0, 1.0, m) for i, m in enumerate(magnitudes)] + [(9, T0, 10.0, 138.0, 1.0, 9.0)], QUAKE)
    alone = quakes.selectExpr("event_id", "event_id as mainshock_id")
    row = aftershocks.recurrence_rates(quakes, alone, 2.0).first()
    b = math.log10(math.e) / (13 / 3 - 4 + 0.05)  # 3.0 and 4.0 tie; the larger one counts
    assert (row["mainshocks"], row["complete_from"], row["used"]) == (6, 4.0, 3)
    assert (row["b_value"], row["strong_per_year"]) == pytest.approx((b, 1.5 * 10 ** -b))
    assert aftershocks.recurrence_rates(quakes, alone, 0.0).first()["strong_per_year"] is None


def test_bulletin_shows_every_month(spark):
    def quake(i, month, magnitude, depth=10.0, lat=35.6895):
        return i, dt.datetime(2024, month, 5), lat, 139.6917, depth, magnitude
    rows = [quake(1, 1, 5.0), quake(2, 1, 6.0, 90.0), quake(3, 1, 6.0, None), quake(4, 1, None), quake(5, 4, 4.9), quake(6, 4, 12.0)]
    got = [tuple(r) for r in aftershocks.monthly_bulletin(spark.createDataFrame(rows, QUAKE)).orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), 4, None, 3, 50.0, 1, 0.0, 2), (dt.date(2024, 2, 1), 0, -4, 0, None, 0, None, None),
                   (dt.date(2024, 3, 1), 0, 0, 0, None, 0, None, None), (dt.date(2024, 4, 1), 1, 1, 0, None, 0, None, 5)]
