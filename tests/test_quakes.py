"""Quakes joined from several agencies' reports, removal counts and feed alerts."""

import datetime as dt
import random

from tests.catalog_rows import catalog_df
from tests.test_matching import _brute_force
from tremorspark.operators import matching
from tremorspark.plans import cleaners, feed, jobs
from tremorspark.sources.schemas import RAW_FEED_SCHEMA

T0 = dt.datetime(2025, 9, 1)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_pairs_near_the_date_line_and_the_poles_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1, 601):
        lat, lon = rnd.choice([(0.0, 180.0), (88.9, rnd.uniform(-180, 180)), (-60.0, -180.0), (61.0, 359.5)])
        lon += rnd.uniform(-1.5, 1.5)
        rows.append({"id": i, "source": rnd.choice(["USGS", "EMSC"]), "time": T0 + dt.timedelta(seconds=rnd.randint(0, 400)),
                     "latitude": lat + rnd.uniform(-1, 1), "longitude": lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon})
    got = [(r["id_a"], r["id_b"]) for r in matching.cross_agency_match(catalog_df(spark, rows)).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == _brute_force(rows, 60, 100.0)


def test_chains_of_pairs_are_one_quake(spark, tmp_path):
    rows = [{"id": 5, "source": "USGS", "time": T0, "magnitude": 4.0},
            {"id": 3, "source": "EMSC", "time": T0 + dt.timedelta(seconds=50), "magnitude": 5.1, "region": None},
            {"id": 9, "source": "dataset", "time": T0 + dt.timedelta(seconds=100), "magnitude": None},
            {"id": 4, "source": "usgs", "time": T0 + dt.timedelta(days=1), "magnitude": float("4.9")},
            {"id": 6, "source": "other", "time": T0 + dt.timedelta(days=1), "magnitude": None},
            {"id": 7, "source": "USGS", "time": T0 + dt.timedelta(days=2), "magnitude": None}]
    got = {r["event_id"]: r for r in matching.quake_events(catalog_df(spark, rows), str(tmp_path)).collect()}
    assert {k: (r["report_id"], r["report_count"], r["agency_count"]) for k, r in got.items()} == {
        3: (9, 3, 3),   # strong: the hand-kept file comes first, its missing magnitude stays missing
        4: (4, 2, 2), 7: (7, 1, 1)}
    assert got[3]["magnitude"] is None and got[3]["source"] == "dataset"


def test_quakes_hold_every_report_once(spark, small_dir):
    from tremorspark.sources.tables import catalog
    quakes = jobs.quake_events(spark, small_dir).collect()
    cat = catalog(spark, small_dir)
    parent = {r["id"]: r["id"] for r in cat.select("id").collect()}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in matching.cross_agency_match(cat).collect():
        a, b = sorted((root(r["id_a"]), root(r["id_b"])))
        parent[b] = a
    sizes = {}
    for i in parent:
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    assert {r["event_id"]: r["report_count"] for r in quakes} == sizes


def test_dense_reports_store_no_more_links_than_reports(spark, tmp_path):
    rows = [{"id": i, "source": ("USGS", "EMSC")[i % 2], "time": T0 + dt.timedelta(seconds=i % 50)} for i in range(1, 401)]
    quakes = matching.quake_events(catalog_df(spark, rows).coalesce(1), str(tmp_path)).collect()
    assert [(r["event_id"], r["report_count"]) for r in quakes] == [(1, 400)]
    tables = [p for p in tmp_path.rglob("*") if p.is_dir() and any(p.glob("*.parquet"))]
    assert tables and max(spark.read.parquet(str(p)).count() for p in tables) < 1000  # of 40,000 pairs


def test_removal_counts_end_at_the_cleaned_tables(spark, odd_dir):
    last = {r["source"]: r["rows_after"] for r in jobs.cleaning_report(spark, odd_dir).orderBy("step").collect()}
    assert last == {"EMSC": jobs.clean_emsc(spark, odd_dir).count(), "GEOFON": jobs.clean_geofon(spark, odd_dir).count(),
                    "DATASET": jobs.clean_messy(spark, odd_dir).count()}


def test_removal_counts_of_empty_inputs_are_zero(spark, small_dir):
    inputs = [jobs._raw(spark, small_dir, n).limit(0) for n in ("emsc_listing", "geofon_listing", "messy_reports")]
    rows = cleaners.cleaning_report(*inputs).collect()
    assert len(rows) == 5 and all(r["rows_before"] == r["removed"] == r["rows_after"] == 0 for r in rows)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    def row(event, mag, fetched, updated, depth=10.0, kind="earthquake"):
        values = {f.name: None for f in RAW_FEED_SCHEMA.fields}
        values |= {"id": event, "mag": mag, "depth": depth, "type": kind, "time": "2025-09-01T00:00:00.250Z", "updated": updated,
                   "fetched_at": T0 + dt.timedelta(hours=fetched)}
        return tuple(values.values())

    # Made-up feed rows; the second delivery holds the row that was fetched first.
    deliveries = [
        [row("a", 5.5, 3, "2025-09-01T03:00:00.000Z"), row("b", 4.0, 1, "2025-09-01T01:00:00.000Z"), row("d", float("nan"), 1, "x")],
        [row("a", 5.2, 2, "2025-09-01T02:00:00.000Z"), row("b", 5.0, 4, None, depth=70.0), row("c", 6.0, 1, "x", kind="quarry blast")],
        [row("a", 4.1, 5, "2025-09-01T05:00:00.000Z"), row("b", 5.0, 4, None, depth=70.0), row("e", 6.0, 1, "x", depth=70.1)]]
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))
    for rows in deliveries:
        spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        _run(feed.watch_dangerous(spark, landing, table, progress, max_files_per_trigger=1))
    got = {r["id"]: r for r in feed.alerts(spark.read.schema(RAW_FEED_SCHEMA).parquet(table)).collect()}
    assert {k: r["mag"] for k, r in got.items()} == {"a": 5.2, "b": 5.0}
    assert got["a"]["time"] == dt.datetime(2025, 9, 1, 0, 0, 0, 250000)
