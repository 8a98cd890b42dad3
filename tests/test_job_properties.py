"""Properties of the jobs whose output is not fixed row by row: the distance
strip, the risk index, the merged catalogs, damaged-file normalization and the
report export."""

import os

import pytest
from pyspark.sql import functions as F

from tremorspark.operators import matching, reports
from tremorspark.plans import exporting, jobs
from tremorspark.sources.csv import read_csv
from tremorspark.sources.tables import catalog


def test_distance_strip_matches_bands(spark, small_dir):
    strip = jobs.distance_strip(spark, small_dir).first().asDict()
    bands = {int(r["distance_range"]): r["quake_count"]
             for r in jobs.distance_bands(spark, small_dir).collect()}
    assert strip == {f"km_{k}": v for k, v in bands.items()}


def test_risk_index_ranks_regions(spark, small_dir):
    rows = jobs.risk_index(spark, small_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0]["risk_score"] == 100.0
    scores = [r["risk_score"] for r in rows]
    assert scores == sorted(scores, reverse=True)
    assert all(r["max_magnitude"] <= 10 for r in rows)
    assert all(r["strong_reports"] <= r["reports"] for r in rows)


def _check_merged(cat, base):
    ids = [r["id"] for r in cat.select("id").collect()]
    assert len(ids) == len(set(ids))
    keys = cat.select(F.lower("source"), "time", "latitude", "longitude").distinct().count()
    assert keys == cat.count()
    # every stored report is still there, unchanged
    assert base.exceptAll(cat).count() == 0
    base_max = base.agg(F.max("id")).first()[0]
    new_ids = [i for i in ids if i > base_max]
    assert len(new_ids) == cat.count() - base.count()


@pytest.mark.parametrize("name", ["append_catalog", "collect_and_clean_all", "incremental_ingest"])
def test_merged_catalogs(spark, small_dir, name):
    cat = getattr(jobs, name)(spark, small_dir)
    _check_merged(cat, catalog(spark, small_dir))


def test_append_and_stream_agree(spark, small_dir):
    a = jobs.append_catalog(spark, small_dir).drop("id")
    b = jobs.incremental_ingest(spark, small_dir).drop("id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_damaged_files_rows_are_complete_and_unique_per_file(spark, mid_dir):
    rows = jobs.normalize_damaged_files(spark, mid_dir)
    assert rows.where(F.col("time").isNull() | F.col("latitude").isNull()
                      | F.col("longitude").isNull()).count() == 0
    audit = jobs.load_audit(spark, mid_dir)
    assert rows.count() == audit.agg(F.sum("kept")).first()[0]


def test_export_reports_writes_every_report(spark, small_dir, tmp_path):
    cat = catalog(spark, small_dir)
    out = str(tmp_path / "reports")
    statuses = {r["name"]: (r["status"], r["rows"]) for r in exporting.export_reports(spark, cat, out).collect()}
    assert set(statuses) == set(reports.NAMED_REPORTS)
    for name, (status, rows) in statuses.items():
        assert status == "ok"
        assert os.path.isdir(os.path.join(out, name))
        written = spark.read.option("header", "true").csv(os.path.join(out, name)).count()
        assert written == rows == reports.NAMED_REPORTS[name](cat).count()


def test_failing_report_does_not_stop_the_others(spark, small_dir, tmp_path):
    cat = catalog(spark, small_dir)

    def broken(df):
        return df.select(F.col("no_such_column"))

    chosen = {"daily_counts": reports.daily_counts, "broken": broken, "grid_density": reports.grid_density}
    got = {r["name"]: r["status"] for r in
           exporting.export_reports(spark, cat, str(tmp_path / "r"), chosen).collect()}
    assert got == {"daily_counts": "ok", "broken": "failed", "grid_density": "ok"}


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    from tests.catalog_rows import catalog_df
    # Made-up rows with quotes, padding, empty strings and nulls.
    cat = catalog_df(spark, [{"region": ' padded "quoted" '}, {"region": ""}, {"region": None},
                             {"region": "a,b\nc", "magnitude": 4.25}])
    back = exporting.export_table_csv(spark, cat, str(tmp_path / "csv"))
    assert sorted(back.collect(), key=repr) == sorted(cat.collect(), key=repr)
    assert read_csv(spark, str(tmp_path / "csv"), cat.schema).count() == 4


def test_cross_agency_pairs_are_symmetric_free(spark, small_dir):
    pairs = matching.cross_agency_match(catalog(spark, small_dir)).collect()
    assert all(r["id_a"] < r["id_b"] for r in pairs)
    assert all(r["source_a"].lower() != r["source_b"].lower() for r in pairs)
    assert all(r["time_diff_s"] <= 60 and r["distance_km"] <= 100 for r in pairs)
