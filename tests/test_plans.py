"""Physical plans: every job runs without Python UDFs, filters reach the Parquet
scan, and scans read only the columns a report needs."""

import io
from contextlib import redirect_stdout

import pytest

from tremorspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

CATALOG_JOBS = [
    "daily_activity", "grid_density", "zone_density", "distance_bands", "month_region_counts",
    "region_source_magnitude", "top_strongest", "region_depth_extremes", "find_outliers",
    "magnitude_quartiles", "depth_zone_box_stats", "magnitude_histograms", "cross_agency_match",
    "search_events", "risk_index",
]
RAW_JOBS = ["clean_messy", "clean_geofon", "clean_emsc", "clean_usgs", "extract_geofon_events",
            "extract_emsc_events", "normalize_catalog", "load_audit", "parse_times_by_file"]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CATALOG_JOBS + RAW_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_search_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.search_events(spark, small_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "time" in pushed[0] and "magnitude" in pushed[0] and "latitude" in pushed[0]


@pytest.mark.parametrize("name, column", [("strong_depth_means", "magnitude"), ("strong_counts_by_source", "magnitude"),
                                          ("strong_depth_box_stats", "magnitude"), ("zone_density", "latitude"), ("density_matrix", "longitude")])
def test_report_filters_reach_the_scan(spark, small_dir, name, column):
    pushed = [line for line in _plan(getattr(jobs, name)(spark, small_dir)).splitlines() if "PushedFilters" in line]
    assert pushed and all(f"GreaterThanOrEqual({column}" in line for line in pushed)


def test_landed_lines_are_mapped_once(spark, small_dir):
    plan = _plan(jobs.load_audit(spark, small_dir))
    assert "landed_rows" not in plan and plan.count("mapped-lines") <= 2


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.daily_activity(spark, small_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "magnitude" in schema and "time" in schema
    assert "region" not in schema and "depth" not in schema


def test_first_per_key_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.normalize_catalog(spark, small_dir))
    assert "WindowGroupLimit" in plan
