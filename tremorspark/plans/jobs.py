"""Runnable jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet tables
(``quake_catalog.parquet``, ``usgs_feed.parquet``, ...) and returns the job's
result as a DataFrame. Jobs that must write tables (typed feeds, cleaned tables,
the merged catalog, CSV exports) write under a fresh run folder inside the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorspark.functions import classify, geo, text, timeparse
from tremorspark.functions.numeric import nan_to_null
from tremorspark.operators import (aftershocks, cleaning, distributions, filters, harmonize, matching, projection, quality,
                                   reports, statistics)
from tremorspark.plans import cleaners, corrections, exporting, feed, loading
from tremorspark.session import run_dir, utc_session
from tremorspark.sources import landed, pages
from tremorspark.sources.csv import write_csv
from tremorspark.sources.schemas import RAW_FEED_SCHEMA
from tremorspark.streaming import ingest
from tremorspark.sources.tables import catalog, read_table, table_path

log = logging.getLogger(__name__)


def _catalog(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    return catalog(utc_session(spark), data_dir, where=where)


# ---------------------------------------------------------------- reports

def magnitudes_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.magnitudes_by_source(_catalog(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_activity(_catalog(spark, data_dir))


def depth_magnitude_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.depth_magnitude_series(_catalog(spark, data_dir))


def magnitude_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.magnitude_timeline(_catalog(spark, data_dir))


def depth_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.depth_zones(_catalog(spark, data_dir))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grid_density(_catalog(spark, data_dir))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_density(_catalog(spark, data_dir, where=classify.in_zone_box(F.col("latitude"), F.col("longitude"))))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_bands(_catalog(spark, data_dir))


def month_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_region_counts(_catalog(spark, data_dir))


def region_source_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_source_magnitude(_catalog(spark, data_dir))


def top_strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_strongest(_catalog(spark, data_dir))


def region_depth_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_depth_extremes(_catalog(spark, data_dir))


def find_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.find_outliers(_catalog(spark, data_dir, where=reports.outlier_predicate()))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts(_catalog(spark, data_dir))


def region_month_number_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_month_number_counts(_catalog(spark, data_dir))


def source_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_magnitude(_catalog(spark, data_dir))


# ---------------------------------------------------------------- statistics

def strong_depth_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.strong_depth_means(_catalog(spark, data_dir, where=statistics.strong_predicate()))


def weak_ratio_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.weak_ratio_by_source(_catalog(spark, data_dir))


def strong_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.strong_counts_by_source(_catalog(spark, data_dir, where=statistics.strong_predicate()))


def strong_shallow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir, where=filters.strong_shallow_predicate())
    return filters.strong_shallow_events(cat)


def top_dangerous(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir, where=filters.strong_shallow_predicate())
    return filters.top_dangerous(cat)


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.top_regions(_catalog(spark, data_dir))


def month_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.month_category_stats(_catalog(spark, data_dir))


def region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.region_counts(_catalog(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.category_counts(_catalog(spark, data_dir))


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.region_profile(_catalog(spark, data_dir))


def region_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.region_means(_catalog(spark, data_dir))


def region_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.region_maxima(_catalog(spark, data_dir))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.distinct_months(_catalog(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.column_statistics(_catalog(spark, data_dir), "magnitude")


def magnitude_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.magnitude_distance_summary(_catalog(spark, data_dir))


def magnitude_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.magnitude_moments(_catalog(spark, data_dir))


def magnitude_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.magnitude_quartiles(_catalog(spark, data_dir))


def approx_magnitude_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_magnitude_quartiles(_catalog(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.date_coverage(_catalog(spark, data_dir))


# Window of the stored search: the first half of 2025 over the Japan box,
# magnitude 4.5 and up, no cap.
SEARCH_WINDOW = ("2025-01-01 00:00:00", "2025-07-01 00:00:00")
SEARCH_MIN_MAGNITUDE = 4.5


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = SEARCH_WINDOW
    where = filters.search_predicate(start, end, min_mag=SEARCH_MIN_MAGNITUDE)
    return filters.search_events(_catalog(spark, data_dir, where=where), start, end,
                                 min_mag=SEARCH_MIN_MAGNITUDE)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_incomplete_rows(_catalog(spark, data_dir))


# ---------------------------------------------------------------- distributions

def depth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.depth_histogram(_catalog(spark, data_dir))


def magnitude_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.magnitude_histograms(_catalog(spark, data_dir))


def depth_zone_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.depth_zone_box_stats(_catalog(spark, data_dir))


def strong_depth_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.strong_depth_box_stats(_catalog(spark, data_dir, where=statistics.strong_predicate()))


def density_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.density_matrix(spark, _catalog(spark, data_dir, where=classify.in_zone_box(F.col("latitude"), F.col("longitude"))))


def distance_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.distance_strip(_catalog(spark, data_dir))


# ---------------------------------------------------------------- cleaning rules

def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(utc_session(spark), data_dir, name)


def repair_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    messy = _raw(spark, data_dir, "messy_reports")
    return messy.select("mag", cleaning.repair_magnitude("mag").alias("magnitude"))


def normalize_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    messy = _raw(spark, data_dir, "messy_reports")
    return messy.select("depth", cleaning.normalize_depth("depth").alias("depth_km"))


def repair_mixed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    messy = _raw(spark, data_dir, "messy_reports")
    parsed = messy.select("time", timeparse.parse_mixed_time("time").alias("parsed_time"))
    return parsed.withColumn("month", timeparse.month_name("parsed_time"))


def filter_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_invalid_rows(_raw(spark, data_dir, "messy_reports"))


def region_from_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    messy = _raw(spark, data_dir, "messy_reports")
    return messy.select("place", text.region_from_free_text("place").alias("region"))


def region_from_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _raw(spark, data_dir, "usgs_feed")
    return rows.select("place", text.region_from_offset("place").alias("region"))


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows naming the country. The number of rows set aside is written beside them."""
    kept, counts = cleaners.keep_country_rows(_raw(spark, data_dir, "emsc_listing"), "region")
    return _write_with_removals(spark, kept, "in_country", lambda: {"outside Japan": counts.get["outside_country"]})


def distance_to_point(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _raw(spark, data_dir, "usgs_feed")
    return rows.select("id", "latitude", "longitude",
                       geo.distance_to_point("latitude", "longitude", geo.TOKYO_FEED).alias("dist_km"))


# ---------------------------------------------------------------- per-source cleaners

def _write_parquet(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a job's table under a fresh run folder and return it read back, so
    later steps start from the written table instead of recomputing it."""
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _write_with_removals(spark: SparkSession, df: DataFrame, job: str, removed: Callable[[], dict[str, int]]) -> DataFrame:
    """Write a job's rows, and in the folder ``removed`` beside them how many rows were
    removed for which reason. ``removed`` is asked once the rows are written, from
    counts taken on the way. Returns the written rows."""
    folder = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(f"{folder}/rows")
    counts = removed()
    spark.createDataFrame(list(counts.items()), "reason string, rows long").coalesce(1).write.parquet(f"{folder}/removed")
    log.warning("%s: rows removed: %s", job, counts)
    return spark.read.parquet(f"{folder}/rows")


def ingest_usgs_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed with its fixed schema and write it as a typed table."""
    raw = _raw(spark, data_dir, "usgs_feed")
    return _write_parquet(spark, cleaners.type_feed(raw), "usgs_feed_typed")


def clean_usgs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "usgs_feed")
    return _write_parquet(spark, cleaners.clean_usgs(raw), "usgs_cleaned")


def clean_geofon(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _raw(spark, data_dir, "geofon_listing")
    return _write_parquet(spark, cleaners.clean_geofon(listing), "geofon_cleaned")


def clean_emsc(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = _raw(spark, data_dir, "emsc_listing")
    cleaned, before, after = cleaners.clean_emsc(listing)
    return _write_with_removals(spark, cleaned, "emsc_cleaned", lambda: {
        "duplicate": before.get["rows_in"] - after.get["rows_in"], "outside Japan": after.get["outside_country"]})


def clean_messy(spark: SparkSession, data_dir: str) -> DataFrame:
    messy = _raw(spark, data_dir, "messy_reports")
    return _write_parquet(spark, cleaners.clean_messy(messy), "messy_cleaned")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per source and cleaning step, written as a table."""
    inputs = [_raw(spark, data_dir, name) for name in ("emsc_listing", "geofon_listing", "messy_reports")]
    return _write_parquet(spark, cleaners.cleaning_report(*inputs), "cleaning_report")


def rule_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known fault of a cleaning rule, the rows examined and those that its correction
    changes. The changed rows are written with their old and corrected values."""
    inputs = [_raw(spark, data_dir, name) for name in ("messy_reports", "geofon_pages", "emsc_listing", "usgs_feed")]
    examined = {f"{kind}_{rule}": F.count_if((F.col("rule") == rule) & (F.col("changed") | F.lit(kind == "rows")))
                for rule in corrections.RULES for kind in ("rows", "changed")}
    compared, counts = cleaners.observe(corrections.compare_rules(*inputs), **examined)
    compared.where("changed").drop("changed").write.partitionBy("rule").parquet(run_dir(spark, "corrected_rows"))
    return spark.createDataFrame([(rule, counts.get[f"rows_{rule}"], counts.get[f"changed_{rule}"]) for rule in corrections.RULES],
                                 "rule string, rows long, changed long")


def geofon_month_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaners.month_classes(cleaners.clean_geofon(_raw(spark, data_dir, "geofon_listing")))


def analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with uniform labels and title-case names, written as a table."""
    stored = _raw(spark, data_dir, "quake_catalog")
    uniform = projection.normalize_labels(stored).withColumns({c: nan_to_null(c) for c in ("magnitude", "depth")})
    table = projection.reshape_columns(uniform, rename={"time": "Datetime"}, title_case_names=True, order=("Datetime", "Month"))
    return _write_parquet(spark, table, "analysis_table")


# ---------------------------------------------------------------- saved pages

def extract_geofon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_geofon_events(_raw(spark, data_dir, "geofon_pages"))


def extract_emsc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_emsc_events(_raw(spark, data_dir, "emsc_pages"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.reconcile_counts(_raw(spark, data_dir, "emsc_pages"))


def reconcile_geofon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.reconcile_geofon_counts(_raw(spark, data_dir, "geofon_pages"))


# ---------------------------------------------------------------- quality

def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_table(spark.read.parquet(table_path(data_dir, "messy_reports")))


def validate_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_integrity(spark.read.parquet(table_path(data_dir, "quake_catalog")))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(_catalog(spark, data_dir))


# ---------------------------------------------------------------- landed files

def infer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.infer_source(_raw(spark, data_dir, "landed_rows"))


def parse_times_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parse_times_by_file(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.normalize_catalog(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))


def normalize_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.normalize_damaged_files(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = loading.normalize_damaged(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))
    return quality.load_audit(rows)


def _working_catalog(spark: SparkSession, data_dir: str, run: str) -> loading.CatalogStore:
    """The stored catalog as a read-only snapshot plus a fresh segments folder."""
    return loading.CatalogStore.create(spark, (table_path(data_dir, "quake_catalog"),),
                                       f"{run}/catalog_segments")


def append_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the catalog; returns the whole new catalog."""
    utc_session(spark)
    run = run_dir(spark, "append_catalog")
    store = _working_catalog(spark, data_dir, run)
    batch = loading.normalize_landed(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))
    added = loading.append_batch(store, batch, f"{run}/staging")
    log.info("append_catalog: %s reports added", added)
    return store.read()


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines that don't reach the catalog, written as a table so that they can be mended."""
    utc_session(spark)
    run = run_dir(spark, "rejected_reports")
    store = _working_catalog(spark, data_dir, run)
    return _write_parquet(spark, loading.rejected_reports(store, _raw(spark, data_dir, "landed_rows"), f"{run}/lines"), "rejected")


def collect_and_clean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all four sources, stack them and merge them into the catalog."""
    utc_session(spark)
    run = run_dir(spark, "collect_and_clean_all")
    store = _working_catalog(spark, data_dir, run)
    batch = loading.collect_sources(_raw(spark, data_dir, "usgs_feed"),
                                    _raw(spark, data_dir, "geofon_pages"),
                                    _raw(spark, data_dir, "emsc_pages"),
                                    _raw(spark, data_dir, "messy_reports"),
                                    staging_dir=f"{run}/extracted")
    added = loading.append_batch(store, batch, f"{run}/staging")
    log.info("collect_and_clean_all: %s reports added", added)
    return store.read()


# ---------------------------------------------------------------- exports

def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "export_table_csv")
    return exporting.export_table_csv(spark, _catalog(spark, data_dir), f"{run}/catalog_csv")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "export_reports")
    return exporting.export_reports(spark, _catalog(spark, data_dir), f"{run}/reports")


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into the catalog, then export every named report
    and the whole catalog as CSV; returns the reports' status rows."""
    utc_session(spark)
    run = run_dir(spark, "load_and_report")
    store = _working_catalog(spark, data_dir, run)
    batch = loading.normalize_landed(_raw(spark, data_dir, "landed_rows"), staging=run_dir(spark, "mapped-lines"))
    loading.append_batch(store, batch, f"{run}/staging")
    merged = store.read()
    statuses = exporting.export_reports(spark, merged, f"{run}/reports")
    exporting.export_table_csv(spark, merged, f"{run}/catalog_csv")
    return statuses


# ---------------------------------------------------------------- matching and risk

# Limits of the stored cross-agency pairing: one minute and 100 km.
MATCH_SECONDS = 60
MATCH_KM = 100.0


def cross_agency_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.cross_agency_match(_catalog(spark, data_dir), MATCH_SECONDS, MATCH_KM)


def quake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical quake, from all agencies' reports of it."""
    return matching.quake_events(_catalog(spark, data_dir), run_dir(spark, "quake_events"), MATCH_SECONDS, MATCH_KM)


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.source_agreement(_catalog(spark, data_dir), MATCH_SECONDS, MATCH_KM)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.catalog_gaps(_catalog(spark, data_dir))


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.risk_index(_catalog(spark, data_dir))


def _quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physical quakes, written once for jobs that read them several times."""
    return _write_parquet(spark, quake_events(spark, data_dir), "quakes")


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quake with its mainshock."""
    return aftershocks.aftershock_sequences(_quakes(spark, data_dir), run_dir(spark, "aftershocks"))


def recurrence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often strong quakes return in each zone of the Japan box."""
    quakes = _quakes(spark, data_dir)
    first, last = _catalog(spark, data_dir).agg(F.min("time"), F.max("time")).first()
    years = (last - first).total_seconds() / 86400 / 365.25 if first else 0.0
    return aftershocks.recurrence_rates(quakes, aftershocks.aftershock_sequences(quakes, run_dir(spark, "aftershocks")), years)


def monthly_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's quakes in one row, also written as a headed CSV file."""
    bulletin = _write_parquet(spark, aftershocks.monthly_bulletin(quake_events(spark, data_dir)), "bulletin")
    write_csv(bulletin.coalesce(1).sortWithinPartitions("month"), run_dir(spark, "bulletin_csv"))  # one row per month
    return bulletin


def uniform_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All magnitudes on the scale of the US agency."""
    return harmonize.uniform_magnitudes(_catalog(spark, data_dir), "USGS", MATCH_SECONDS, MATCH_KM)


def common_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports under the second agency's region names."""
    return harmonize.common_regions(_catalog(spark, data_dir), run_dir(spark, "common_regions"), "GEOFON")


# ---------------------------------------------------------------- the feed and streaming

def _stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stored table's path for a stream: as a pattern, it may be one file or a folder of part files."""
    path = table_path(data_dir, name)
    spark.read.parquet(path)  # a stream over a missing table would wait without an error
    return path[:-1] + f"[{path[-1]}]"


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_revisions(_raw(spark, data_dir, "usgs_feed"))


def danger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and write one alert per strong shallow quake."""
    utc_session(spark)
    run = run_dir(spark, "danger_alerts")
    query = feed.watch_dangerous(spark, _stream_path(spark, data_dir, "usgs_feed"), f"{run}/dangerous", f"{run}/progress")
    query.awaitTermination()
    dangerous = spark.read.schema(RAW_FEED_SCHEMA).parquet(f"{run}/dangerous")
    return _write_parquet(spark, feed.alerts(dangerous), "alerts")


def current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and write every event's current state as a cleaned table."""
    utc_session(spark)
    run = run_dir(spark, "current_feed")
    feed.keep_revisions(spark, _stream_path(spark, data_dir, "usgs_feed"), f"{run}/revisions", f"{run}/progress").awaitTermination()
    revisions = spark.read.schema(RAW_FEED_SCHEMA).parquet(f"{run}/revisions")
    return _write_parquet(spark, feed.current_events(revisions), "current_events")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into the catalog until every landed file is in,
    then return the catalog."""
    utc_session(spark)
    run = run_dir(spark, "incremental_ingest")
    store = _working_catalog(spark, data_dir, run)
    query = ingest.start_incremental_ingest(
        spark, _stream_path(spark, data_dir, "landed_rows"), store, checkpoint_location=f"{run}/checkpoint",
        staging_root=f"{run}/staging")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"incremental ingest failed: {query.exception()}")
    return store.read()
