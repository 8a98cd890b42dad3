"""Known faults of the cleaning rules, on hand-made rows (made up for the test): what each correction changes."""

import glob
import os
from tremorspark.plans import corrections, jobs
from tremorspark.sources.schemas import EMSC_LISTING_SCHEMA, MESSY_SCHEMA, RAW_FEED_SCHEMA


def _table(spark, schema, column, values):
    """Rows of ``schema`` with ``values`` in one column and nulls elsewhere."""
    place = schema.names.index(column)
    return spark.createDataFrame([tuple(v if i == place else None for i in range(len(schema))) for v in values], schema)


def test_changed_rows_are_written(spark, small_dir):
    summary = jobs.rule_corrections(spark, small_dir).collect()
    assert [r["rule"] for r in summary] == list(corrections.RULES)
    folder = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/tremorspark/corrected_rows-*"), key=os.path.getmtime)
    written = {r["rule"]: r["count"] for r in spark.read.parquet(folder).groupBy("rule").count().collect()}
    assert {r["rule"]: r["changed"] for r in summary if r["changed"]} == written
    assert all(r["rows"] >= r["changed"] for r in summary) and written


def test_removal_counts_are_written_beside_the_rows(spark, small_dir):
    kept = jobs.filter_country(spark, small_dir)
    folder = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/tremorspark/in_country-*"), key=os.path.getmtime)
    (reason, rows), = spark.read.parquet(f"{folder}/removed").collect()
    assert (reason, rows) == ("outside Japan", jobs._raw(spark, small_dir, "emsc_listing").count() - kept.count())
