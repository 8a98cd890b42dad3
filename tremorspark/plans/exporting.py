"""Exporting the catalog and the named reports as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorspark.operators.reports import NAMED_REPORTS
from tremorspark.plans.cleaners import observe
from tremorspark.sources.csv import read_csv, write_csv
from tremorspark.sources.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA

log = logging.getLogger(__name__)

STATUS_SCHEMA = "name string, status string, rows long"


def export_table_csv(spark: SparkSession, cat: DataFrame, path: str) -> DataFrame:
    """Write the catalog as headed CSV and return the written files read back
    with the catalog schema."""
    write_csv(cat.select(*CATALOG_COLUMNS), path)
    return read_csv(spark, path, CATALOG_SCHEMA)


def export_reports(spark: SparkSession, cat: DataFrame, out_dir: str,
                   reports: Mapping[str, Callable[[DataFrame], DataFrame]] = NAMED_REPORTS,
                   parallel_jobs: int = 4) -> DataFrame:
    """Run each named report over the catalog and write it to ``out_dir/<name>``
    as headed CSV. Returns one status row per report: 'ok' with its row count
    (counted while writing, with no second pass), or 'failed' with a null count.
    A failing report does not stop the others.

    The reports are independent Spark jobs, so up to ``parallel_jobs`` of them
    are submitted at once and share the cluster's executors.
    """

    def run(name: str, report: Callable[[DataFrame], DataFrame]) -> tuple[str, str, int | None]:
        try:
            counted, obs = observe(report(cat), rows=F.count(F.lit(1)))
            write_csv(counted, f"{out_dir}/{name}")
            return name, "ok", int(obs.get["rows"])
        except Exception as exc:  # one report failing must not stop the others
            log.warning("report %s failed: %s", name, exc)
            return name, "failed", None

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = [pool.submit(run, name, report) for name, report in reports.items()]
        statuses = [f.result() for f in futures]
    return spark.createDataFrame(statuses, STATUS_SCHEMA)
