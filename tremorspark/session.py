"""Session settings the jobs rely on, and the shared working folder.

Jobs that write tables (typed feeds, cleaned tables, the merged catalog, CSV
exports, streaming progress) put them under the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so
runs never overwrite each other and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "tremorspark"


def utc_session(spark: SparkSession) -> SparkSession:
    """Make zoneless times mean UTC. Catalog times are UTC wall-clock values and
    every parser converts offsets to UTC, so the session zone must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job must never fall back to a machine-local
    temporary folder, which executors on other hosts cannot see.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{WORK_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/{WORK_SUBDIR}/rdd-checkpoints")
