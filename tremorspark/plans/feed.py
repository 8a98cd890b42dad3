"""Following the agency feed: the revisions of each event, and alerts for strong
shallow quakes as rows arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorspark.functions import timeparse
from tremorspark.functions.numeric import nan_to_null
from tremorspark.plans.cleaners import clean_usgs
from tremorspark.sources.landed import keep_first
from tremorspark.sources.schemas import RAW_FEED_SCHEMA

ALERT_MIN_MAGNITUDE = 5.0
ALERT_MAX_DEPTH_KM = 70.0


def _feed_time(column: str):
    return timeparse.parse_first(F.col(column), (timeparse.ISO_T,))


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Each event's revisions in order of ``updated``, with the magnitude before and
    after. Rows of the same event and ``updated`` text are one revision; times that
    cannot be read come first."""
    revisions = feed.groupBy("id", F.col("updated").alias("text")).agg(F.max(nan_to_null("mag")).alias("mag_after"))
    revisions = revisions.withColumn("updated", _feed_time("text"))
    order = Window.partitionBy("id").orderBy(F.col("updated").asc_nulls_first(), F.col("text").asc_nulls_first())
    return revisions.select(
        "id", F.row_number().over(order).alias("revision"), "updated", F.lag("mag_after").over(order).alias("mag_before"),
        "mag_after", F.lead(F.lit(False), 1, True).over(order).alias("latest"))


def watch_dangerous(spark: SparkSession, feed_path: str, table: str, progress: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every strong shallow earthquake row that arrives under ``feed_path`` to
    ``table``. The file sink and ``progress`` see to it that a restart neither loses nor
    repeats rows; nothing is held in memory, so rows may land any time later."""
    dangerous = ((F.col("type") == "earthquake") & (nan_to_null("mag") >= ALERT_MIN_MAGNITUDE)
                 & (nan_to_null("depth") <= ALERT_MAX_DEPTH_KM))
    return _append_arriving(spark, feed_path, dangerous, table, progress, available_now, max_files_per_trigger)


def keep_revisions(spark: SparkSession, feed_path: str, table: str, progress: str,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every feed row that arrives under ``feed_path`` to ``table``, once each, also
    across restarts. ``current_events`` reads the events' state from it at any time."""
    return _append_arriving(spark, feed_path, F.lit(True), table, progress, available_now, max_files_per_trigger)


def _append_arriving(spark: SparkSession, feed_path: str, where: Column, table: str, progress: str,
                     available_now: bool, max_files_per_trigger: int | None) -> StreamingQuery:
    reader = spark.readStream.schema(RAW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(feed_path).where(where).writeStream.format("parquet").option("path", table).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def alerts(dangerous: DataFrame) -> DataFrame:
    """One alert per event: its dangerous row fetched first, then the one updated first.
    Later revisions neither repeat nor change an alert."""
    rest = [c for c in dangerous.columns if c not in ("id", "fetched_at", "updated")]
    first = keep_first(dangerous, ["id"], [F.col("fetched_at").asc_nulls_last(), _feed_time("updated").asc_nulls_last(), "updated", *rest])
    return first.select("id", F.col("fetched_at").alias("alerted_at"), _feed_time("time").alias("time"),
                        "latitude", "longitude", "depth", "mag", "place")


def current_events(revisions: DataFrame) -> DataFrame:
    """Each event as its latest revision has it, cleaned like the feed. The revision's own
    ``updated`` decides, not when it arrived, and no value comes from an earlier one."""
    rest = [c for c in revisions.columns if c not in ("id", "updated")]
    order = [_feed_time("updated").desc_nulls_last(), F.col("updated").desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]]
    return clean_usgs(keep_first(revisions, ["id"], order))
