"""Incremental ingest: landed files are merged into the catalog as they arrive.

The landing area is read with Structured Streaming's file source, which picks up
files in arrival (modification time) order and records in its checkpoint which
files each micro-batch took. Every micro-batch is normalized and merged with the
same steps as a one-off load (``tremorspark.plans.loading``):

* lines are mapped onto catalog columns and the first line per natural key is
  kept, in landing order;
* rows whose key (source ignoring case and accents, time, latitude, longitude)
  is already in the catalog are skipped, so a replayed micro-batch adds nothing;
* new rows are numbered after the largest id and appended as new Parquet files,
  which the catalog's readers see only once the write has committed;
* which files have months is kept with the catalog, so a file that arrives in parts gives
  the same rows as one that arrives whole.

No watermark is used: a file that lands weeks after its events is still loaded,
because duplicates are found in the catalog itself rather than in bounded
streaming state. A restart from the checkpoint resumes after the last committed
micro-batch; a micro-batch interrupted mid-way is replayed, and its rows that
did reach the catalog are skipped.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorspark.plans import loading
from tremorspark.sources.schemas import LANDED_SCHEMA

log = logging.getLogger(__name__)


def landed_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream over the Parquet files of ``landing_dir`` (those
    whose names match ``file_glob``, when given), with the fixed schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def merge_batch(store: loading.CatalogStore, staging_root: str):
    """The ``foreachBatch`` function merging one micro-batch into ``store``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        staging = f"{staging_root}/batch-{batch_id:08d}-{uuid.uuid4().hex[:8]}"
        normalized = loading.normalize_landed(batch, staging=f"{staging}-lines")
        store.note_months(store.spark.read.parquet(f"{staging}-lines"))  # the lines as mapped just now
        added = loading.append_batch(store, normalized, staging)
        log.info("incremental ingest: micro-batch %s added %s reports", batch_id, added)

    return merge


def start_incremental_ingest(spark: SparkSession, landing_dir: str, store: loading.CatalogStore,
                             checkpoint_location: str, staging_root: str,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start merging landed files into ``store``.

    With ``available_now`` the query processes every file present, in as many
    micro-batches as ``max_files_per_trigger`` asks for, then stops; otherwise
    it keeps watching the landing path.
    """
    stream = landed_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    writer = (stream.writeStream
                    .foreachBatch(merge_batch(store, staging_root))
                    .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
