"""Lines that don't reach the catalog, and the feed's current state."""

import datetime as dt
from tremorspark.plans import feed
from tremorspark.sources.schemas import LANDED_SCHEMA, RAW_FEED_SCHEMA

T0 = dt.datetime(2025, 9, 1)
HEADER = ["time", "latitude", "longitude", "source"]


def test_current_events_do_not_depend_on_arrival(spark, tmp_path):
    def row(event, hour, mag, place):
        values = {f.name: None for f in RAW_FEED_SCHEMA.fields}
        return tuple((values | {"id": event, "mag": mag, "place": place, "updated": f"2025-09-01T{hour:02}:00:00.000Z", "fetched_at": T0}).values())

    # Made-up feed rows; an older revision of the first event arrives last.
    deliveries = [[row("a", 2, 4.0, "5 km N of X, Japan"), row("b", 1, 3.0, "Y")], [row("a", 9, None, None), row("B", 1, 2.0, None)],
                  [row("a", 3, 4.4, "Z"), row("b", 1, 3.0, "Y")]]
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))
    for rows in deliveries:
        spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = feed.keep_revisions(spark, landing, table, progress, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    got = feed.current_events(spark.read.schema(RAW_FEED_SCHEMA).parquet(table)).collect()
    assert sorted((r["id"], r["mag"], r["place"]) for r in got) == [("B", 2.0, None), ("a", None, None), ("b", 3.0, "Y")]
