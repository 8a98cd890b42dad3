"""Building small catalogs for tests."""

import datetime as dt

from tremorspark.sources.schemas import CATALOG_SCHEMA


def catalog_df(spark, rows):
    """Catalog rows from dicts; missing fields are null, ids default to position."""
    full = []
    for i, r in enumerate(rows, start=1):
        rec = {f.name: None for f in CATALOG_SCHEMA.fields}
        rec["id"] = i
        rec["source"] = "USGS"
        rec["time"] = dt.datetime(2025, 9, 15, 0, 0, 0) + dt.timedelta(hours=i)
        rec["latitude"] = 35.0
        rec["longitude"] = 139.0
        rec.update(r)
        full.append(tuple(rec[f.name] for f in CATALOG_SCHEMA.fields))
    return spark.createDataFrame(full, CATALOG_SCHEMA)
