"""Earthquake-catalog analytics on Apache Spark.

The package turns agency feeds, saved listing pages and hand-kept report files
into one deduplicated catalog of earthquake reports, and computes temporal,
regional, spatial, statistical and data-quality reports over it.

Layout:

* ``functions``  -- column expressions (rounding, distances, time parsing, text rules)
* ``sources``    -- reading tables, the typed feed, HTML page extraction, CSV sinks
* ``operators``  -- ``DataFrame -> DataFrame`` jobs: reports, statistics, cleaning, quality
* ``plans``      -- end-to-end jobs (per-agency cleaners, loaders, exports) and the
                    runnable ``(spark, data_dir)`` entry points
* ``streaming``  -- continuous loading of landed files into the catalog
"""

__version__ = "0.1.0"
