"""End-to-end jobs: per-agency cleaners, catalog loaders, exports, and the
runnable ``(spark, data_dir)`` entry points in ``tremorspark.plans.jobs``."""
