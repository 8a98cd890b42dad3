"""Reading the catalog and raw inputs, extracting rows from saved pages, and CSV
sinks."""
