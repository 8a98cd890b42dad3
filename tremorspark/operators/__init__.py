"""``DataFrame -> DataFrame`` jobs over the catalog and the raw tables."""
