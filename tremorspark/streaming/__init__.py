"""Continuous loading of landed files into the catalog."""
