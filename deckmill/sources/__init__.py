"""Data sources and sinks: schemas, HTML pages, load files and stored tables."""
