"""Jobs that ingest fetched pages and delivered load files into the raw tables."""
