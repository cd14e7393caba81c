"""DataFrame transformations used by the ingest and export pipelines."""
