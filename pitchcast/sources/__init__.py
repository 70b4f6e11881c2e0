"""Readers and writers: stored pages, CSV/NDJSON files, topics and the index."""
