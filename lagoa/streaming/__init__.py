"""Incremental jobs on Structured Streaming: CSV folder ingest and quote enrichment."""
