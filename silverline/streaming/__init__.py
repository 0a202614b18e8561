"""Structured Streaming versions of the ingest and audit jobs."""
