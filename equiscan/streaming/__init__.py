"""Structured Streaming versions of the ingest and alerting jobs."""
