"""Structured Streaming queries of the ingest job."""
