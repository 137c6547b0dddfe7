"""Structured Streaming jobs: exactly-once ingest and figures kept current."""
