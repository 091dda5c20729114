"""Structured Streaming jobs: de-duplicated ingest and rolling hourly aggregates."""
