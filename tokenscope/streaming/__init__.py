"""Structured Streaming jobs: live-record sink, streaming ingestion and running aggregates."""
