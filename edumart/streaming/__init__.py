"""Structured Streaming jobs: folder ingestion, keyed upserts, sessions and live counts."""
