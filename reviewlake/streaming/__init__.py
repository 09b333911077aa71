"""Structured Streaming jobs: message ingestion, per-minute rollups, file-driven loads."""
