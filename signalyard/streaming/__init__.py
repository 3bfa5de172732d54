"""Structured Streaming jobs: ingest outputs, device state and merges."""
