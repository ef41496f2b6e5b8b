"""Structured Streaming jobs over lap deliveries: ingest and live timing boards."""
