"""Structured Streaming versions of the headline counters and of upload ingest."""
