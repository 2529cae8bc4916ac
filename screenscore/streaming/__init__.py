"""Structured Streaming jobs: scoring in running or final mode, raw tap, deduplication."""
