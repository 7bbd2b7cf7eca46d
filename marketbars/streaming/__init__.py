"""Structured Streaming jobs, stream sources, idempotent sinks and per-symbol state."""
