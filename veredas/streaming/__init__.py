"""Structured Streaming jobs: incremental landing and running aggregates."""
