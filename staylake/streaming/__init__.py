"""Structured Streaming jobs: incremental landing and live aggregates."""
