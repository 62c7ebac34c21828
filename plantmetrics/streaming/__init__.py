"""Structured Streaming pipelines and idempotent sinks."""
