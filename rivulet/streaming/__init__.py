"""Structured Streaming jobs, idempotent sinks and stateful stream operators."""
