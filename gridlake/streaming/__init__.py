"""Structured Streaming jobs: incremental conversion, change capture and per-day routing."""
