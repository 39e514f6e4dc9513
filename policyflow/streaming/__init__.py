"""Structured Streaming jobs over feed files as they arrive."""
