"""Structured Streaming jobs over activity rows as they arrive."""
