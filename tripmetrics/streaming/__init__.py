"""Structured Streaming jobs over exported passenger records."""
