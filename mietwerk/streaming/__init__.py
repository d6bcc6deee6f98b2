"""Structured Streaming jobs over arriving capture files."""
