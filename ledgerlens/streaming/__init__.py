"""Structured Streaming jobs over arriving statement files and loads."""
