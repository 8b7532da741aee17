"""Structured Streaming jobs over arriving archive rows."""
