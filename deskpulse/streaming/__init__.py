"""Structured Streaming jobs over arriving ticket files."""
