"""Structured Streaming jobs over a stream of uploaded feed files."""
