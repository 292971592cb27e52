"""Structured Streaming jobs over landed files and message topics."""
