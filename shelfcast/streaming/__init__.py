"""Structured Streaming jobs over incoming inventory records."""
