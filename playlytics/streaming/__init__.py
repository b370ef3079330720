"""Structured Streaming jobs over the dumped literal lines."""
