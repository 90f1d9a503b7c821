"""Structured Streaming jobs over the collector topic and the text stream."""
