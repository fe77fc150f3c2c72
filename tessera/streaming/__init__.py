"""Structured Streaming jobs over the text feed."""
